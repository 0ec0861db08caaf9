"""Corpus operators against plain Python on small texts made up for these tests."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshift.llm import near_dedup
from lakeshift.llm.components import connected_components
from lakeshift.llm.contamination import contamination
from lakeshift.llm.line_dedup import remove_repeated_lines
from lakeshift.llm.main_text import extract_main_text
from lakeshift.llm.near_dedup import near_duplicates
from lakeshift.llm.packing import pack_documents
from lakeshift.llm.passage_dedup import repeated_passages
from lakeshift.llm.quality_rules import judge
from lakeshift.llm.sharding import assign_shards
from lakeshift.llm.toxicity import ToxicityModel, score
from lakeshift.llm.url_filter import judge_urls

RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choice("abcdeéß") for _ in range(RANDOM.randrange(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


LONG, PASSAGE = prose(6000), prose(60)
EDITED = LONG.split(" ")
EDITED[100] = "changed"
# Nulls, empty and blank texts, ties, a repeated row, a very long text with a near copy, and a shared passage.
ROWS = [
    (1, LONG), (2, " ".join(EDITED)), (3, None), (4, ""), (5, " \n\t"), (6, "One two"), (7, "one  TWO"),
    (8, prose(30) + " " + PASSAGE + " " + prose(30)), (9, prose(40) + "\n" + PASSAGE + "\n" + prose(20)),
    (10, "a line here\nand one more\nthe third line\nown text 1"), (11, "own text 2\na line here\nand one more\nthe third line"),
    (12, "the same words again " * 30), (6, "One two"), (None, "no id at all"), (13, "x <|endoftext|> y\u00a0 z"),
]
SCHEMA = "doc_id long, text string, n_words string, shard string, score string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, no_docs):
    rows = near_duplicates(docs).collect()
    component = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == len(ROWS)
    assert component == {i: {2: 1, 7: 6}.get(i, i) for i, _ in ROWS}
    assert {r["doc_id"]: r["n_shingles"] for r in rows if r["doc_id"] in (3, 4, 5, 6)} == {3: 0, 4: 0, 5: 0, 6: 1}
    assert near_duplicates(no_docs).count() == 0


def test_components_take_no_round_too_many(spark, monkeypatch):
    stored, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *args: stored.append(1) or checkpoint(self, *args))
    stars = spark.createDataFrame([(1, 2), (3, 1), (7, 8), (9, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(stars).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert len(stored) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (60, 55)], "a long, b long")
    expected = {(i, 0) for i in range(41)} | {(50, 50), (55, 50), (60, 50)}
    assert {tuple(r) for r in connected_components(chain).collect()} == expected


@pytest.mark.parametrize("part_shingles", [1 << 20, 3000])
def test_large_groups_of_near_copies(spark, monkeypatch, part_shingles):
    """Copies that differ from each other by just about the limit, so that few of them link directly."""
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", part_shingles)
    own, base, texts = random.Random(11), prose(120).split(), []
    for k in range(300):
        words = list(base)
        for at in own.sample(range(120), own.randrange(1, 8)):
            words[at] = f"w{k}x{at}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    component = list(range(300))
    for a in range(300):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(component))
    assert 1 < len(set(component)) < 250


def test_texts_under_one_id_stay_apart(spark):
    a, b = prose(30), prose(30)
    rows = [(3, b), (5, b), (5, a), (6, a), (None, a), (None, None)]
    docs = spark.createDataFrame([(*r, "r", 0.5, 1) for r in rows], "doc_id long, text string, ranges string, toxicity double, n_lines int")
    found = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter([(3, 3), (5, 3), (5, 5), (6, 5), (None, 5), (None, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(3, b), (5, a), (None, None)}
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert cleaned.columns == docs.columns and sorted(map(str, cleaned.collect())) == sorted(map(str, docs.collect()))


def test_repeated_lines_go_and_the_first_ones_stay(docs, no_docs):
    rows = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert rows[10]["text"] == ROWS[9][1] and rows[11]["text"] == "own text 2"
    assert rows[11]["n_removed"] == 3 and rows[3]["text"] is None and rows[1]["text"] == LONG
    assert remove_repeated_lines(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    found = repeated_passages(docs).where("doc_id = 9").collect()
    assert found and all(r["passage"] in ROWS[8][1] and r["first_doc_ids"] == [8] for r in found)
    assert sum(r["n_words"] for r in found) > 30
    assert repeated_passages(docs).where("doc_id in (1, 8)").count() == 0
    assert repeated_passages(no_docs).count() == 0


def test_repeated_passages_are_whole(spark):
    passages = [prose(51) for _ in range(60)]
    texts = [f"{prose(30)} own{k} {p} own{-k - 1} {prose(30)}" for k, p in enumerate(passages * 2)]
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["passage"], r["n_words"], r["first_doc_ids"]) for r in rows} == {60 + k: (p, 51, [k]) for k, p in enumerate(passages)}
    assert len(rows) == 60 and all(texts[r["doc_id"]][r["start"] : r["end"]] == r["passage"] for r in rows)


def test_packing_tiles_every_document(docs, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, expected = Tokenizer.from_file(file), Counter()
    for doc_id, text in ROWS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        head = len(ids) % 2048 or 2048
        for piece, part in enumerate([p for p in np.split(ids, range(head, len(ids), 2048)) if len(p)]):
            expected[(doc_id, piece, len(part), crc32(part.tobytes()))] += 1
    rows = pack_documents(docs, file).collect()
    assert Counter((r["doc_id"], r["piece"], r["length"], r["ids_crc32"]) for r in rows) == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(r["length"] for r in rows) // 2048)
    assert pack_documents(no_docs, file).count() == 0


def test_shards_are_even_and_equal_texts_stay_together(spark, docs, no_docs):
    rows = assign_shards(docs, shards=4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == len(ROWS) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(n)) for k, n in sizes.items())
    assert assign_shards(no_docs).count() == 0


def test_contamination(spark, docs, no_docs):
    items = spark.createDataFrame([("a", PASSAGE.replace("a", "A")), ("b", "ONE two!"), ("c", None), ("d", "!"), ("e", prose(20))], "item_id string, text string")
    rows = {r["doc_id"]: r for r in contamination(docs, items).collect()}
    assert rows[6]["n_hit"] == 2 and rows[6]["item_ids"] == ["b"] and rows[6]["contaminated"]
    assert rows[8]["n_hit"] == rows[9]["n_hit"] == 60 and rows[8]["n_words"] == 120
    assert rows[1]["n_hit"] == 0 and not rows[3]["contaminated"] and rows[3]["n_words"] == 0
    assert contamination(no_docs, items).count() == 0


def test_quality_statistics(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (12, 0)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in judge(docs, labels).collect()}
    assert rows[12]["n_repeat_words"] == 120 and rows[12]["base_failed"] and not rows[12]["kept"]
    assert rows[1]["n_words"] == 6000 and rows[1]["kept"] and rows[3]["n_words"] == 0 and rows[3]["base_failed"]
    assert judge(no_docs, labels.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_toxicity_learns_unseen_texts(seed):
    own = random.Random(seed)

    def examples(n):
        marked = [own.random() < 0.3 for _ in range(n)]
        words = lambda: " ".join(own.choices(VOCABULARY, k=40))
        return [words() + (" blockhead " if m else " ") + words() for m in marked], [int(m) for m in marked]

    model = ToxicityModel(*examples(600))
    texts, labels = examples(400)
    found, toxic = model.scores(pa.array(texts)) >= 0.5, np.array(labels) == 1
    assert np.mean(found[toxic]) > 0.9 and np.mean(found[~toxic]) < 0.05


def test_toxicity_of_odd_texts(docs, no_docs):
    model = ToxicityModel(["calm words", "a blockhead"] * 20, [0, 1] * 20)
    rows = score(docs, model).collect()
    assert len(rows) == len(ROWS) and all(0 <= r["toxicity"] <= 1 for r in rows)
    assert score(no_docs, ToxicityModel([], [])).count() == 0


def test_urls_follow_the_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://a.Example.org/es/1?q", "https://org/x", "http://b.com/de/", "http://b.com/en/1", None, "no address", "x://y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert [rows[k]["rule"] for k in range(7)] == ["example.org/es/", "org/", "com/de/", None, None, None, None]
    assert (rows[0]["host"], rows[0]["path"], rows[5]["host"], rows[6]["path"]) == ("a.example.org", "/es/1", "", "")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_urls_without_a_rule_follow_their_likeness(spark):
    """Made-up addresses: the rules name the sections of one domain, and another domain has the same ones."""
    own = random.Random(5)
    sections = ["news", "docs", "casino", "blog"]
    urls = [(k, f"http://h{own.randrange(50)}.example.{own.choice(['org', 'net'])}/{own.choice(sections)}/{own.randrange(9999)}") for k in range(1500)]
    rows = judge_urls(spark.createDataFrame([*urls, urls[0]], "page_id long, url string"), {"org/": "allow", "org/casino/": "block"}).collect()
    unseen = [(r["path"].startswith("/casino/"), r["verdict"] == "block") for r in rows if r["rule"] is None]
    assert len(rows) == 1501 and len(unseen) > 500 and 0.5 < np.mean([not bad for bad, _ in unseen]) < 0.85
    assert np.mean([bad == blocked for bad, blocked in unseen]) > 0.95


def test_main_text(spark):
    article = "<nav><a>Menu</a></nav><article><h1>T&amp;A</h1><p>Some  <b>b</b>old words<br>here.</p><div class='ad'>Buy</div><p>End</article><footer>F</footer>"
    plain = "<nav><a>Menu</a></nav><div><p>Only this text counts.</p></div><script>var a='</p>'</script>"
    pages = spark.createDataFrame([(1, "u", article), (2, "u", plain), (3, None, None), (4, "u", "")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert texts == {1: "T&A Some bold words here. End", 2: "Only this text counts.", 3: "", 4: ""}
    assert extract_main_text(pages.limit(0)).count() == 0


def main_texts(spark, *pages):
    rows = spark.createDataFrame([(k, "u", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_main_text_within_elements_that_wrap_the_page(spark):
    text, menu = "Some words that a whole article is made of.", "<div class='nav'>Menu</div>"
    article = f"<article><p>{text}</p></article>"
    comments = "<div class='comments'><article>A reader's remark</article></div>"
    pages = [
        f"<body><form id='f'>{menu}{article}</form></body>",
        f"{menu}<div class='has-sidebar'><main>{article}</main>{comments}</div><footer>F</footer>",
        f"<main><form>{article}</form></main>",
        f"<article class='post no-share'>{text}</article>{comments}",
        f"<body><form>{menu}<div><p>{text}</p></div></form></body>",
        f"<html><head><title>T</title><meta charset='utf-8'><body>{article}</body></html>",
        f"<html><head><title>T</title><p>{text}</p>",
        f"{article}{comments}",
    ]
    assert main_texts(spark, *pages) == [text] * len(pages)


def test_main_text_around_long_link_lists(spark):
    links = "<div class='related'><ul>" + "<li><a href='/'>Read this</a></li>" * 40 + "</ul></div>"
    pages = [
        f"<nav><a>Menu</a></nav><article><h1>Headline</h1>{links}<p>{'Some words. ' * 20}</p>{links}<p>The end.</p></article><footer>F</footer>",
        f"<nav><a>Menu</a></nav><div><h1>Headline</h1>{links}<p>{'Some words. ' * 20}</p>{links}<p>The end.</p></div><footer>F</footer>",
    ]
    assert main_texts(spark, *pages) == ["Headline " + "Some words. " * 20 + "The end."] * 2


def test_main_text_keeps_parts_named_like_boxes(spark):
    pages = [
        "<article><p>Before it.</p><section id='related-work'><p>What others found.</p></section><p>After it.</p></article>",
        "<article><p>Before it.</p><div class='share-prices'>They fell.</div><div class='share-buttons'>Tweet</div><p>After it.</p></article>",
        "<article><p title=\"a\"\">Some text</p><p class=x\">and \"more\" of it</p><p title=\"a > b\">to the end.</p></article>",
        f"<article><p>{'Very long. ' * 100000}</p></article>",
    ]
    expected = ["Before it. What others found. After it.", "Before it. They fell. After it.", 'Some text and "more" of it to the end.']
    assert main_texts(spark, *pages, *pages) == [*expected, ("Very long. " * 100000).strip()] * 2
