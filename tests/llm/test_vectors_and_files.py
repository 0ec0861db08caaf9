"""Whitening, hard negatives and token files against plain numpy and the tokenizer itself."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshift.llm import hard_negatives as mining
from lakeshift.llm.hard_negatives import hard_negatives
from lakeshift.llm.token_files import TokenFiles, read_token_files, write_token_files
from lakeshift.llm.whitening import whiten
from lakeshift.session import scratch_dir

NAN = float("nan")
SCHEMA = "vec_id long, embedding array<float>, label int, n string, whitened string, limits string, score string"


def table(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([(k, v, labels[k], "x", "x", "x", "x") for k, v in enumerate(vectors)], SCHEMA)


def test_whitening_equals_numpy(spark):
    random = np.random.default_rng(1)
    points = (random.normal(size=(400, 6)) * [3, 2, 1, 0.5, 0.1, 0]).astype(np.float32)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [NAN] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = whiten(table(spark, points.tolist() + odd + points[:3].tolist())).orderBy("vec_id").collect()
    x = np.floor(1024 * np.concatenate([points, points[:3]]).astype(float)) + 100_000
    away = len(x) * x - x.sum(axis=0)
    assert [r["vec_id"] for r in rows] == [*range(400), 406, 407, 408]
    assert [r["deviation"] for r in rows] == [int(sum(int(a) ** 2 for a in row)) for row in away]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    ours, expected = np.array([r["whitened"] for r in rows]), (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    assert ours.shape == expected.shape  # the last dimension never varies
    assert np.allclose(ours * np.sign((ours * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(rows[0]["explained"], values / x.var(axis=0).sum(), rtol=1e-12)
    assert rows[0]["identity_error"] < 1e-9 and rows[0]["n"] == 403


def test_whitening_with_equal_eigenvalues_and_large_entries(spark):
    corners = [[s * float(k == i) for k in range(4)] for i in range(4) for s in (-1, 1)]
    rows = whiten(table(spark, corners)).collect()
    assert len(rows[0]["whitened"]) == 4 and rows[0]["identity_error"] < 1e-12
    assert rows[0]["explained"] == [0.25] * 4
    large = np.random.default_rng(2).normal(size=(50, 3)) * 1e9
    rows = whiten(table(spark, large.tolist())).collect()
    assert rows[0]["identity_error"] < 1e-9 and rows[0]["deviation"] is None


def test_whitening_without_variance(spark):
    assert [r["whitened"] for r in whiten(table(spark, [[1.0, 2.0]] * 3)).collect()] == [[]] * 3
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [[1.0]]).limit(0)).count() == 0


def expected_negatives(points, labels):
    x, rows = np.floor(256 * np.array(points, float)).astype(int), []
    scores = x @ x.T
    for a in range(0, len(x), 10):
        best = sorted((b for b in range(len(x)) if b != a and labels[b] == labels[a]), key=lambda b: (-scores[a, b], b))
        for p in best[:5]:
            fits = [b for b in range(len(x)) if labels[b] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, b] <= 100 * scores[a, p]]
            for rank, b in enumerate(sorted(fits, key=lambda b: (-scores[a, b], b))[:5], 1):
                rows.append((a, p, rank, b, scores[a, p], scores[a, b]))
    return sorted(rows)


@pytest.mark.parametrize("spread, numbers", [(0.2, 1 << 20), (2.0, 400)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread, numbers):
    monkeypatch.setattr(mining, "BLOCK_NUMBERS", numbers)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 7))
    points = (centres[random.integers(0, 12, 300)] + spread * random.normal(size=(300, 7))).round(2).tolist()
    points[20:30] = [points[0]] * 10
    labels = random.integers(0, 4, 300).tolist()
    odd = [None, [], [NAN] * 7, [1.0]]
    vectors = table(spark, points + odd + [points[0]], labels + [1] * 4 + [None])
    is_anchor = vectors["vec_id"] % 10 == 0
    found = sorted(tuple(r) for r in hard_negatives(vectors, is_anchor).collect())
    assert found == expected_negatives(np.array(points, np.float32), labels)


def test_hard_negatives_without_rows(spark):
    vectors = table(spark, [[1.0, 0.0], None])
    assert hard_negatives(vectors, vectors["vec_id"] == 0).count() == 0
    assert hard_negatives(vectors.limit(0), vectors["vec_id"] == 0).count() == 0


def test_the_index_skips_cells_that_cannot_matter():
    random = np.random.default_rng(4)
    centres = random.normal(size=(10, 8)) * 1000
    vectors = (centres[np.arange(2000) % 10] + random.normal(size=(2000, 8))).astype(np.int64)
    books = [mining.fit_codebook(vectors[:, :4], 10), mining.fit_codebook(vectors[:, 4:], 10)]
    index = mining.MultiIndex(np.arange(2000), np.zeros(2000, int), vectors, books)
    bounds = list(index.cells(vectors[0].astype(float)))
    assert [b for b, _, _ in bounds] == sorted((b for b, _, _ in bounds), reverse=True)
    assert sum(end - start for _, start, end in bounds) == 2000
    assert all((index.vectors[start:end] @ vectors[0]).max() <= bound for bound, start, end in bounds)


def test_token_files_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {5: "Some words.", 1: "x" * 3 + " long text" * 40_000, 2: None, 9: "", 7: "é 中 \n", -4: "a", None: "no id"}
    rows = [(k, t, "x", "x") for k, t in texts.items()] + [(5, "Some words.", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part string").repartition(5)
    path = scratch_dir(spark, "token-test")
    write_token_files(docs, file, path)
    tokenizer, expected, start = Tokenizer.from_file(file), defaultdict(list), 0
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id].append((start, len(ids), crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    found = defaultdict(list)
    for r in read_token_files(spark, path).orderBy("start").collect():
        found[r["doc_id"]].append((r["start"], r["n_tokens"], crc32(r["ids"]), np.frombuffer(r["ids"], "<u4").tolist()))
    assert found == expected
    files = TokenFiles(path)
    run = [i for documents in sorted(expected.values()) for d in documents for i in d[3]]
    assert len(files) == len(rows) and files[1].tolist() == expected[-4][0][3]
    assert files.tokens(0, start).tolist() == run and files.tokens(3, 90_000).tolist() == run[3:90_000]


def test_token_files_without_documents(spark):
    path = scratch_dir(spark, "token-test")
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    assert read_token_files(spark, path).count() == 0 and len(TokenFiles(path)) == 0
