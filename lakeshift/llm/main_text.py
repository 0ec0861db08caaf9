"""The main text of web pages, as the region with the highest score.

A page is a row of text parts and tags. Each word scores by the container it stands in, and each
tag costs something. One linear scan finds the run of parts with the highest total. The scores
are learned from pages that mark their own content with an ``article`` or ``main`` element, and
also serve pages without such marks.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.samples import sample_by_hash

# Pages that the scores are learned from, about.
LABELLED_PAGES = 1000
# A comment, an element whose content is no text, or a tag. Quotes only count right after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Tags within a run of text; all others, and line breaks, part words.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that say what their text is for; others count if they carry a class, id or role.
_CONTAINERS = frozenset("nav header footer aside form article main button dialog menu".split())
_MARKED = frozenset(["article", "main"])
# Never main text, wherever it stands.
_APART = frozenset("nav header footer aside form button dialog menu".split())
# Of these, only a form is also put around whole pages.
_NO_WRAPPERS = _APART - {"form"}
# Names of parts that are never main text, whatever else their name says.
_APART_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|sponsored|breadcrumbs?|sidebar|cookies?|consent|popup|modal|comments?|disqus|newsletter|subscribe)(?:$|[-_ ])",
    re.IGNORECASE,
)
# Names that also occur in an article's own (``related-work``, ``share-prices``): they count alone or with words for layout.
_APART_WORDS = frozenset("banner sponsor sponsors promo promos promotion nav navbar navigation menu footer header notice share sharing social related".split())
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons container content fixed global icons inner items left links list main media mobile more"
    " page panel posts right section site sticky stories top widget wrap wrapper".split()
)
# Their names describe the page, not a part of it.
_WHOLE_PAGE = frozenset(["html", "head", "body"])
_COUNTS = pa.schema([("kind", pa.string()), ("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def names_apart(names: str) -> bool:
    """Whether an element's class, id or role says that it is no main text."""
    if _APART_NAMES.search(names):
        return True
    for name in names.lower().split():
        words = set(re.split("[-_]+", name)) - {""}
        if words & _APART_WORDS and words <= _APART_WORDS | _LAYOUT_WORDS:
            return True
    return False


def page_parts(page: str) -> list[tuple[str, str, bool, str]]:
    """The parts of a page in order: container, text, whether it stands apart, and the tag before it.

    The container is the innermost open element that says what its text is for.
    """
    containers = [Container("", 0)]
    open_elements, parts = [("", 0)], []
    at, tag = 0, ""
    for found in _MARKUP.finditer(page):
        parts.append((open_elements[-1][1], page[at : found.start()], tag))
        at, tag = found.end(), "!"
        if found[3] is None:
            continue
        name = tag = found[3].lower()
        if found[2]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        elif name not in _VOID and name not in _INLINE and name != "p":
            container = open_elements[-1][1]
            names = " ".join("".join(n) for n in _NAMES.findall(found[4])) if found[4] else ""
            if name in _CONTAINERS or names and name not in _WHOLE_PAGE:
                apart = name in _APART or names_apart(names)
                containers.append(Container(f"{name} {names}".strip().lower(), container, apart))
                container = len(containers) - 1
            open_elements.append((name, container))
    parts.append((open_elements[-1][1], page[at:], tag))
    if any(c.apart for c in containers):
        clear_wrappers(containers, parts)
    for c in containers:
        c.apart = c.apart or containers[c.parent].apart
    return [(containers[k].label, text, containers[k].apart, tag) for k, text, tag in parts]


class Container:
    """An element that says what its text is for, the place of the one around it, and whether it is marked as apart."""

    __slots__ = ("label", "parent", "apart")

    def __init__(self, label: str, parent: int, apart: bool = False):
        self.label, self.parent, self.apart = label, parent, apart


def clear_wrappers(containers: list[Container], parts: list[tuple[int, str, str]]) -> None:
    """Take the mark from elements that hold the page's content, such as a form around the whole page.

    The content is the ``article`` or ``main`` element with the most words, where each mark around
    it counts against it: reader comments and teasers are often ``article`` elements too. A page
    without such elements may have its content in a marked element that holds most of its words.
    """
    content = [k for k, c in enumerate(containers) if c.label.split(" ")[0] in _MARKED]
    # An article's own names (``has-comments``) say less than an element around it.
    marks, articles = [0] * len(containers), set(content)
    for k, c in enumerate(containers):
        marks[k] = marks[c.parent] + c.apart * (1 if k in articles else 2)
    if content and not any(marks[k] for k in content):
        return
    # Words in each element, and those of them in no marked element within it.
    words = [0] * len(containers)
    for k, text, _ in parts:
        words[k] += len(text.split())
    own = words.copy()
    for k in range(len(containers) - 1, 0, -1):
        words[containers[k].parent] += words[k]
        own[containers[k].parent] += 0 if containers[k].apart else own[k]
    if not content:
        content = [0] + [
            k for k, c in enumerate(containers) if c.apart and 2 * words[k] > words[0] and c.label.split(" ")[0] not in _NO_WRAPPERS
        ]
    most = max(content, key=lambda k: own[k] / 2 ** marks[k])
    holders = {k for k in content if marks[k] <= marks[most]}
    for k in range(len(containers) - 1, 0, -1):
        if k in holders:
            containers[k].apart = False
            holders.add(containers[k].parent)


def marked_counts(page: str) -> Iterator[tuple[str, str, bool, int]]:
    """From a page that marks its content: words of each container and tags of each name, inside the content or not."""
    parts = page_parts(page)
    marked = [container.split(" ")[0] in _MARKED for container, *_ in parts]
    if not any(marked):
        return
    first, last = marked.index(True), len(marked) - marked[::-1].index(True)
    counts = Counter()
    for k, (container, text, apart, tag) in enumerate(parts):
        inside = first <= k < last and not apart
        counts["word", container, inside] += len(text.split())
        counts["tag", tag, inside] += 1
    for (kind, name, inside), n in counts.items():
        yield kind, name, inside, n


class RegionScores:
    """What a word scores in each container, and what each tag costs.

    ``counts`` holds (``word`` or ``tag``, name, whether inside the content, number), as :func:`marked_counts` gives them.
    """

    def __init__(self, counts: Iterable[tuple[str, str, bool, int]]):
        # Without evidence, a word scores 1.
        words, tags = defaultdict(lambda: [1.0, math.e]), defaultdict(lambda: [1.0, 1.0])
        for kind, name, inside, n in counts:
            (words if kind == "word" else tags)[name][inside] += n
        self.words = {k: max(-3.0, min(3.0, math.log(b / a))) for k, (a, b) in words.items()}
        self.tags = {k: -0.2 - 0.8 * a / (a + b) for k, (a, b) in tags.items()}

    def main_text(self, page: str | None) -> str:
        parts, scores, after_apart = [], [], False
        for container, text, apart, tag in page_parts(page or ""):
            parts.append((text, tag, apart))
            # What stands apart is left out anyway, and must not part the text around it: neither
            # its words nor its tags count, the one that ends it included.
            if apart:
                scores.append(0.0)
            else:
                cost = self.tags.get(tag, -0.5) if tag and not after_apart else 0.0
                scores.append(len(text.split()) * self.words.get(container, 1.0) + cost)
            after_apart = apart
        best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
        for k, score in enumerate(scores):
            if total <= 0:
                total, start = 0.0, k
            total += score
            if total > best:
                best, begin, end = total, start, k + 1
        pieces = []
        for text, tag, apart in parts[begin:end]:
            if tag not in _INLINE and tag != "!":
                pieces.append(" ")
            if not apart:
                pieces.append(text)
        return " ".join(html.unescape("".join(pieces)).split())


def learn_scores(pages: DataFrame) -> RegionScores:
    """Scores from about ``LABELLED_PAGES`` pages at most. Tasks count, and only names with their totals leave them.

    Names that a single page uses once say nothing of other pages and are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for page in batch.column("html").to_pylist() for row in marked_counts(page)]
            yield pa.RecordBatch.from_pylist([dict(zip(_COUNTS.names, row)) for row in rows], _COUNTS)

    marked = pages.where(F.col("html").rlike("(?i)<(article|main)\\b")).select("page_id", "html")
    counts = sample_by_hash(marked, LABELLED_PAGES, "page_id", "html").select("html")
    counts = counts.mapInArrow(count, "kind string, name string, inside boolean, n long")
    totals = counts.groupBy("kind", "name", "inside").agg(F.sum("n").alias("n")).where("n > 1")
    return RegionScores([tuple(row) for row in totals.collect()])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``html``).

    ``text`` is the article as one line: character references decoded, white space made single,
    menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    left out. It is empty if there is none, and for a null page. Scores are learned from the pages
    themselves, by :func:`learn_scores`.
    """
    scores = learn_scores(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [scores.main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
