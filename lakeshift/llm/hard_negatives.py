"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search is exact. Rows lie in blocks of bounded size, and each block is an inverted multi-index: one codebook
for either half of the vectors, whose pairs of codewords form the cells. For an anchor, a heap visits the cells
from the highest possible score down. That bound is the sum of both halves' scores with their codewords, each
raised by the radius of the codeword's members. The search ends once no unseen cell can hold a better row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.vectors import common_length, is_whole, matrix, scaled
from lakeshift.session import checkpoint_root

SCALE = 256
CODEWORDS = 16
# Vectors that the codebooks are fitted to; every row is indexed and searched.
SAMPLE_ROWS = 4096
# Numbers in one block of vectors, which one task holds at a time.
BLOCK_NUMBERS = 1 << 20
# Cells scored together.
CELLS_AT_ONCE = 32
NO_LIMIT = 2**62


def nearest(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmin((codebook**2).sum(axis=1) - 2 * points @ codebook.T, axis=1)


def fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Codewords by k-means from a fixed start."""
    codebook = points[np.random.default_rng(5).permutation(len(points))[:size]].astype(np.float64)
    for _ in range(12):
        codes = nearest(points, codebook)
        for k in np.unique(codes):
            codebook[k] = points[codes == k].mean(axis=0)
    return codebook


class MultiIndex:
    """One block of integer vectors, in cells by the nearest codewords of their two halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.half = codebooks[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest(points, book) for points, book in zip(halves, codebooks)]
        self.books, self.radii = [], []
        for side, (points, book) in enumerate(zip(halves, codebooks)):
            used, codes[side] = np.unique(codes[side], return_inverse=True)
            away = np.sqrt(((points - book[used][codes[side]]) ** 2).sum(axis=1))
            radius = np.zeros(len(used))
            np.maximum.at(radius, codes[side], away)
            self.books.append(book[used])
            self.radii.append(radius)
        cells = codes[0] * len(self.books[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.floats, self.largest = self.vectors.astype(np.float64), float(np.abs(vectors).max())
        self.starts = np.searchsorted(cells[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells by falling bound on their members' scores: the bound, and where they begin and end."""
        bounds, orders = [], []
        for part, book, radius in zip((anchor[: self.half], anchor[self.half :]), self.books, self.radii):
            bound = book @ part + radius * np.sqrt(part @ part)
            order = np.argsort(-bound)
            # A little more than the bound itself, for the rounding of these floats.
            bounds.append((bound[order] + 1e-9 * np.abs(bound).max() + 1e-3).tolist())
            orders.append(order.tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = orders[0][i] * len(orders[1]) + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(orders[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(orders[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))

    def search(self, anchor: np.ndarray, takes: np.ndarray, windows: list[tuple[int, int]], keep: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (lowest, highest), the rows and scores of the ``keep`` best rows in it.

        ``takes`` marks the rows that may be found. Of equal scores, smaller ids come first.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        # The score from which on a window still takes rows.
        floors = [low for low, _ in windows]
        exact = len(anchor) * float(np.abs(anchor).max()) * self.largest < 2**53
        rows, query = (self.floats, anchor.astype(np.float64)) if exact else (self.vectors, anchor)
        cells, more = self.cells(anchor.astype(np.float64)), True
        while more:
            spans = []
            for bound, start, end in cells:
                if bound < min(floors):
                    more = False
                    break
                spans.append((start, end))
                if len(spans) == CELLS_AT_ONCE:
                    break
            if not spans:
                break
            scores = np.concatenate([rows[a:b] @ query for a, b in spans])
            places = np.concatenate([np.arange(a, b) for a, b in spans])
            good = takes[places] & (scores >= min(floors))
            scores, places = scores[good].astype(np.int64), places[good]
            for k, (_, high) in enumerate(windows):
                fits = (scores >= floors[k]) & (scores <= high)
                if fits.any():
                    at, score = np.append(found[k][0], places[fits]), np.append(found[k][1], scores[fits])
                    best = np.lexsort((self.ids[at], -score))[:keep]
                    found[k] = at[best], score[best]
                    if len(best) == keep:
                        floors[k] = int(score[best[-1]])
        return found


def _search_blocks(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], same_label: bool, keep: int, lowest_percent: int) -> DataFrame:
    """The best ``keep`` rows under each score in the anchors' ``limits``.

    Rows have the anchor's label if ``same_label``, else another one, and reach that percentage of the limit.
    Returns ``anchor_id``, ``limit``, ``vec_id``, ``score`` and ``rank`` (from 1). Blocks of rows meet groups
    of anchors, both of bounded size, so no task grows with the table.
    """
    length = sum(book.shape[1] for book in codebooks)
    size = max(1, BLOCK_NUMBERS // length)
    blocks, groups = (max(1, -(-side.count() // size)) for side in (rows, anchors))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        side = side.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("_block", "_group")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], [], []]
        if left.num_rows and right.num_rows:
            ids, labels = (left.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = scaled(matrix(left.column("embedding").combine_chunks(), length), SCALE)
            index = MultiIndex(ids, labels, vectors, codebooks)
            queries = scaled(matrix(right.column("embedding").combine_chunks(), length), SCALE)
            for query, anchor in zip(queries, right.select(["vec_id", "label", "limits"]).to_pylist()):
                takes = ((index.labels == anchor["label"]) == same_label) & (index.ids != anchor["vec_id"])
                windows = [(-NO_LIMIT if same_label else -(-lowest_percent * high // 100), high) for high in anchor["limits"]]
                for high, (at, scores) in zip(anchor["limits"], index.search(query, takes, windows, keep)):
                    for column, values in zip(columns, ([anchor["vec_id"]] * len(at), [high] * len(at), index.ids[at], scores)):
                        column.extend(values)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "limit", "vec_id", "score"), columns)})

    pairs = dealt(rows, "_block", blocks, "_group", groups).cogroup(dealt(anchors, "_group", groups, "_block", blocks))
    found = pairs.applyInArrow(search, "anchor_id long, limit long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its best ``positives``.

    Entries are scaled to ``floor(256 * entry)``, and the score of two rows is their inner product: a 64-bit integer.
    An anchor's positives are its best other rows of the same label. For each, the best ``negatives`` rows of
    other labels follow whose score lies between ``lowest_percent`` of the positive's score and all of it. Of equal
    scores, smaller ids come first; a positive below 0 has no negatives. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id`` and ``label`` (whole numbers) and ``embedding``; other columns are ignored. Rows with
    a null among these, with null or non-finite entries, or of another length than most take no part.
    Rows that repeat an id count one by one, but an anchor once, and never as its own partner.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("_anchor")]
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_whole("embedding")).select(*columns)
    length = common_length(usable, "embedding")
    usable = usable.where(F.size("embedding") == length)
    rows = usable.drop("_anchor")
    one_each = usable.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anchors = one_each.withColumn("limits", F.array(F.lit(NO_LIMIT))).checkpoint()

    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.where(drawn).select("embedding").limit(2 * SAMPLE_ROWS).toArrow().column(0).combine_chunks()
    points = scaled(matrix(sample, length), SCALE) if length else np.zeros((1, 2))
    half = points.shape[1] // 2
    codebooks = [fit_codebook(part, CODEWORDS) for part in (points[:, :half], points[:, half:])]

    best = _search_blocks(rows, anchors, codebooks, True, positives, 0)
    best = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("limits"))
    below = _search_blocks(rows, anchors.drop("limits").join(limits, "vec_id"), codebooks, False, negatives, lowest_percent)
    below = below.select("anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
