"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Each text becomes its set of five-word shingles. Texts with equal sets form one class.
2. Each class has 128 MinHash values. Bands of four values are bucket keys: classes that share a
   key are candidates. At a similarity of 0.75, 32 bands miss a pair with probability 5e-6.
3. A candidate pair is compared sixteen signature values at a time. It is pruned as soon as the
   posterior probability that its similarity reaches the threshold falls under ``miss``.
4. Survivors are confirmed on their full shingle sets.

A bucket may hold a large part of the corpus, so its pairs are never listed. Each member is first
compared with one member per bucket, another one in each band, and the confirmed links are joined into
components. Only pairs that lie in one bucket but still in different components are compared
afterwards, from the smaller components' side. Pairs within a component could not change the result. Of the
rest, a pair is ruled out first if the shingles that either document shares with any other are too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.llm.components import connected_components
from lakeshift.llm.row_keys import text_key
from lakeshift.llm.words import Texts, mixed, sized, window_hashes
from lakeshift.session import checkpoint_root

SHINGLE_WORDS = 5
HASHES, BAND_ROWS = 128, 4
PER_BATCH = 16  # signature values compared at a time: four bits of each fill one long
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles of one bucket that a task compares with as many others.
PART_SHINGLES = 1 << 20
# Shingles hashed at a time, so that the work array stays in the processor's cache.
_BLOCK = 1 << 15


def _shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    words = Texts(column).words(fold_case=True)
    hashes = window_hashes(words.hashes, SHINGLE_WORDS)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(words.hashes[a:b], SHINGLE_WORDS)[:1])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values of each set; those of empty sets mean nothing."""
    out = np.zeros((len(sets), HASHES), np.uint64)
    filled = [i for i, s in enumerate(sets) if len(s)]
    at = 0
    while at < len(filled):
        upto, total = at, 0
        while upto < len(filled) and (upto == at or total + len(sets[filled[upto]]) <= _BLOCK):
            total += len(sets[filled[upto]])
            upto += 1
        values = np.concatenate([sets[i] for i in filled[at:upto]])
        starts = np.cumsum([0] + [len(sets[i]) for i in filled[at : upto - 1]])
        work = np.empty_like(values)
        for k in range(HASHES):
            np.multiply(values, _MULTIPLIERS[k], out=work)
            out[filled[at:upto], k] = np.minimum.reduceat(work, starts)
        at = upto
    return mixed(out)


def sketches(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``text_key``, ``n_shingles``, the set's digest, ``bands`` and ``signature``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            sets = _shingle_sets(batch.column("text"))
            values = _signatures(sets)
            keys = window_hashes(np.arange(HASHES // BAND_ROWS, dtype=np.uint64), 1)[None, :]
            for k in range(BAND_ROWS):
                keys = mixed(keys + values[:, k::BAND_ROWS])
            shifts = np.arange(0, 64, 4, dtype=np.uint64)
            nibbles = (values & np.uint64(15)).reshape(len(sets), HASHES // PER_BATCH, PER_BATCH)
            packed = np.bitwise_or.reduce(nibbles << shifts, axis=2)
            digests = [[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets]
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests[:, 0]),
                    pa.array(digests[:, 1]),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    pa.array(list(packed.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key")).mapInArrow(
        sketch, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"
    )


def least_matches(threshold: float, miss: float) -> list[int]:
    """How many of the first 16, 32, ... signature values must agree for a pair to stay.

    With a uniform prior on the similarity s, values agree with probability s + (1 - s) / 16, as
    four bits of each are compared. The bound is the smallest count at which the posterior
    probability of s >= threshold is at least ``miss``.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    agree = grid + (1 - grid) / 16
    bounds = []
    for n in range(PER_BATCH, HASHES + 1, PER_BATCH):
        for matches in range(n + 1):
            logs = matches * np.log(agree) + (n - matches) * np.log1p(-agree)
            weights = np.exp(logs - logs.max())
            if weights[grid >= threshold].sum() / weights.sum() >= miss:
                break
        bounds.append(matches)
    return bounds


def stays_likely(a: Column, b: Column, threshold: float, miss: float) -> Column:
    """Whether no batch of signature values rules the pair out; later batches are read only if needed."""
    differing, conditions = F.lit(0), []
    for k, least in enumerate(least_matches(threshold, miss)):
        bits = a[k].bitwiseXOR(b[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(bits)
        conditions.append(differing <= (k + 1) * PER_BATCH - least)
    return reduce(lambda x, y: x & y, conditions)


def _shingles_of(docs: DataFrame, classes: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the classes in ``ids`` (``id``), from one text of each."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    wanted = classes.join(ids, "id", "leftsemi").select("id", "first.*")
    texts = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
    texts = texts.join(broadcast_if_small(wanted), ["doc_id", "text_key"]).select("id", "text")
    return texts.distinct().mapInArrow(shingles, "id long, shingles array<long>")


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    sets = _shingles_of(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * common >= percent * (F.size("left") + F.size("right") - common))
        .select("a", "b")
    )


def _possible_members(docs: DataFrame, classes: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """For each class of ``ids``: its ``shingles``, and how many others of them have too, ``shared``.

    Two sets have no more in common than the smaller ``shared``. Classes for which that rules out any
    partner are left out.
    """
    sets = _shingles_of(docs, classes, ids).checkpoint()
    single = sets.select("id", F.explode("shingles").alias("shingle"))
    several = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    counts = single.join(several, "shingle").groupBy("id").agg(F.count("*").alias("shared"))
    return sets.join(counts, "id").where(100 * F.col("shared") >= percent * F.size("shingles"))


def _links_across(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs of components (``a``, ``b``) with a link between members that share a bucket.

    ``members`` holds ``key``, ``id``, ``component``, ``signature``, ``shingles`` and ``shared``. A large bucket is cut
    into parts by the size of its sets, and each two parts meet in a task of their own. Within a task, only
    members outside the largest component look for partners: every pair that matters has one of those.
    """
    least = least_matches(percent / 100, miss)

    def search(table: pa.Table) -> pa.Table:
        ids, components, shared, part = (table.column(c).to_numpy() for c in ("id", "component", "shared", "part"))
        names, component = np.unique(components, return_inverse=True)
        column = table.column("shingles").combine_chunks()
        bounds, values = column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten().to_numpy()
        sizes, bits = np.diff(bounds), table.column("signature").combine_chunks().flatten().to_numpy().view(np.uint64)
        bits = bits.reshape(len(ids), -1)
        # For each shingle, the members that have it.
        shingle = np.unique(values, return_inverse=True)[1]
        holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(shingle, kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.bincount(shingle))]).tolist()
        found: list[tuple[int, int]] = []
        for k in np.flatnonzero(component != np.bincount(component).argmax()).tolist():
            most = np.minimum(shared, shared[k])
            other = (component != component[k]) & (100 * most >= percent * (sizes + sizes[k] - most))
            if part.min() != part.max():
                other &= part != part[k]
            other = np.flatnonzero(other)
            differing = np.zeros(len(other), np.int64)
            for batch, matches in enumerate(least):
                unequal = bits[other, batch] ^ bits[k, batch]
                unequal |= unequal >> np.uint64(1)
                unequal |= unequal >> np.uint64(2)
                differing += np.bitwise_count(unequal & np.uint64(0x1111111111111111))
                stays = differing <= (batch + 1) * PER_BATCH - matches
                other, differing = other[stays], differing[stays]
            if len(other):
                having = [holders[first[s] : first[s + 1]] for s in shingle[bounds[k] : bounds[k + 1]].tolist()]
                common = np.bincount(np.concatenate(having), minlength=len(ids))[other]
                other = other[100 * common >= percent * (sizes[other] + sizes[k] - common)]
                found += [(int(names[component[k]]), int(names[j])) for j in np.unique(component[other])]
        return pa.table({name: pa.array([pair[i] for pair in found], pa.int64()) for i, name in enumerate("ab")})

    parts = members.groupBy("key").agg(F.ceil(F.sum(F.size("shingles")) / PART_SHINGLES).cast("int").alias("parts"))
    members = members.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    other_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = members.withColumn("other", other_part)
    members = members.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return members.groupBy("key", "low", "high").applyInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-5) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): its shingle count and component.

    Texts are linked if their shingle sets share at least ``percent`` % of their union. Returns
    ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (true for that document). A text of fewer than five words is one shingle. A text without
    words, or null, has none and is linked with nothing. Different texts under one id are documents of their
    own, which ``text_key`` tells apart. Rows without an id take the component of equal texts that have one; else
    their component is null and they are kept.
    """
    checkpoint_root(docs.sparkSession)
    sketch = sketches(docs).checkpoint()
    digest = ["set_a", "set_b"]
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    classes = (
        sketch.where("n_shingles > 0 and doc_id is not null")
        .groupBy(digest)
        .agg(first, F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("id", F.xxhash64(*digest))
        .checkpoint()
    )
    signatures = classes.select("id", "signature")
    buckets = classes.select("id", F.explode("bands").alias("key"))
    # XOR with the key orders the ids differently in each bucket, so each band compares with another member.
    order = F.col("id").bitwiseXOR(F.col("key").bitwiseAND(F.lit(2**62 - 1)))
    hubs = buckets.groupBy("key").agg(F.min(order).alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = hubs.withColumn("hub", F.col("hub").bitwiseXOR(F.col("key").bitwiseAND(F.lit(2**62 - 1))))
    shared = buckets.join(hubs, "key").checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("left"))
        right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("right"))
        both = pairs.join(left, "a").join(right, "b")
        return both.where(stays_likely(F.col("left"), F.col("right"), percent / 100, miss)).select("a", "b")

    pairs = shared.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    links = _confirmed(docs, classes, similar(pairs.distinct()), percent).checkpoint()
    components = connected_components(links).checkpoint()

    # What one bucket still holds in different components: compared pair by pair.
    named = shared.where("n > 2").join(components, F.col("id") == F.col("node"), "left")
    named = named.select("key", "id", F.coalesce("component", "id").alias("component"))
    split = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = named.join(split.where("low < high").select("key"), "key").checkpoint()
    members = _possible_members(docs, classes, open_buckets.select("id").distinct(), percent)
    members = members.join(signatures, "id").checkpoint()
    more = _links_across(open_buckets.join(members, "id"), percent, miss)
    joined = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("joined"))

    found = classes.join(components, F.col("id") == F.col("node"), "left")
    found = found.select(*digest, "first.doc_id", F.coalesce("component", "id").alias("component"))
    found = found.join(joined, "component", "left").withColumn("component", F.coalesce("joined", "component")).checkpoint()
    lowest = found.groupBy("component").agg(F.min("doc_id").alias("found"))
    found = found.join(lowest, "component").select(*digest, "found")
    component = F.coalesce("found", "doc_id")
    return sketch.select("doc_id", "text_key", "n_shingles", *digest).join(found, digest, "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )
