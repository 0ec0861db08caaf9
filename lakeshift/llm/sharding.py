"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents are those with equal texts. They start in random shards. In each round, every
group's members move towards the shard that holds most of the group, as far as that shard's quota
allows. The state is one row for each group and shard, with a count, so a group of any size is a few
rows. A last step evens the shards out exactly. It moves documents without links first, which cuts
no link.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.session import checkpoint_root

ROUNDS = 4
ROWS_PER_BUCKET, MIN_BUCKETS = 100_000, 64
# A group larger than this share of a shard may be divided between shards.
DIVISIBLE = 0.05


def _chance(*of: Column | str) -> Column:
    """A number from 0 to 1 that depends on the given values only."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / (1 << 30)


def _lookup(values: dict[int, float], key: Column) -> Column:
    """The value of a shard, from a short list."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def propagate(members: DataFrame, shards: int, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """Shares of each group in each shard: ``group`` columns, ``shard``, ``n``.

    ``members`` holds ``group_a``, ``group_b``, ``shard`` and ``n``, one row for each group and shard.
    """
    group = ["group_a", "group_b"]
    state = members
    for turn in range(rounds):
        sizes = state.groupBy(group).agg(
            F.sum("n").alias("total"), F.max(F.struct("n", F.xxhash64(*group, "shard").alias("tie"), "shard")).alias("best")
        )
        wish = state.join(sizes.select(*group, "total", F.col("best.shard").alias("to")), group)
        flows = wish.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()  # shards x shards rows at most
        stay = {k: sum(r["n"] for r in flows if r["shard"] == r["to"] == k) for k in range(shards)}
        asked = {k: sum(r["n"] for r in flows if r["to"] == k != r["shard"]) for k in range(shards)}
        if not any(asked.values()):
            break
        # Room is what the quota leaves once all who want to leave have left; at least an even exchange.
        admitted = {k: min(1.0, max(0.0, capacity - stay[k]) / max(1, asked[k])) for k in range(shards)}
        share = _lookup(admitted, F.col("to"))
        whole = F.when(_chance(*group, F.lit(turn)) < share, F.col("n")).otherwise(0)
        part = F.floor(F.col("n") * share + _chance(*group, "shard", F.lit(turn)))
        moving = F.when(F.col("shard") == F.col("to"), 0).when(F.col("total") > DIVISIBLE * capacity, part).otherwise(whole)
        moved = wish.withColumn("moving", F.least("n", moving.cast("long")))
        ways = F.array(
            F.struct(F.col("shard").alias("shard"), (F.col("n") - F.col("moving")).alias("n")),
            F.struct(F.col("to").alias("shard"), F.col("moving").alias("n")),
        )
        state = moved.select(*group, F.inline(ways)).where("n > 0").groupBy(*group, "shard").agg(F.sum("n").alias("n"))
        state = state.checkpoint()
    return state


def assign_shards(docs: DataFrame, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt into shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` (from 0) and
    ``slot``, a gapless number within the shard. Equal texts share a shard as far as its quota
    allows; null and empty texts are equal. Repeated rows are placed once each.
    """
    checkpoint_root(docs.sparkSession)
    text, group = F.coalesce("text", F.lit("")), ["group_a", "group_b"]
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_a"),
        F.xxhash64(text, F.lit(1)).alias("group_b"),
    ).checkpoint()
    start = F.pmod(F.xxhash64("doc_id", "group_a"), F.lit(shards)).cast("int")
    members = rows.groupBy(*group, start.alias("shard")).agg(F.count("*").alias("n"))
    linked = members.groupBy(group).agg(F.sum("n").alias("total")).where("total > 1").select(group)
    count = rows.count()
    settled = propagate(members.join(linked, group).checkpoint(), shards, count / shards, rounds)

    # The members of a group are dealt over its shards by chance, in the settled proportions.
    upto = Window.partitionBy(group).orderBy("shard")
    within = settled.withColumn("upto", F.sum("n").over(upto) / F.sum("n").over(Window.partitionBy(group)))
    choices = within.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("choices"))
    chance = _chance("doc_id", "group_b")
    chosen = F.filter("choices", lambda c: c["upto"] > chance)[0]["shard"]
    placed = rows.join(choices, group, "left").select(
        "doc_id", "size", "text_crc32", *group, F.coalesce(chosen, start).alias("shard"), F.col("choices").isNotNull().alias("linked")
    )

    # Number the rows of each shard, linked ones first; what lies beyond its even share moves on.
    buckets = max(MIN_BUCKETS, count // ROWS_PER_BUCKET)
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "group_b"), F.lit(buckets)))
    cell = ["shard", "linked", "bucket"]
    before = Window.partitionBy("shard").orderBy(F.desc("linked"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy(cell).agg(F.count("*").alias("n")).checkpoint()
    sizes = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    offsets = cells.select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_cell = Window.partitionBy(cell).orderBy("doc_id", *group)
    numbered = placed.withColumn("rank", F.row_number().over(in_cell) - 1).join(offsets, cell)
    place = F.col("before") + F.col("rank")

    even = {k: count // shards + (k < count % shards) for k in range(shards)}
    surplus, first = {}, 0
    for k in range(shards):
        surplus[k] = first - even[k]
        first += max(0, sizes.get(k, 0) - even[k])
    moved_to, filled = [], 0
    for k in range(shards):
        room = even[k] - min(even[k], sizes.get(k, 0))
        if room:
            moved_to.append((filled + room, k, sizes.get(k, 0) - filled))
        filled += room
    order = place + _lookup(surplus, F.col("shard"))
    target = reduce(
        lambda rest, way: F.when(order < way[0], F.struct(F.lit(way[1]).alias("shard"), (order + way[2]).alias("slot"))).otherwise(rest),
        reversed(moved_to),
        F.struct(F.col("shard"), place.alias("slot")),
    )
    stays = place < _lookup(even, F.col("shard"))
    final = F.when(stays, F.struct(F.col("shard"), place.alias("slot"))).otherwise(target)
    return numbered.withColumn("final", final).select(
        "doc_id", "size", "text_crc32", F.col("final.shard").alias("shard"), F.col("final.slot").cast("long").alias("slot")
    )
