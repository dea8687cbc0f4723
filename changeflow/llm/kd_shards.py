"""Shards of near equal bytes that are compact in the documents' metadata.

The documents are points in a space with a dimension for each metadata column.
A node of the tree splits along its widest dimension at a weighted median, so
that its bytes divide as its shards do, until each leaf has the target bytes.
Readers that filter by source or by size then need a few of the shards only.

A split is found without sorting: each round sums the bytes of every node in
4096 strips of the range that is still open and goes on in the strip where the
median lies. Points with equal values are told apart by a hash, so a value that
a third of all rows share can be split too. Rows of one group, such as copies of a
text, have the same hash: they stay together unless they weigh too much for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.ids import dense_ids
from changeflow.llm.work import ROW_KEY, buckets_for, small_table, stored, sum_before

STRIPS = 4096
#: Positions along a dimension: 20 bits for the value, 20 for the group's hash, 12 for that of the row.
VALUE_STEPS, GROUP_STEPS, ROW_STEPS = 1 << 20, 1 << 20, 1 << 12
#: The error of a split that is small enough, and one that keeps a group whole, as parts of a shard's bytes.
TOLERANCE, GROUP_TOLERANCE = 0.001, 0.05
ROWS_PER_GROUP = 1_000


def with_rank(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the place of a text among all different ones of its column; null comes first, as 0."""
    values = dense_ids(rows.where(F.col(column).isNotNull()).select(F.col(column).alias("_value")).distinct(), ["_value"], 0, name)
    ranked = rows.join(stored(values, "ranks"), F.col(column) == F.col("_value"), "left")
    return ranked.select(*rows.columns, F.coalesce(name, F.lit(0)).alias(name))


def kd_shards(rows: DataFrame, dimensions: list[Column], size: str, target_bytes: int, group: Column | None = None) -> DataFrame:
    """Add shard (from 0) to ``rows``, which need a row key and a positive ``size``.

    Rows with the same ``group``, whose dimensions must be equal too, stay together
    if that costs a split no more than a twentieth of a shard.
    The number of shards follows from the target. The driver holds a few
    numbers for each shard and nothing of the rows. An empty table stays empty.
    """
    spark, names = rows.sparkSession, [f"axis_{i}" for i in range(len(dimensions))]
    points = stored(rows.select(*ROW_KEY, F.col(size).alias("bytes"), *[c.cast("double").alias(n) for n, c in zip(names, dimensions)], *([] if group is None else [group.alias("together")])), "points")
    group = None if group is None else F.col("together")
    total, *ends = points.agg(F.sum("bytes"), *[f(n) for n in names for f in (F.min, F.max)]).first()
    own = F.xxhash64(*ROW_KEY)
    tie = F.pmod(own if group is None else F.xxhash64(group), F.lit(GROUP_STEPS)) * ROW_STEPS + F.pmod(F.shiftright(own, 20), F.lit(ROW_STEPS))
    places = []
    for n, low, high in zip(names, ends[::2], ends[1::2]):
        share = (F.col(n) - F.lit(low)) / F.lit(high - low) if total and high > low else F.lit(0.0)
        places.append(F.floor(share * (VALUE_STEPS - 1)) * (GROUP_STEPS * ROW_STEPS) + tie)
    points = stored(points.select(*ROW_KEY, "bytes", F.array(*places).alias("at"), F.lit(0).alias("node")), "points")

    leaves = {0: max(1, -(-(total or 0) // target_bytes))}  # first shard of each open node: its number of shards
    while any(n > 1 for n in leaves.values()):
        splits = _split(points, leaves, len(names), target_bytes)
        table = small_table(spark, [(node, dim, cut, node + leaves[node] // 2) for node, (dim, cut) in splits.items()], "node int, dim int, cut long, right int")
        moved = F.when(F.element_at("at", F.col("dim") + 1) >= F.col("cut"), F.col("right")).otherwise(F.col("node"))
        points = stored(points.join(F.broadcast(table), "node", "left").select(*ROW_KEY, "bytes", "at", moved.alias("node")), "points")
        leaves = {at: n for node, k in leaves.items() for at, n in ((node, k // 2 or 1), (node + k // 2, k - k // 2)) if k > 1 or at == node}
    return rows.join(points.select(*ROW_KEY, F.col("node").alias("shard")), ROW_KEY)


def _strip(span: int) -> int:
    """The width of a strip of an open range: whole groups until the range lies within one."""
    step = -(-span // STRIPS)
    return -(-step // ROW_STEPS) * ROW_STEPS if span > ROW_STEPS else step


def _split(points: DataFrame, leaves: dict[int, int], dimensions: int, target_bytes: int) -> dict[int, tuple[int, int]]:
    """For each node with several shards: its widest dimension, and the position where to cut it."""
    spark = points.sparkSession
    spans = [f(F.element_at("at", d + 1)) for d in range(dimensions) for f in (F.min, F.max)]
    search, done = {}, {}
    for node, total, *ends in points.groupBy("node").agg(F.sum("bytes"), *spans).collect():
        if (k := leaves[node]) > 1:
            dim = max(range(dimensions), key=lambda d: ends[2 * d + 1] - ends[2 * d])
            search[node] = dim, ends[2 * dim] // ROW_STEPS * ROW_STEPS, ends[2 * dim + 1] + 1, total * (k // 2) / k
    while search:
        table = small_table(spark, [(node, dim, low, _strip(high - low), high, goal) for node, (dim, low, high, goal) in search.items()],
                            "node int, dim int, low long, step long, high long, goal double")
        at = F.element_at("at", F.col("dim") + 1)
        strips = (
            points.join(F.broadcast(table), "node").where((at >= F.col("low")) & (at < F.col("high")))
            .groupBy("node", "low", "step", "goal", F.floor((at - F.col("low")) / F.col("step")).alias("strip")).agg(F.sum("bytes").alias("bytes"))
            .withColumn("up_to", F.sum("bytes").over(Window.partitionBy("node").orderBy("strip")))
        )
        first = strips.where("up_to >= goal").groupBy("node", "low", "step", "goal").agg(F.min(F.struct("strip", "bytes", "up_to")).alias("s"))
        found = {r["node"]: r for r in first.collect()}
        for node, (dim, _, _, _) in list(search.items()):
            r = found[node]
            low = r["low"] + r["s"]["strip"] * r["step"]
            before = r["s"]["up_to"] - r["s"]["bytes"]
            whole = r["step"] == ROW_STEPS and r["s"]["bytes"] <= GROUP_TOLERANCE * target_bytes
            if r["step"] == 1 or whole or r["s"]["bytes"] <= TOLERANCE * target_bytes:
                nearer = r["s"]["up_to"] - r["goal"] < r["goal"] - before
                done[node] = dim, low + r["step"] * nearer
                del search[node]
            else:
                search[node] = dim, low, low + r["step"], r["goal"] - before
    return done


def with_slots(shards: DataFrame) -> DataFrame:
    """Add slot: a number for each row of a shard, from 0 and without gaps."""
    groups = buckets_for(shards.count(), ROWS_PER_GROUP)
    return sum_before(shards, ["shard"], F.pmod(F.xxhash64(*ROW_KEY), F.lit(groups)), ROW_KEY, F.lit(1), "slot")
