"""Near duplicates by min-max hashing, with every link confirmed on the full shingle sets.

A document is the set of its word shingles. Each hash function of the signature
orders all shingles anew; both the first and the last shingle of a document are
kept, so a function gives two values where plain min-hashing gives one. Each
agrees between two documents with the probability of their Jaccard similarity.
``rows`` values make a band, and documents that agree in a band are candidates.

Documents with the same set are one node from the start. Candidates of a band are
then compared exactly in blocks of bounded size that all hold the group's first
node, which links the copies of a text however many there are. Only groups that
hold several blocks and still fall into several components need their blocks
compared with each other. What leaves a comparison is at most one link per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.ids import dense_ids
from changeflow.llm.components import components
from changeflow.llm.shingles import mixed, numbers, shingle_hashes, text_chunks, word_hashes
from changeflow.llm.work import ROW_KEY, stored, with_row_key

#: The most nodes, and about the most shingles, that are compared at once.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 19
SIGNATURES = "doc_id long, row_file long, row_index long, n_shingles long, digest binary, bands array<long>"
SETS = "node long, shingles binary"
LINKS = "a long, b long"


def signatures(docs: DataFrame, width: int, rows: int, bands: int) -> DataFrame:
    """Per row: the size and digest of its shingle set, and its band hashes (null without words)."""
    functions = rows * bands // 2
    factors, shifts, parts = numbers(functions, 5), numbers(functions, 6), numbers(rows, 7)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, data, offsets in text_chunks(batches):
            shingles, bounds = shingle_hashes(*word_hashes(data, offsets), width)
            full = np.flatnonzero(np.diff(bounds))
            extremes = np.empty((2, functions, len(full)), np.uint64)
            for k in range(functions if len(full) else 0):
                order = shingles * factors[k] + shifts[k]
                np.minimum.reduceat(order, bounds[full], out=extremes[0, k])
                np.maximum.reduceat(order, bounds[full], out=extremes[1, k])
            hashes = mixed((extremes.reshape(bands, rows, len(full)) * parts[:, None]).sum(axis=1)).view(np.int64).T
            sizes, digests, found = np.zeros(chunk.num_rows, np.int64), [None] * chunk.num_rows, [None] * chunk.num_rows
            for i, band in zip(full, hashes):
                one = distinct(shingles[bounds[i] : bounds[i + 1]])
                sizes[i], digests[i], found[i] = len(one), hashlib.blake2b(one.tobytes(), digest_size=16).digest(), band
            columns = [chunk[c] for c in ("doc_id", *ROW_KEY)] + [pa.array(sizes), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SIGNATURES.split(", ")])

    return with_row_key(docs, F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, SIGNATURES)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each of ``nodes`` (node and row key), as sorted 64-bit hashes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, data, offsets in text_chunks(batches):
            shingles, bounds = shingle_hashes(*word_hashes(data, offsets), width)
            sets = [distinct(shingles[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([chunk["node"], pa.array(sets, pa.binary())], ["node", "shingles"])

    return with_row_key(docs, "text").join(nodes, ROW_KEY).select("node", "text").mapInArrow(collect, SETS)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with directly or over others.

    Two sets are linked if 100 * their intersection is at least ``percent`` *
    their union. The intersections of all sets are counted at once, as products
    of a matrix that says which set holds which shingle.
    """
    sizes = np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    owner, column = owner[shared[at]], column[at[shared[at]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += (holds @ holds.T).astype(np.int64)
    link = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:  # take the least label among those linked, until nothing changes
        least = np.where(link, label, len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the nodes of each block (an array column ``nodes``), at most one per node and block.

    A task reads its blocks one after the other and holds the sets of one only.
    """
    members = blocks.select("nodes").distinct().select(F.xxhash64("nodes").alias("block"), F.explode("nodes").alias("node"))
    members = stored(members, "members")

    def links_of(nodes: list[int], sets: list[bytes]) -> pa.RecordBatch:
        label = linked([np.frombuffer(s, np.uint64) for s in sets], percent)
        other, nodes = np.flatnonzero(label != np.arange(len(nodes))), np.array(nodes, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(nodes[label[other]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, sets = None, [], []
        for rows in batches:
            for at, node, held in zip(rows["block"].to_pylist(), rows["node"].to_pylist(), rows["shingles"]):
                if at != block:
                    if nodes:
                        yield links_of(nodes, sets)
                    block, nodes, sets = at, [], []
                nodes.append(node)
                sets.append(held.as_py())
        if nodes:
            yield links_of(nodes, sets)

    return members.join(sets, "node").repartition("block").sortWithinPartitions("block", "node").mapInArrow(compare, LINKS)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 5, bands: int = 32) -> DataFrame:
    """Every row of ``docs`` with its component of near duplicates.

    Texts are linked when their sets of ``width``-word shingles have ``percent``
    or more of their union in common. Returns doc_id, row key, n_shingles,
    component_id (the smallest doc_id of the component) and kept, which holds
    for the first row of each component: that with the smallest doc_id, null
    ids last. Texts that are null or without words have no shingle, are linked
    with nothing and are kept. An empty table gives an empty result.
    """
    signed = stored(signatures(docs, width, rows, bands), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)).alias("first")
    texts = signed.where("n_shingles > 0").groupBy("digest").agg(first).select("digest", "first.*")
    nodes = stored(dense_ids(texts, ["no_id", "doc_id", *ROW_KEY], 0, "node").drop("no_id"), "nodes")

    banded = signed.join(nodes.select("node", *ROW_KEY), ROW_KEY).select("node", "n_shingles", F.posexplode("bands").alias("band", "value"))
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / (BLOCK_NODES / 2)), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    groups = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n"), parts.alias("parts"), F.min("node").alias("hub")).where("n > 1")
    groups = stored(groups.drop("n"), "groups")  # read anew, so that Spark can split a band that many texts share
    members = stored(banded.join(groups, ["band", "value"]), "candidates")
    sets = stored(shingle_sets(docs, nodes.join(members.select("node").distinct(), "node").select("node", *ROW_KEY), width), "sets")

    # Each block holds the group's first node, so that a group of copies is linked in one pass.
    block = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = members.groupBy("band", "value", "parts", "hub", block.alias("block")).agg(F.collect_list("node").alias("others"))
    blocks = stored(blocks.withColumn("nodes", F.array_sort(F.array_union("others", F.array("hub")))), "blocks")
    links = stored(_compare(blocks, sets, percent), "links")
    labels = components(links)

    # Groups of several blocks that aren't one component yet: compare the blocks with each other.
    label = F.coalesce("component", "node")
    large = blocks.where("parts > 1")
    spread = (
        large.select("band", "value", "block", F.explode("nodes").alias("node")).join(labels, "node", "left")
        .groupBy("band", "value", "block").agg(F.min(label).alias("low"), F.max(label).alias("high"))
    )
    large = stored(large.join(spread, ["band", "value", "block"]).select("band", "value", "block", "nodes", "low", "high"), "large")
    if not large.isEmpty():
        x, y = large.alias("x"), large.alias("y")
        same = (F.col("x.band") == F.col("y.band")) & (F.col("x.value") == F.col("y.value")) & (F.col("x.block") < F.col("y.block"))
        apart = F.greatest("x.high", "y.high") > F.least("x.low", "y.low")
        pairs = x.join(y, same & apart).select(F.array_sort(F.array_union("x.nodes", "y.nodes")).alias("nodes"))
        labels = components(links.unionByName(_compare(pairs, sets, percent)))

    named = nodes.join(stored(labels, "components"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = nodes.select(F.col("node").alias("component"), F.col("doc_id").alias("component_id"), *[F.col(c).alias(f"head_{c}") for c in ROW_KEY])
    classes = named.join(heads, "component").select("digest", "component_id", *[f"head_{c}" for c in ROW_KEY])
    kept = F.lit(True)
    for c in ROW_KEY:
        kept &= F.col(c) == F.col(f"head_{c}")
    joined = signed.select("doc_id", *ROW_KEY, "n_shingles", "digest").join(classes, "digest", "left")
    alone = F.col("n_shingles") == 0
    return joined.select("doc_id", *ROW_KEY, "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), (alone | kept).alias("kept"))
