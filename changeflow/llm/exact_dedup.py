"""Exact duplicates, found by looking digests up in a minimal perfect hash of earlier ones.

A corpus grows by batches. The digests of all texts seen before are kept as an
index: one row per bucket, holding a minimal perfect hash and, in the slot that
the hash gives a digest, the full digest, the row that won it and how many rows
had it. A batch is first reduced to its distinct digests and then looked up. A
perfect hash sends a digest that it has never seen to some slot too, so the 32
stored bytes decide: equal bytes make a repeat, anything else is a new text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.work import ROW_KEY, buckets_for, stored, with_row_key

DIGESTS_PER_BUCKET = 50_000
WINNER = ["no_id", "doc_id", *ROW_KEY]
GROUPS = "bucket int, digest binary, no_id boolean, doc_id long, row_file long, row_index long, n long"
INDEX = "bucket int, level_sizes binary, bits binary, digests binary, winners binary, counts binary"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row key and the SHA-256 digest of the normalised text, stored."""
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    return stored(with_row_key(docs, F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")), "digests")


def group_digests(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest: its bucket, its first row (smallest doc_id, null last) and its count."""
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY))
    return (
        rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
        .select(bucket.alias("bucket"), "digest", "first.*", "n")
    )


class PerfectHash:
    """A minimal perfect hash of 128-bit keys: n keys get the slots 0 to n - 1.

    Level by level the keys left over are thrown into twice as many places. A
    key alone in its place sets that place's bit and is done; the others go on
    to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.rank = np.cumsum(bits, dtype=np.int64) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        h = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((h ^ (h >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            if len(sizes) == 200:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 2 * len(keys)
            place = cls._place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that are surely not members."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + self._place(keys[open_], level, int(size))
            hit = self.bits[at]
            out[open_[hit]] = self.rank[at[hit]]
            open_ = open_[~hit]
        return out


def _digest_words(column: pa.ChunkedArray) -> np.ndarray:
    """Digests of 32 bytes as rows of four integers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _winners(table: pa.Table) -> np.ndarray:
    out = np.zeros((table.num_rows, len(WINNER)), np.int64)
    for i, name in enumerate(WINNER):
        out[:, i] = table[name].cast(pa.int64()).fill_null(0).to_numpy()
    return out


def _build_bucket(table: pa.Table) -> pa.Table:
    keys = _digest_words(table["digest"])
    hashed = PerfectHash.build(keys[:, :2])
    order = np.argsort(hashed.slots(keys[:, :2]))
    cells = [hashed.sizes, np.packbits(hashed.bits), keys[order], _winners(table)[order], table["n"].to_numpy()[order]]
    names = ["level_sizes", "bits", "digests", "winners", "counts"]
    return pa.table({"bucket": table["bucket"][:1]} | {n: pa.array([c.tobytes()], pa.binary()) for n, c in zip(names, cells)})


def build_index(groups: DataFrame) -> DataFrame:
    """The index of historical digests, a row per bucket; from :func:`group_digests`."""
    return groups.groupBy("bucket").applyInArrow(_build_bucket, INDEX)


def _look_up(index: pa.Table, batch: pa.Table) -> pa.Table:
    words, winners, counts = _digest_words(batch["digest"]), _winners(batch), batch["n"].to_numpy().copy()
    bucket = (index if index.num_rows else batch)["bucket"][0].as_py()
    if index.num_rows:
        cell = {name: np.frombuffer(index[name][0].as_py(), kind) for name, kind in
                (("level_sizes", np.int64), ("bits", np.uint8), ("digests", np.uint64), ("winners", np.int64), ("counts", np.int64))}
        bits = np.unpackbits(cell["bits"], count=int(cell["level_sizes"].sum())).astype(bool)
        known, old = cell["digests"].reshape(-1, 4), cell["winners"].reshape(-1, len(WINNER)).copy()
        slot = PerfectHash(cell["level_sizes"], bits).slots(words[:, :2])
        repeat = (slot >= 0) & (known[slot] == words).all(axis=1)
        at, new = slot[repeat], winners[repeat]
        total = cell["counts"].copy()
        total[at] += counts[repeat]
        both = np.stack([old[at], new])  # the smaller row wins, compared column by column
        earlier = np.lexsort((both[..., 3], both[..., 2], both[..., 1], both[..., 0]), axis=0)[0]
        old[at] = np.where(earlier[:, None] == 0, old[at], new)
        words = np.concatenate([known, words[~repeat]])
        winners = np.concatenate([old, winners[~repeat]])
        counts = np.concatenate([total, counts[~repeat]])
    no_id = winners[:, 0].astype(bool)
    return pa.table({
        "bucket": pa.array(np.full(len(words), bucket, np.int32)),
        "digest": pa.array([row.tobytes() for row in words], pa.binary()),
        "no_id": pa.array(no_id),
        "doc_id": pa.array(winners[:, 1], mask=no_id),
        "row_file": pa.array(winners[:, 2]),
        "row_index": pa.array(winners[:, 3]),
        "n": pa.array(counts),
    })


def merge_batch(index: DataFrame, batch: DataFrame) -> DataFrame:
    """The groups of history and batch together, a row per distinct digest.

    Members of the index add to their group; digests that it doesn't hold stay
    groups of their own. Both sides must have been cut into the same buckets.
    """
    return index.groupBy("bucket").cogroup(batch.groupBy("bucket")).applyInArrow(_look_up, GROUPS)


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    The lower half of the ids is taken as the history, the rest as a new batch.
    Returns doc_id, row key, digest, keep_id, group_size and kept. Of a group,
    the row with the smallest doc_id stays (null ids last; of rows that share
    it, the first stored one), so exactly one row per distinct text is kept. A
    null text counts as empty. An empty table gives an empty result.
    """
    rows = digests(docs)
    n, middle = rows.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", 0.5)).first()
    buckets = buckets_for(n, DIGESTS_PER_BUCKET)
    old = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    index = build_index(group_digests(rows.where(old), buckets))
    groups = merge_batch(index, group_digests(rows.where(~old), buckets)).select(
        "digest", F.col("doc_id").alias("keep_id"), *[F.col(c).alias(f"keep_{c}") for c in ROW_KEY], F.col("n").alias("group_size"))
    kept = F.lit(True)
    for c in ROW_KEY:
        kept &= F.col(c) == F.col(f"keep_{c}")
    return rows.join(groups, "digest").select("doc_id", *ROW_KEY, "digest", "keep_id", "group_size", kept.alias("kept"))
