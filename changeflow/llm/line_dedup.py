"""Lines that many documents repeat, in an index to which documents are added and removed.

The exact table says how often each document has each line. It is cut into shards,
and a cuckoo filter for each shard holds a fingerprint of every line in it. A new
batch asks the filters first: what they don't know is surely new, and only the rest
is looked up in the exact table. Unlike a Bloom filter, a cuckoo filter can forget a
line once its last document is gone, so the deduplication can be undone document by
document: the next document that holds the line gets it back.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.shingles import mixed, text_chunks
from changeflow.llm.work import buckets_for, stored

#: Lines with fewer characters are never dropped.
LEAST_CHARS = 10
#: Lines in a shard at most, on average, and buckets of its filter: half of the cells stay free.
KEYS_PER_SHARD, BUCKETS = 1 << 18, 1 << 17
WHITE_SPACE = " \t\n\v\f\r"
HOLDERS = "digest binary, doc long, lines long"
FILTERS = "shard int, cells binary"
KEPT = "doc_id long, text string, n_lines long, n_dropped long"
#: Stands for a null doc_id: such rows come last.
NO_ID = (1 << 63) - 1


class LineIndex(NamedTuple):
    """What is known of the lines so far."""

    holders: DataFrame  #: a row for each line and document that has it
    filters: DataFrame  #: a cuckoo filter for each shard of lines
    shards: int
    keys: int  #: different lines


def line_digests(lines: list[str]) -> list[bytes | None]:
    """A digest of each line's key, the line without white space around it and with A-Z as a-z; None for short ones."""
    keys = (line.strip(WHITE_SPACE) for line in lines)
    return [hashlib.blake2b(k.encode().lower(), digest_size=16).digest() if len(k) >= LEAST_CHARS else None for k in keys]


class CuckooFilter:
    """Fingerprints of 128-bit keys, four to a bucket. Each key has two buckets that it can be in."""

    def __init__(self, cells: bytes | None = None, buckets: int = BUCKETS):
        """A filter from its stored cells, or an empty one with a power of two of ``buckets``."""
        self.cells = np.frombuffer(cells, np.uint16).reshape(-1, 4).copy() if cells else np.zeros((buckets, 4), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = np.maximum(keys[:, 1] & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return (keys[:, 0] & np.uint64(len(self.cells) - 1)).astype(np.int64), mark

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added; never False for one that was."""
        bucket, mark = self._places(keys)
        return ((self.cells[bucket] == mark[:, None]) | (self.cells[self._other(bucket, mark)] == mark[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Add keys that aren't in yet. All look for a free cell at once; those without one push another out."""
        bucket, mark = self._places(keys)
        draw = np.random.default_rng(len(keys))
        for turn in range(1_000):
            order = np.argsort(bucket, kind="stable")
            bucket, mark = bucket[order], mark[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.cells[bucket] == 0
            fits = rank < free.sum(axis=1)
            cell = np.argmax(np.cumsum(free, axis=1) == rank[:, None] + 1, axis=1)
            self.cells[bucket[fits], cell[fits]] = mark[fits]
            bucket, mark = bucket[~fits], mark[~fits]
            if not len(bucket):
                return
            if turn:  # both buckets were full: the first in line of each takes a random cell
                first = np.flatnonzero(np.diff(bucket, prepend=-1))
                at = bucket[first], draw.integers(0, 4, len(first))
                out = self.cells[at]
                self.cells[at], mark[first] = mark[first], out
            bucket = self._other(bucket, mark)
        raise OverflowError("too many keys for this filter")

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added."""
        bucket, mark = self._places(keys)
        while len(bucket):
            here = (self.cells[bucket] == mark[:, None]).any(axis=1)
            at = np.where(here, bucket, self._other(bucket, mark))
            cell = at * 4 + (self.cells[at] == mark[:, None]).argmax(axis=1)
            _, first = np.unique(cell, return_index=True)  # keys with the same fingerprint have a cell each
            self.cells.reshape(-1)[cell[first]] = 0
            rest = np.ones(len(bucket), bool)
            rest[first] = False
            bucket, mark = bucket[rest], mark[rest]


def _keys(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint64).reshape(-1, 2)


def _filter_of(table: pa.Table) -> CuckooFilter:
    return CuckooFilter(table["cells"][0].as_py() if table.num_rows else None)


def _sharded(digests: DataFrame, shards: int) -> DataFrame:
    return digests.select(F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"), "digest").groupBy("shard")


def _maybe_known(index: LineIndex, digests: DataFrame) -> DataFrame:
    """The digests that the filters don't rule out."""
    def ask(filters: pa.Table, asked: pa.Table) -> pa.Table:
        return asked.select(["digest"]).filter(pa.array(_filter_of(filters).holds(_keys(asked))))

    return index.filters.groupBy("shard").cogroup(_sharded(digests, index.shards)).applyInArrow(ask, "digest binary")


def _changed_filters(index: LineIndex, digests: DataFrame, change: str) -> DataFrame:
    """The filters after ``change``, which is to add or to remove the digests."""
    def apply(filters: pa.Table, changed: pa.Table) -> pa.Table:
        held, shard = _filter_of(filters), (filters if filters.num_rows else changed)["shard"][:1]
        getattr(held, change)(_keys(changed))
        return pa.table({"shard": shard, "cells": pa.array([held.cells.tobytes()], pa.binary())})

    return stored(index.filters.groupBy("shard").cogroup(_sharded(digests, index.shards)).applyInArrow(apply, FILTERS), "filters")


def empty_index(like: DataFrame) -> LineIndex:
    """An index without documents, in the session of ``like``."""
    spark = like.sparkSession
    return LineIndex(spark.createDataFrame([], HOLDERS), spark.createDataFrame([], FILTERS), 1, 0)


def held_lines(docs: DataFrame) -> DataFrame:
    """How often each document has each line that could be dropped."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_chunks(batches):
            found = [Counter(line_digests((text or "").split("\n"))) for text in rows["text"].to_pylist()]
            held = [(digest, doc, n) for doc, lines in zip(rows["doc"].to_pylist(), found) for digest, n in lines.items() if digest]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*held)) or [[]] * 3, (pa.binary(), pa.int64(), pa.int64()))], ["digest", "doc", "lines"])

    return docs.select(_doc(docs).alias("doc"), "text").mapInArrow(count, HOLDERS)


def _doc(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))


def add_documents(index: LineIndex, docs: DataFrame) -> tuple[LineIndex, DataFrame]:
    """The index with ``docs`` in it too, and what that changes: digest, doc, dropped.

    A line stays in the document with the smallest id that has it, so a document
    that comes late but has a smaller id takes the line over from an older one.
    Documents with an id that is in the index already must be removed first.
    """
    new = stored(held_lines(docs), "lines")
    groups = stored(new.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "groups")
    known = index.holders.join(_maybe_known(index, groups.select("digest")), "digest").groupBy("digest").agg(F.min("doc").alias("before"))
    groups = stored(groups.join(known, "digest", "left"), "known")

    shared = stored(groups.where("first < last OR before IS NOT NULL").select("digest", "before", F.least("first", "before").alias("stays")), "shared")
    dropped = new.join(shared, "digest").where("doc <> stays").select("digest", "doc")
    taken_over = shared.where("before > stays").select("digest", F.col("before").alias("doc"))
    changes = stored(dropped.unionByName(taken_over).withColumn("dropped", F.lit(True)), "changes")

    unknown = groups.where("before IS NULL").select("digest")
    keys, holders = index.keys + unknown.count(), index.holders.unionByName(new)
    shards = buckets_for(keys, KEYS_PER_SHARD)
    if shards > index.shards:  # deal all lines anew, with room to grow
        index = empty_index(docs)._replace(shards=2 * shards)
        unknown = holders.select("digest").distinct()
    return LineIndex(holders, _changed_filters(index, unknown, "add"), index.shards, keys), changes


def remove_documents(index: LineIndex, ids: DataFrame) -> tuple[LineIndex, DataFrame]:
    """The index without the documents in ``ids`` (doc_id), and the lines that others get back: digest, doc, dropped."""
    gone_ids = ids.select(_doc(ids).alias("doc")).distinct()
    gone = stored(index.holders.join(gone_ids, "doc", "left_semi").groupBy("digest").agg(F.min("doc").alias("before")), "gone")
    holders = stored(index.holders.join(gone_ids, "doc", "left_anti").select("digest", "doc", "lines"), "holders")
    left = holders.join(gone, "digest").groupBy("digest", "before").agg(F.min("doc").alias("doc"))
    left = stored(left, "left")
    changes = left.where("doc > before").select("digest", "doc", F.lit(False).alias("dropped"))
    forgotten = stored(gone.join(left, "digest", "left_anti").select("digest"), "forgotten")
    return LineIndex(holders, _changed_filters(index, forgotten, "remove"), index.shards, index.keys - forgotten.count()), changes


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Every document without its ``dropped`` lines (digest, doc): doc_id, text, n_lines (before) and n_dropped.

    The lines that stay are joined by line feeds. A null or empty text is one empty line.
    """
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_chunks(batches):
            kept, before, after = [], [], []
            for text, gone in zip(rows["text"].to_pylist(), rows["gone"].to_pylist()):
                lines = (text or "").split("\n")
                gone = set(gone or ())
                stay = [line for line, digest in zip(lines, line_digests(lines)) if digest not in gone] if gone else lines
                kept.append("\n".join(stay))
                before.append(len(lines))
                after.append(len(stay))
            n = np.array(before, np.int64)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(kept, pa.string()), pa.array(n), pa.array(n - np.array(after, np.int64))], [f.split()[0] for f in KEPT.split(", ")])

    lists = dropped.groupBy("doc").agg(F.collect_list("digest").alias("gone"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _doc(docs).alias("doc"))
    return texts.join(lists, "doc", "left").select("doc_id", "text", "gone").mapInArrow(drop, KEPT)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document of ``docs`` without the lines that a document with a smaller id has too.

    The lower half of the ids is added to the index first, then the rest. Rows
    that share an id count as one document, and so do all rows without an id,
    which come last. An empty table gives an empty result. See :func:`without_lines`.
    """
    middle = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    index, first = add_documents(empty_index(docs), docs.where(early))
    _, second = add_documents(index, docs.where(~early))
    return without_lines(docs, first.unionByName(second))
