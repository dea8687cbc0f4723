"""Token ids on disk as compressed planes.

The ids of a corpus are one long sequence: the documents' ids one after the
other, in ascending doc_id order, each with its end id. A token table holds it
in records. A record covers whole documents and cuts its ids into blocks of a
fixed number. Each block is transposed: plane k holds byte k (or bit k) of every
id, so the rarely used high parts lie together, and each plane is compressed by
itself. The record's index holds the compressed size of every plane of every
block, so a reader can go straight to the blocks that it needs.

The table is written by Spark as Parquet with the planes in a binary column:
its commit step leaves no half-written files when an executor is lost, and it
reaches any store that Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.tokens import ID, encoder, text_slices
from changeflow.llm.work import ROW_KEY, with_row_key

BLOCK_IDS = 1 << 16
RECORD_IDS = 1 << 20
BITS = 8 * ID.itemsize
RECORD = "part int, part_start long, n_ids long, bits boolean, doc_ids binary, null_ids binary, doc_lengths binary, plane_sizes binary, planes binary"
TOKENS = "doc_id long, part int, part_start long, ids binary"


def to_planes(block: np.ndarray, bits: bool) -> np.ndarray:
    """A row for each byte (or bit, lowest first) of the ids of a block."""
    cells = block.astype(ID).view(np.uint8).reshape(-1, ID.itemsize)
    return np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1) if bits else np.ascontiguousarray(cells.T)


def from_planes(planes: np.ndarray, n: int, bits: bool) -> np.ndarray:
    """The ``n`` ids of a block."""
    cells = np.packbits(np.unpackbits(planes, axis=1, count=n).T, axis=1, bitorder="little") if bits else planes.T
    return np.ascontiguousarray(cells).view(ID).reshape(-1)


def pack_record(ids: np.ndarray, bits: bool) -> tuple[np.ndarray, bytes]:
    """The compressed size of each plane of each block, and all planes one after the other."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    cells = [squeeze(p.tobytes()) for i in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[i : i + BLOCK_IDS], bits)]
    return np.array([len(c) for c in cells], np.int64), b"".join(cells)


def unpack_record(sizes: np.ndarray, planes: bytes, n_ids: int, bits: bool, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` of a record, from the blocks that hold them."""
    last = n_ids if last is None else last
    each, ends = (BITS if bits else ID.itemsize), np.concatenate([[0], np.cumsum(sizes)])
    expand, out = zstandard.ZstdDecompressor().decompress, [np.zeros(0, ID)]
    for block in range(first // BLOCK_IDS, -(-last // BLOCK_IDS)):
        n = min(BLOCK_IDS, n_ids - block * BLOCK_IDS)
        rows = [np.frombuffer(expand(planes[ends[k] : ends[k + 1]]), np.uint8) for k in range(block * each, (block + 1) * each)]
        out.append(from_planes(np.stack(rows), n, bits))
    skip = first // BLOCK_IDS * BLOCK_IDS
    return np.concatenate(out)[first - skip : last - skip]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode every document and write the token table to ``path``.

    Null doc_ids come first; rows that share a doc_id keep their stored order.
    A null or empty text has the end id alone. An empty table writes no records.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], ID).tobytes()
        part, start, doc_ids, pieces, held = TaskContext.get().partitionId(), 0, [], [], 0

        def record() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), ID)
            sizes, planes = pack_record(ids, bits)
            known = np.array([d is not None for d in doc_ids])
            cells = [np.array([d or 0 for d in doc_ids], np.int64), ~known, np.array([len(p) // ID.itemsize for p in pieces], np.int64), sizes]
            row = [part, start, len(ids), bits, *[c.tobytes() for c in cells], planes]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

        for rows in text_slices(batches):
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                pieces.append(encode(text or "") + end)
                doc_ids.append(doc_id)
                held += len(pieces[-1]) // ID.itemsize
                if held >= RECORD_IDS:
                    yield record()
                    start, doc_ids, pieces, held = start + held, [], [], 0
        if pieces:
            yield record()

    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.bool_()] + [pa.binary()] * 5
    order = ["doc_id", *ROW_KEY]
    rows = with_row_key(docs, F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "text").mapInArrow(records, RECORD).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it) and ids as bytes."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = unpack_record(np.frombuffer(row["plane_sizes"], np.int64), row["planes"], row["n_ids"], row["bits"])
                lengths, missing = np.frombuffer(row["doc_lengths"], np.int64), np.frombuffer(row["null_ids"], bool)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=missing),
                    pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(row["part_start"] + ends - lengths),
                    pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                ], ["doc_id", "part", "part_start", "ids"])

    table = spark.read.schema(RECORD).parquet(path)
    # One row per written partition, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (
        table.mapInArrow(documents, TOKENS).join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids")
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """Per document of :func:`read_tokens`: doc_id, start, n_tokens and the CRC-32 of its ids."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / ID.itemsize).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
