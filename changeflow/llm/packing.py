"""Packing documents into training sequences of a fixed length.

How well pieces fit depends on their lengths alone, and there are never more
lengths than a sequence has places. So the corpus is first counted by length,
and the plan is made from these counts: start with the longest piece left, then
look for one, two or three lengths that fill its gap exactly, and use that
combination as often as its lengths last. Only where no exact filling exists
does the longest piece that fits go in. Spark then numbers the pieces of each
length and deals them to the places that the plan has for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.token_planes import from_planes, to_planes
from changeflow.llm.tokens import ID, by_slice, encoder, text_slices
from changeflow.llm.work import ROW_KEY, buckets_for, small_table, stored, sum_before, with_row_key

ROWS_PER_GROUP = 1_000
PIECES = "doc_id long, row_file long, row_index long, piece int, start long, length int, ids binary"
SEQUENCES = "sequence_id long, doc_ids array<long>, lengths array<int>, n_tokens long, ids binary"
PLACES = "length int, first long, last long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, form: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """The documents' ids, each with its end id, cut every ``capacity`` ids; a null text is empty.

    ``form`` is applied to the bytes of each piece's ids.
    """
    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        encode, end = encoder(tokenizer).encode, np.array([end_id], ID).tobytes()
        of, piece, start, ids = [], [], [], []
        for i, text in enumerate(rows["text"].to_pylist()):
            whole = encode(text or "") + end
            for k, at in enumerate(range(0, len(whole), capacity * ID.itemsize)):
                of.append(i)
                piece.append(k)
                start.append(k * capacity)
                ids.append(whole[at : at + capacity * ID.itemsize])
        columns = [rows[c].take(pa.array(of, pa.int64())) for c in ("doc_id", *ROW_KEY)]
        columns += [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // ID.itemsize for x in ids], pa.int32()), pa.array(map(form, ids), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECES.split(", ")])

    return with_row_key(docs, F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(by_slice(cut), PIECES)


def _exact_filling(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths that are left and add up to ``gap``, longest first; else none."""
    if left[gap]:
        return [gap]
    there = left[: gap + 1] > 0
    pairs = there & there[::-1]
    if gap % 2 == 0 and left[gap // 2] < 2:
        pairs[gap // 2] = False
    if pairs.any():
        a = int(np.flatnonzero(pairs)[-1])
        return [a, gap - a]
    size = 1 << (2 * gap + 1).bit_length()
    sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)[: gap + 1] > 0.5  # by two lengths, perhaps the same one twice
    for a in np.flatnonzero(there & sums[::-1])[::-1]:
        two = gap - int(a)
        for b in np.flatnonzero(there[: two + 1] & there[: two + 1][::-1])[::-1]:
            filling = [int(a), int(b), two - int(b)]
            if all(left[x] >= n for x, n in Counter(filling).items()):
                return filling
            if b * 2 < two:
                break
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first, last, sequence_id, offset).

    The pieces of that length with the numbers ``first`` to before ``last`` go
    to one sequence each, from ``sequence_id`` on, at ``offset``. Each step of
    the plan uses up a length or nearly so, so its size depends on
    ``capacity`` and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, places, sequence = np.zeros(capacity + 1, np.int64), [], 0
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return places
        row, gap = [longest], capacity - longest
        left[longest] -= 1
        while gap:
            if filling := _exact_filling(left, gap):
                row += filling
                for x in filling:
                    left[x] -= 1
                break
            fits = np.flatnonzero(left[1 : gap + 1])
            if not len(fits):
                break
            row.append(int(fits[-1]) + 1)
            left[row[-1]] -= 1
            gap -= row[-1]
        each = Counter(row)
        times = 1 + min(int(left[x]) // n for x, n in each.items())
        offset = 0
        for x in row:
            places.append((x, int(used[x]), int(used[x]) + times, sequence, offset))
            used[x] += times
            offset += x
        for x, n in each.items():
            left[x] -= n * (times - 1)
        sequence += times


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to stored pieces (row key, piece, length)."""
    spark = pieces.sparkSession
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = small_table(spark, plan_sequences(counts, capacity), PLACES)
    groups = small_table(spark, [(x, buckets_for(n, ROWS_PER_GROUP)) for x, n in counts.items()], "length int, groups int")
    key = [*ROW_KEY, "piece"]
    group = F.pmod(F.xxhash64(*key), "groups")
    numbered = sum_before(pieces.join(F.broadcast(groups), "length"), ["length"], group, key, F.lit(1), "number")
    p = F.broadcast(places).alias("p")
    fits = (F.col("n.length") == F.col("p.length")) & (F.col("number") >= F.col("p.first")) & (F.col("number") < F.col("p.last"))
    return numbered.alias("n").join(p, fits).select(
        *[F.col(f"n.{c}") for c in pieces.columns], (F.col("p.sequence_id") + F.col("number") - F.col("p.first")).alias("sequence_id"), F.col("p.offset").alias("offset"))


def squeezed(ids: bytes) -> bytes:
    """The ids of a piece for the way between tasks: byte planes, compressed."""
    return zstandard.compress(to_planes(np.frombuffer(ids, ID), False).tobytes(), 1)


def expanded(planes: bytes) -> bytes:
    """The ids that :func:`squeezed` made small."""
    cells = np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(ID.itemsize, -1)
    return from_planes(cells, cells.shape[1], False).tobytes()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The packed sequences of all documents, a row each.

    Returns sequence_id, doc_ids and lengths (of its pieces, in their order),
    n_tokens, and ids (little-endian, 32 bits each). Every row of ``docs``
    is packed, repeated ones as often as they occur. An empty table gives none.

    The documents are encoded twice, first for the lengths that the plan needs
    and then for the ids, which takes less disk than keeping all ids in between.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            parts = rows["parts"].to_pylist()
            ids = [b"".join(expanded(p["ids"]) for p in row) for row in parts]
            cells = [[[p["doc_id"] for p in row] for row in parts], [[p["length"] for p in row] for row in parts], [len(x) // ID.itemsize for x in ids], ids]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([rows["sequence_id"], *map(pa.array, cells, kinds)], [f.split()[0] for f in SEQUENCES.split(", ")])

    key = [*ROW_KEY, "piece"]
    lengths = stored(cut_pieces(docs, tokenizer, end_id, capacity).select(*key, "length"), "lengths")
    places = place_pieces(lengths, capacity).select(*key, "sequence_id", "offset")
    pieces = cut_pieces(docs, tokenizer, end_id, capacity, squeezed).join(places, key)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).mapInArrow(assemble, SEQUENCES)
