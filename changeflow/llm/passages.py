"""Passages that documents share, exactly or nearly, found by compact windows.

For a hash function, all stretches of a text that have the same smallest word
shingle form a compact window: the widest stretch around that shingle in which
it is the smallest. The windows of a text are the nodes of the Cartesian tree
over its shingle hashes, and only those of ``min_words`` or more matter, some
two for each ``min_words`` words. Two stretches have the same smallest shingle
as often as their sets of shingles agree, so similar ones nearly always meet for
one of a few functions.

Windows that meet are only candidates. Those whose words all around agree too are
exact repeats: all but the first are settled at once, by a hash of these words. Each
of the others is compared with the first of its group by the full sets of shingles
around the place, for which its words are fetched. What the first one doesn't
settle is grouped anew, by the smallest shingles for further functions as well,
until no window is left that has both no match and a possible partner. So a line
that many texts share doesn't hide the longer passages around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.shingles import mixed, numbers, shingle_hashes, text_chunks, word_hashes
from changeflow.llm.work import ROW_KEY, stored, with_row_key

WIDTH = 5
#: Windows that are taken at once.
BLOCK = 1 << 13
ANCHORS = "key long, around long, doc_id long, row_file long, row_index long, place long"
WINDOWS = "key long, settled boolean, doc_id long, position long, low int, high int, words binary"
PASSAGES = "doc_id long, start_word long, end_word long, first_doc_id long, first_start_word long"
#: Either a window whose words are still to be compared, or a passage that is an exact repeat.
MET = f"key long, row_file long, row_index long, place long, {PASSAGES}"
LATER = f"later_{PASSAGES}"
COMPARED = f"{WINDOWS}, {LATER}"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def compact_windows(order: np.ndarray, least: int) -> np.ndarray:
    """The smallest value's place in each compact window of ``least`` or more values.

    These are the places of the smallest of any ``least`` values in a row. Of
    equal values a random one is taken, which keeps the windows few in texts that
    repeat themselves.
    """
    return np.unique(smallest_places(order, least))


def smallest_places(order: np.ndarray, least: int) -> np.ndarray:
    """For each ``least`` values in a row, the place of the smallest."""
    value, at, have = order, np.arange(len(order)), 1
    while have < least:
        step = min(have, least - have)
        left, right = slice(0, -step), slice(step, None)
        take = value[right] < value[left]
        ties = np.flatnonzero((value[right] == value[left]) & (at[right] != at[left]))
        take[ties] = mixed(at[right][ties].astype(np.uint64)) < mixed(at[left][ties].astype(np.uint64))
        value, at, have = np.where(take, value[right], value[left]), np.where(take, at[right], at[left]), have + step
    return at


def smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, along the last axis."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[..., :-step], x[..., step:])
        have += step
    return x


def shingles_around(words: np.ndarray) -> np.ndarray:
    """The shingles of each row of words; 0 where one reaches beyond the text, whose words are 0 there."""
    n = words.shape[1] - WIDTH + 1
    out, inside = np.zeros((len(words), n), np.uint64), np.ones((len(words), n), bool)
    for k, factor in enumerate(numbers(WIDTH, 12)):
        out += words[:, k : k + n] * factor
        inside &= words[:, k : k + n] != 0
    return np.where(inside, mixed(out) >> np.uint64(32) | np.uint64(1), 0).astype(np.uint32)


def similar_stretches(own: np.ndarray, other: np.ndarray, least: int, similarity: float, drift: int) -> tuple[np.ndarray, ...]:
    """Where rows of shingles have stretches of ``least`` that are similar to one in the same row of ``other``.

    Returns whether there is one, and the first and last shingle that agree in
    ``own`` and in ``other``. A shingle may lie up to ``drift`` places off.
    """
    n, width = own.shape
    partner = np.full((n, width), -1, np.int16)
    taken = np.zeros((n, width), bool)
    for d in sorted(range(-drift, drift + 1), key=abs):
        a, b = slice(max(0, -d), width - max(0, d)), slice(max(0, d), width + min(0, d))
        same = (own[:, a] == other[:, b]) & (own[:, a] != 0) & (partner[:, a] < 0) & ~taken[:, b]
        if same.any():
            partner[:, a] = np.where(same, np.arange(width, dtype=np.int16)[b], partner[:, a])
            taken[:, b] |= same
    agree, place = partner >= 0, np.arange(width, dtype=np.int16)
    span = lambda x: (smallest(np.where(agree, x, 999), least), -smallest(np.where(agree, -x, 999), least))
    (first, last), (other_first, other_last) = span(place), span(partner)
    total = np.concatenate([np.zeros((n, 1), int), np.cumsum(agree, axis=1)], axis=1)
    both = total[:, least:] - total[:, :-least]
    # What disagrees at the edges of the one stretch has as much beside it in the other.
    length = least - (last - first) + (other_last - other_first)
    good = (both > 0) & (both >= similarity * (least + length - both))
    low, high = (lambda x: np.where(good, x, 999).min(axis=1)), (lambda x: np.where(good, x, -1).max(axis=1))
    return good.any(axis=1), low(first), high(last), low(other_first), high(other_last)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Sorted batches cut anew so that groups of one key stay whole.

    Only a group of more than a block comes in parts. The number is 1 if a batch
    begins with the first part of one, 2 if with a further part, before which
    the group's first row is repeated, and 0 otherwise.
    """
    rest, part = None, 0
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(k, BLOCK)
            rows = rows if rest is None else pa.concat_batches([rest, rows])
            last = groups_of(np.asarray(rows["key"]))[0][-1]
            if last:
                yield rows.slice(0, last), part
                rest, part = rows.slice(last), 0
            elif rows.num_rows > BLOCK:
                yield rows, part or 1
                rest, part = rows.slice(0, 1), 2
            else:
                rest = rows
    if rest is not None:
        yield rest, part


def words_around(words: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, before: int, after: int) -> np.ndarray:
    """A hash of the words from ``before`` places before ``at`` to ``after`` behind it, within each text's bounds."""
    out = np.zeros(len(at), np.uint64)
    for k, factor in zip(range(-before, after), numbers(before + after, 14)):
        near = at + k
        inside = (near >= low) & (near < high)
        out += np.where(inside, words[np.clip(near, 0, len(words) - 1)], 0) * factor
    return mixed(out)


def groups_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and the number of each row's run."""
    new = np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)])
    return np.flatnonzero(new), np.cumsum(new) - 1


def repeated_passages(docs: DataFrame, min_words: int = 50, functions: int = 4, similarity: float = 0.8) -> DataFrame:
    """The passages of about ``min_words`` words or more that stand in an earlier document too.

    Returns doc_id, start_word and end_word (exclusive), and where the passage
    stands first: first_doc_id and first_start_word. Passages count as the same
    if ``similarity`` of all their five-word shingles are in both. Rows without a
    doc_id, text or enough words have no passage.
    """
    least = min_words - WIDTH + 1
    reach = np.arange(1 - least, least)
    factors = numbers(functions, 11)
    lengths = min_words + 1  # how many words follow a place, up to min_words

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            words, word_bounds = word_hashes(data, offsets)
            shingles, bounds = shingle_hashes(words, word_bounds, WIDTH)
            if len(shingles) < least:
                continue
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            inside = text[: len(text) - least + 1] == text[least - 1 :]
            for k in range(functions):
                order = shingles * factors[k]
                at = np.unique(smallest_places(order, least)[inside])
                of = text[at]
                place = at - bounds[of]
                low, high = word_bounds[of], word_bounds[of + 1]
                around = words_around(words, low, high, low + place, least - 1, min_words)
                place_key = (place * lengths + np.minimum(high - low - place, min_words)) * functions + k
                yield pa.RecordBatch.from_arrays([
                    pa.array(order[at].view(np.int64)), pa.array(around.view(np.int64)),
                    *(rows[c].take(pa.array(of)) for c in ("doc_id", *ROW_KEY)), pa.array(place_key)], _names(ANCHORS))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in whole_groups(batches):
            key, around, doc, place = (np.asarray(rows[c]) for c in ("key", "around", "doc_id", "place"))
            starts, group = groups_of(key)
            firsts, run = groups_of(key, around)
            head = firsts[run]
            repeat = np.flatnonzero(doc != doc[head])
            at, length = np.divmod(place // functions, lengths)
            start = np.maximum(at + 1 - least, 0)
            yield one_of(MET, PASSAGES, [pa.array(x) for x in (doc[repeat], start[repeat], (at + length)[repeat], doc[head[repeat]], start[head[repeat]])])
            keep = np.zeros(len(key), bool)
            keep[firsts] = True
            several = np.logical_or.reduceat(keep & (doc != doc[starts[group]]), starts)
            several[0] |= part > 0
            keep &= several[group]
            keep[0] &= part < 2
            left = rows.filter(pa.array(keep))
            yield one_of(MET, "key long, row_file long, row_index long, place long", [left[c] for c in ("key", *ROW_KEY, "place")])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            words, word_bounds = word_hashes(data, offsets)
            shingles, bounds = shingle_hashes(words, word_bounds, WIDTH)
            short = (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
            found = rows["anchors"].flatten()
            of_all = np.repeat(np.arange(rows.num_rows), rows["anchors"].value_lengths().to_numpy())
            for i in range(0, len(found), BLOCK):
                key, place, of = found.field("key")[i : i + BLOCK], np.asarray(found.field("place")[i : i + BLOCK]), of_all[i : i + BLOCK]
                at, factor = place // functions // lengths, factors[place % functions]
                near = (at + bounds[of])[:, None] + reach
                within = (near >= bounds[of][:, None]) & (near < bounds[of + 1][:, None])
                order = shingles[np.clip(near, 0, len(shingles) - 1)] * factor[:, None]
                lower = ~within | (order < order[:, least - 1 : least])
                left = np.where(lower[:, least - 2 :: -1].any(axis=1), lower[:, least - 2 :: -1].argmax(axis=1), least - 1)
                right = np.where(lower[:, least:].any(axis=1), lower[:, least:].argmax(axis=1), least - 1)
                near = (at + word_bounds[of])[:, None] + np.arange(1 - least, least + WIDTH - 1)
                within = (near >= word_bounds[of][:, None]) & (near < word_bounds[of + 1][:, None])
                text = np.where(within, short[np.clip(near, 0, len(short) - 1)], 0).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    key, pa.array(np.zeros(len(at), bool)), rows["doc_id"].take(pa.array(of)), pa.array(at),
                    pa.array((least - 1 - left).astype(np.int32)), pa.array(right.astype(np.int32)), pa.array([t.tobytes() for t in text], pa.binary())], _names(WINDOWS))

    def compare(level: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        further = numbers(level * (level + 1) // 2, 13)[-level:].astype(np.uint32)
        for rows, part in whole_groups(batches):
            key, settled, doc, at, low, high = (rows[c].to_numpy(zero_copy_only=False) for c in _names(WINDOWS)[:-1])
            words = np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint16).reshape(len(key), -1)
            starts, group = groups_of(key)
            head = starts[group]
            # Unsettled windows come first, so a group that begins with a settled one is done.
            stay = ~settled[head] & (np.arange(len(key)) != head)
            stay &= (doc != doc[head]) | (words != words[head]).any(axis=1)
            shingles = shingles_around(words)
            pair, settled = np.flatnonzero(stay & (doc != doc[head])), settled.copy()
            for drift in (least // 4, 2 * least - 2):  # few stretches have their parts in another order
                hit, *ends = similar_stretches(shingles[pair], shingles[head[pair]], least, similarity, drift)
                own, (first, last, other_first, other_last) = pair[hit], (x[hit] for x in ends)
                other, later = head[own], doc[own] > doc[head[own]]
                # The head is told once of an earlier text, and the others if they had no match so far.
                told = later & ~settled[own]
                told[np.flatnonzero(~later)[np.unique(other[~later], return_index=True)[1]]] = True
                a, b = at[own] + first + 1 - least, at[other] + other_first + 1 - least
                end = np.where(later, at[own] + last, at[other] + other_last) + 1 - least + WIDTH
                passage = [np.where(later, doc[own], doc[other]), np.where(later, a, b), end, np.where(later, doc[other], doc[own]), np.where(later, b, a)]
                yield one_of(COMPARED, LATER, [pa.array(x[told]) for x in passage])
                settled[own] = True
                pair = pair[~hit]
            left = np.bincount(group[stay & ~settled], minlength=len(starts)) > 0
            left[0] |= part > 0
            stay = np.flatnonzero(stay & left[group])
            finer = np.repeat(key[stay].view(np.uint64)[:, None], least, axis=1)
            for factor in further:
                finer = mixed(finer * np.uint64(3) + smallest(shingles[stay] * factor, least))
            place = np.arange(least)
            inside = (place >= low[stay][:, None]) & (place <= high[stay][:, None])
            new = inside & ((place == low[stay][:, None]) | (finer != np.roll(finer, 1, axis=1)))
            row, start = np.nonzero(new)
            of = stay[row]
            end = np.where(np.append(row[1:] == row[:-1], False), np.append(start[1:], 0) - 1, high[of]) if len(row) else start
            taken = rows.take(pa.array(of))
            yield one_of(COMPARED, WINDOWS, [pa.array(finer[row, start].view(np.int64)), pa.array(settled[of]), taken["doc_id"], taken["position"], pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), taken["words"]])

    keyed = with_row_key(docs, F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    placed = keyed.mapInArrow(anchors, ANCHORS).repartition("key").sortWithinPartitions("key", "around", "doc_id", "place")
    met = stored(placed.mapInArrow(exact, MET), "repeats")
    found = [met.where("key IS NULL").select(*_names(PASSAGES))]
    wanted = met.where("key IS NOT NULL").groupBy(*ROW_KEY).agg(F.collect_list(F.struct("key", "place")).alias("anchors"))
    rows = keyed.join(wanted, ROW_KEY).select("doc_id", "text", "anchors").mapInArrow(windows, WINDOWS)
    for level in count(1):
        grouped = rows.repartition("key").sortWithinPartitions("key", "settled", "doc_id", "position")
        out = stored(grouped.mapInArrow(partial(compare, level), COMPARED), "passages")
        found.append(out.where("key IS NULL").selectExpr("later_doc_id AS doc_id", *_names(PASSAGES)[1:]))
        rows = out.where("key IS NOT NULL").select(*_names(WINDOWS))
        if rows.isEmpty():
            return joined_stretches(reduce(DataFrame.unionAll, found), least // 4)


def one_of(schema: str, part: str, columns: list[pa.Array]) -> pa.RecordBatch:
    """Rows of ``schema`` that have values in the columns of ``part`` only."""
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    given = dict(zip(_names(part), columns))
    return pa.RecordBatch.from_arrays([
        given.get(name, pa.nulls(len(columns[0]), types[kind])) for name, kind in (field.split() for field in schema.split(", "))
    ], _names(schema))


def joined_stretches(found: DataFrame, drift: int) -> DataFrame:
    """Stretches of the same two documents that overlap or touch as one passage.

    Inserted and deleted words change the distance between the two places, by up
    to ``drift`` from one stretch to the next.
    """
    pair = ["doc_id", "first_doc_id"]
    by_distance = Window.partitionBy(*pair).orderBy("distance")
    parts = found.withColumn("distance", F.col("start_word") - F.col("first_start_word"))
    parts = parts.withColumn("apart", F.when(F.col("distance") - F.lag("distance").over(by_distance) > drift, 1).otherwise(0))
    parts = parts.withColumn("band", F.sum("apart").over(by_distance))
    order = Window.partitionBy(*pair, "band").orderBy("start_word", "end_word")
    earlier = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("apart", F.when(F.col("start_word") > earlier, 1).otherwise(0)).withColumn("passage", F.sum("apart").over(order))
    return parts.groupBy(*pair, "band", "passage").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("first_start_word").alias("first_start_word"),
    ).select("doc_id", "start_word", "end_word", "first_doc_id", "first_start_word")
