"""Repair of conversations whose turns don't alternate, by alignment with what they should be.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn. So for each length there is only one target: its roles. The
turns are aligned with the target of every length that can still win, by the
dynamic program of Wagner and Fischer. It fills only a band around the diagonal
(Ukkonen): cells through which no path is as cheap as the best alignment so far
are left out. The edits are traced back, and of equally cheap ones those that come
first in the alphabet win.

A long conversation is aligned in segments, for each role that can come before
one, and the cheapest way through all segments is taken. So a task holds one
segment and a letter for each turn, however many turns a conversation has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.work import stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Turns that are aligned at once.
SEGMENT = 16
NONE = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
EDITS = "conv_id long, edit_no long, row_no long, edit string, new_role string, edit_cost long"
DIGESTS = "conv_id long, audit string, repaired_sha256 string"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def targets(before: str, length: int) -> list[str]:
    """The roles that ``length`` turns can have after the role ``before`` ('' at the start), by their initials."""
    first = "a" if before == "u" else "u"
    alternating = (first + ("u" if first == "a" else "a")) * length
    return [alternating[:length]] + ["s" + alternating[: length - 1]] * (before == "" and length > 0)


def align(turns: str, target: str, most: int, at_end: bool) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` the roles ``target``, if they cost no more than ``most``.

    A turn is the initial of its role, in upper case if its text is cut off, or x
    if it must go. Turns are inserted before another one, or ``at_end`` after all.
    """
    n, m = len(turns), len(target)
    gap = lambda longer: INSERT * longer if longer > 0 else -DELETE * longer
    cost = [[NONE] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0

    def steps(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        turn, role = turns[i : i + 1], target[j : j + 1]
        if turn:
            yield "D", DELETE, i + 1, j
        if role in ROLES and (turn or at_end):
            yield "I", INSERT, i, j + 1
        if turn and role and turn != "x":
            extra = CUT_OFF if turn.isupper() else 0
            if turn.lower() == role:
                yield "K", KEEP + extra, i + 1, j + 1
            elif role in ROLES:
                yield "R", REROLE + extra, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + most // INSERT), max(0, i - most // DELETE) - 1, -1):
            if (i, j) != (n, m) and gap(j - i) + gap((m - j) - (n - i)) <= most:
                cost[i][j] = min((c + cost[a][b] for _, c, a, b in steps(i, j)), default=NONE)
    if cost[0][0] > most:
        return None
    i, j, edits = 0, 0, []
    while (i, j) != (n, m):
        edit, i, j = next((e, a, b) for e, c, a, b in steps(i, j) if c + cost[a][b] == cost[i][j])
        edits.append(edit)
    return cost[0][0], "".join(edits)


@lru_cache(1 << 16)
def alignments(turns: str, before: str, at_end: bool) -> dict[str, tuple[int, str]]:
    """For each role that the repaired ``turns`` can end with: the cheapest cost, and the edits."""
    best: dict[str, tuple[int, str]] = {}
    likely = sum(t != "x" for t in turns)
    for length in sorted(range(2 * len(turns) + 3), key=lambda k: abs(k - likely)):
        for target in targets(before, length):
            last = (before + target)[-1:]
            if at_end and last not in ("", "a"):
                continue
            most = best[last][0] if last in best else (DELETE + INSERT + CUT_OFF) * (len(turns) + 1)
            if found := align(turns, target, most, at_end):
                best[last] = min(best.get(last, found), found)
    return best


class Repair:
    """The cheapest edits of one conversation, whose turns come one by one."""

    def __init__(self):
        self.open, self.ways, self.links = "", {"": (0, 0)}, []

    def add(self, turn: str) -> None:
        if len(self.open) == SEGMENT:
            self._close(at_end=False)
        self.open += turn

    def _close(self, at_end: bool) -> None:
        found: dict[str, tuple[int, int, str, str]] = {}
        for before, (cost, rank) in self.ways.items():
            for last, (more, edits) in alignments(self.open, before, at_end).items():
                way = cost + more, rank, edits, before
                found[last] = min(found.get(last, way), way)
        # No edits begin with all of another way's, so their order is that of the ways so far, then of the new edits.
        order = sorted(found, key=lambda last: found[last][1:3])
        self.ways = {last: (found[last][0], rank) for rank, last in enumerate(order)}
        self.links.append({last: (edits, before) for last, (_, _, edits, before) in found.items()})
        self.open = ""

    def edits(self) -> Iterator[str]:
        """The edits, segment by segment."""
        self._close(at_end=True)
        last, out = min(self.ways, key=self.ways.get), []
        for link in reversed(self.links):
            edits, last = link[last]
            out.append(edits)
        return reversed(out)


def _edit_rows(conversation: int | None, turns: str, repair: Repair) -> Iterator[pa.RecordBatch]:
    """The edits of a conversation as rows, some segments at a time."""
    row, number, role, rows = 0, 0, "", []
    for edits in [*repair.edits(), None]:
        for edit in edits or "":
            number += 1
            row += edit != "I"
            if edit != "D":
                role = turns[row - 1].lower() if edit == "K" else "a" if role == "u" else "u"
            cost = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if edit in "KR" and turns[row - 1].isupper() else 0)
            rows.append((conversation, number, None if edit == "I" else row, edit, ROLES[role] if edit in "RI" else None, cost))
        if rows and (edits is None or len(rows) > 10_000):
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _names(EDITS))
            rows = []


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, turns, repair = None, [], None
    for rows in batches:
        for conversation, letter in zip(rows["conv_id"].to_pylist(), rows["letter"].to_pylist()):
            if repair is None or conversation != current:
                if repair:
                    yield from _edit_rows(current, "".join(turns), repair)
                current, turns, repair = conversation, [], Repair()
            turns.append(letter)
            repair.add(letter)
    if repair:
        yield from _edit_rows(current, "".join(turns), repair)


def with_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation, and tell each one's first fault.

    Adds row_no (from 1, by turn, nulls first; equal turns by role and text),
    ``follows`` (whether its role may follow the one before, null for the first
    turn) and ``fault``: blank, duplicate (role and text were there before),
    truncated (no closing mark at its end) or null.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    in_turn = Window.partitionBy("conv_id").orderBy(*order, "copy")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    follows = F.concat(F.lag(initial).over(in_turn), initial).isin("su", "ua", "au")
    return rows.select("*", F.row_number().over(in_turn).cast("long").alias("row_no"), follows.alias("follows"), fault.alias("fault")).drop("copy")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation sound at the least cost, in order.

    ``turns`` has conv_id, turn, role and text. Keeping a turn is free, giving it
    another role costs 1, deleting it 2 and inserting an empty one 5; a truncated
    turn that stays costs 5 more, and blank and repeated ones must go. Returns
    conv_id, edit_no (from 1), edit (K, R, D or I), edit_cost, the turn's columns
    and faults (see :func:`with_faults`; null for an insertion) and new_role and
    new_text, null if it is deleted. A null role or text counts as empty; rows
    without a conv_id are one conversation. An empty table gives an empty result.
    """
    rows = stored(with_faults(turns), "turns")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    edits = rows.select("conv_id", "row_no", letter.alias("letter")).repartition("conv_id").sortWithinPartitions("conv_id", "row_no").mapInArrow(_repair, EDITS)
    edits, rows = stored(edits, "edits").alias("e"), rows.alias("r")
    joined = edits.join(rows, F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.row_no") == F.col("r.row_no")), "left")
    stays = F.col("edit") != "D"
    return joined.select(
        "e.conv_id", "edit_no", "edit", "edit_cost", "turn", "role", "text", "follows", "fault",
        F.when(stays, F.coalesce("new_role", "role")).alias("new_role"), F.when(stays, F.coalesce("text", F.lit(""))).alias("new_text"))


def repair_digests(edits: DataFrame) -> DataFrame:
    """For each conversation of :func:`repair_conversations`: its edits as a word, and the SHA-256 of the repaired turns.

    The turns are hashed as lines "role:text", one after the other, so that a long
    conversation is never held at once.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, held, empty = None, [], hashlib.sha256(), True

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in ((current, pa.int64()), ("".join(audit), pa.string()), (held.hexdigest(), pa.string()))], _names(DIGESTS))

        for rows in batches:
            for conversation, edit, role, text in zip(*(rows[c].to_pylist() for c in ("conv_id", "edit", "new_role", "new_text"))):
                if audit and conversation != current:
                    yield result()
                    audit, held, empty = [], hashlib.sha256(), True
                current = conversation
                audit.append(edit)
                if edit != "D":
                    held.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
        if audit:
            yield result()

    ordered = edits.select("conv_id", "edit_no", "edit", "new_role", "new_text").repartition("conv_id").sortWithinPartitions("conv_id", "edit_no")
    return ordered.mapInArrow(digest, DIGESTS)
