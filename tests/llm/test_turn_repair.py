"""The cheapest repair of conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from changeflow.llm import turn_repair
from changeflow.llm.turn_repair import SEGMENT, Repair, repair_conversations, repair_digests


def search(turns):
    """The least (cost, edits) of a letter for each turn, by trying all edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        after = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, after))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if turn != "x":
                late = 5 * turn.isupper()
                if turn.lower() in (after, "s" if last == "" else after):
                    heapq.heappush(heap, (cost + late, edits + "K", at + 1, turn.lower()))
                heapq.heappush(heap, (cost + late + 1, edits + "R", at + 1, after))


@pytest.mark.parametrize("segment", [SEGMENT, 3])
def test_repairs_are_the_cheapest(monkeypatch, segment):
    monkeypatch.setattr(turn_repair, "SEGMENT", segment)
    rng = random.Random(4)
    for _ in range(400):
        turns = "".join(rng.choice("suauauaoSUAx") for _ in range(rng.randrange(1, 12)))
        repair = Repair()
        for turn in turns:
            repair.add(turn)
        edits = "".join(repair.edits())
        assert (repair.ways[min(repair.ways, key=repair.ways.get)][0], edits) == search(turns), turns


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 2, "assistant", " "), (2, 3, "assistant", "Yes."),
        (3, 5, "user", "Same."), (3, 5, "user", "Same."), (3, None, "assistant", "cut"), (4, 1, None, None), (None, 1, "user", "A."), (None, 2, "bot", "B. "),
    ]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: (r.audit, r.repaired_sha256) for r in repair_digests(edits).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests == {
        1: ("KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")), 2: ("DKDK", sha("user:Two?\nassistant:Yes.")),
        3: ("DDD", sha("")), 4: ("D", sha("")), None: ("KR", sha("user:A.\nassistant:B. "))}
    assert {(r.conv_id, r.row_fault) for r in edits.selectExpr("conv_id", "fault AS row_fault").where("row_fault IS NOT NULL").collect()} == {
        (2, "blank"), (3, "duplicate"), (3, "truncated"), (4, "blank")}
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
