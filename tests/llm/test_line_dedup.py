"""Repeated lines against a plain version, and documents that are taken out again."""

from collections import defaultdict

import numpy as np

from changeflow.llm import line_dedup
from changeflow.llm.line_dedup import NO_ID, WHITE_SPACE, CuckooFilter

LINES = ["A common line here", "  a COMMON line here\t", "short", "another line that is shared", "ÜBER eine Zeile", "über eine zeile", "", " a common line here"]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE_SPACE))


def plain(rows):
    """Each document's text without the lines that one with a smaller id has."""
    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(NO_ID if doc is None else doc)
    stays = lambda doc, line: len(key(line)) < 10 or min(held[key(line)]) == (NO_ID if doc is None else doc)
    return sorted(((doc, "\n".join(line for line in (text or "").split("\n") if stays(doc, line))) for doc, text in rows), key=str)


def texts(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_lines_equal_plain_ones(spark, table, odd, empty):
    rng = np.random.default_rng(3)
    rows = [(i, "\n".join([*rng.choice(LINES, rng.integers(0, 6)), f"only in number {i}"])) for i in range(60)] + [(7, "a common line here"), (None, LINES[3])]
    found = line_dedup.drop_repeated_lines(table(rows))
    assert texts(found) == plain(rows)
    assert {(r.n_lines - r.n_dropped) for r in found.where("n_dropped > 0").collect()} > {1}
    assert texts(line_dedup.drop_repeated_lines(odd)) == plain([(r.doc_id, r.text) for r in odd.collect()])
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_a_removed_document_gives_its_lines_back(spark, table, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 4)  # so that the index grows
    shared = "this line is in all of them"
    docs = table([(i, f"{shared}\nline of pair {i // 2} alone\nonly here: {i}") for i in range(2, 12)])
    index, changes = line_dedup.add_documents(line_dedup.empty_index(docs), docs)
    assert changes.where("dropped").count() == 9 + 5
    index, changes = line_dedup.remove_documents(index, docs.where("doc_id IN (2, 4)"))
    assert sorted((r.doc, r.dropped) for r in changes.collect()) == [(3, False), (3, False), (5, False)]
    # Only what is known can be found: the lines of the two are gone, their pairs' are there.
    index, changes = line_dedup.add_documents(index, table([(1, f"{shared}\nonly here: 2\nonly here: 3")]))
    assert sorted((r.doc, r.dropped) for r in changes.collect()) == [(3, True), (3, True)]
    assert index.keys == index.holders.select("digest").distinct().count()


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (3000, 2)).astype(np.uint64)
    held = CuckooFilter(buckets=1024)
    held.add(keys[:2000])
    held.add(keys[2000:])  # 73 % full
    assert held.holds(keys).all()
    held = CuckooFilter(held.cells.tobytes())
    held.remove(keys[:1500])
    assert held.holds(keys[1500:]).all() and held.holds(keys[:1500]).mean() < 0.01
    held.remove(keys[1500:])
    assert not held.cells.any()
