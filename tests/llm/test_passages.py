import random

import numpy as np

from changeflow.llm.passages import compact_windows, repeated_passages


def test_each_long_stretch_has_its_smallest_value_as_a_window():
    order = np.random.default_rng(3).permutation(200)
    found = set(compact_windows(order, 20))
    for low in range(181):
        for high in range(low + 20, 201):
            assert low + int(order[low:high].argmin()) in found


def test_shared_passages_are_found_and_others_left_alone(table, odd, empty):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randint(0, 10**9)}" for _ in range(n)]
    shared, short = words(60), words(30)
    rows = [(i, " ".join(words(rng.randint(0, 90)) + (shared if i % 3 == 0 else short if i % 3 == 1 else []) + words(70))) for i in range(30)]
    found = repeated_passages(table(rows)).collect()
    assert {r.doc_id for r in found} == {i for i in range(3, 30, 3)} and {r.first_doc_id for r in found} == {0}
    for r in found:
        here, there = (rows[d][1].lower().split() for d in (r.doc_id, r.first_doc_id))
        n = r.end_word - r.start_word
        assert n >= 45 and here[r.start_word : r.end_word] == there[r.first_start_word : r.first_start_word + n]
    repeated_passages(odd).collect()
    assert repeated_passages(empty).count() == 0


def test_passages_with_an_inserted_word_are_found(table):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randint(0, 10**9)}" for _ in range(n)]
    rows = []
    for i in range(0, 200, 2):
        shared = words(60 + i % 4 * 10)
        half = len(shared) // 2
        rows += [(i, " ".join(words(40) + shared + words(40))), (i + 1, " ".join(words(70) + shared[:half] + ["new"] + shared[half:] + words(30)))]
    found = repeated_passages(table(rows)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i + 1, i) for i in range(0, 200, 2)} and len(found) == 100
    assert all(r.end_word - r.start_word > 60 and r.start_word == 70 and r.first_start_word == 40 for r in found)


def test_common_lines_do_not_hide_the_passages_around_them(table):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randint(0, 10**9)}" for _ in range(n)]
    line = words(35)
    passages = [words(12) + line + words(13) for _ in range(20)]
    rows = [(i, " ".join(words(50) + line + words(50))) for i in range(20)]
    rows += [(20 + i, " ".join(words(50) + passages[i % 20] + words(50))) for i in range(60)]
    found = repeated_passages(table(rows)).collect()
    assert {r.doc_id for r in found} == set(range(40, 80))
    assert all((r.doc_id - r.first_doc_id) % 20 == 0 for r in found)
