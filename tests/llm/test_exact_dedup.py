import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from changeflow.llm.exact_dedup import PerfectHash, mark_copies
from tests.llm.conftest import ODD_ROWS


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.slots(keys)) == list(range(5000))
    assert len(PerfectHash.build(keys[:0]).slots(keys)) == 5000


def test_repeated_keys_are_refused():
    with pytest.raises(ValueError):
        PerfectHash.build(np.zeros((2, 2), np.uint64))


@pytest.mark.parametrize("rows", [ODD_ROWS, [(i, f"text {i % 7}" + " " * (i % 3)) for i in range(60)]])
def test_groups_match_brute_force(table, rows):
    found = mark_copies(table(rows)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256(plain(r[1]).encode()).digest()].append(r[0])
    assert len(found) == len(rows)
    for r in found:
        ids = groups[bytes(r.digest)]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    kept = [bytes(r.digest) for r in found if r.kept]
    assert sorted(kept) == sorted(groups)


def test_odd_columns_and_empty_table(odd, empty):
    assert mark_copies(odd).count() == len(ODD_ROWS)
    assert mark_copies(empty).count() == 0
