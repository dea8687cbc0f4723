import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from changeflow.llm import packing, token_planes
from changeflow.llm.tokens import ID, encoder, tokenizer_path
from changeflow.session import work_dir
from tests.llm.conftest import ODD_ROWS

PATH = tokenizer_path("word_bpe_49k.json")


def ids_of(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    # Some texts are deliberately odd: control characters, marks without letters, special tokens.
    texts = [r[1] or "" for r in ODD_ROWS] + ["It's DON'T we'Re", "a\x1cb \x85 c d", "́ é .́", "<|endoftext|> a<|endoftext|>b", "½x² 12,3 x², ΣΑΣ. İ"]
    whole = Tokenizer.from_file(tokenizer_path(name))
    for _ in range(2):  # the second time from memory
        for text in texts:
            assert np.frombuffer(encoder(tokenizer_path(name)).encode(text), ID).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 9, 70_000])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n).astype(ID)
    sizes, planes = token_planes.pack_record(ids, bits)
    assert (token_planes.unpack_record(sizes, planes, n, bits) == ids).all()
    assert (token_planes.unpack_record(sizes, planes, n, bits, n // 2, n - n // 9) == ids[n // 2 : n - n // 9]).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_table_reads_back(spark, odd, bits):
    path = work_dir(spark, "tokens")
    token_planes.write_tokens(odd, path, PATH, end_id=2, bits=bits)
    found = sorted(token_planes.checksums(token_planes.read_tokens(spark, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in ODD_ROWS), key=lambda i: (i is not None, i))
    start = 0
    for r in found:
        assert r.start == start
        start += r.n_tokens
    want = {(r[0], zlib.crc32(np.array(ids_of(r[1]) + [2], ID).tobytes())) for r in ODD_ROWS}
    assert {(r.doc_id, r.ids_crc32) for r in found} == want


def test_empty_token_table(spark, empty):
    path = work_dir(spark, "tokens")
    token_planes.write_tokens(empty, path, PATH, end_id=2)
    assert token_planes.read_tokens(spark, path).count() == 0


def best_fit(counts, capacity):
    """The sequences that plain best fit needs, longest pieces first."""
    gaps, n = Counter(), 0
    for length in sorted(Counter(counts).elements(), reverse=True):
        gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
        if gap is None:
            gap, n = capacity, n + 1
        else:
            gaps[gap] -= 1
        gaps[gap - length] += 1
    return n


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(4)
    counts = {int(n): int(rng.integers(1, 90)) for n in rng.integers(1, 101, 60)} | {100: 7}
    room, used = {}, {}
    for length, first, last, sequence, offset in packing.plan_sequences(counts, 100):
        assert first == used.get(length, 0)
        used[length] = last
        for s in range(sequence, sequence + last - first):
            room.setdefault(s, []).append((offset, length))
    assert used == counts
    for parts in room.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(room) <= 1.01 * best_fit(counts, 100)


def test_packed_documents_hold_all_ids(odd, empty):
    rows = packing.pack_documents(odd, PATH, end_id=1, capacity=64).collect()
    assert all(r.n_tokens == sum(r.lengths) == len(r.ids) // 4 <= 64 for r in rows)
    want = sum(len(ids_of(r[1])) + 1 for r in ODD_ROWS)
    assert sum(r.n_tokens for r in rows) == want
    by_id = {}
    for r in rows:
        for doc, n in zip(r.doc_ids, r.lengths):
            by_id[doc] = by_id.get(doc, 0) + n
    assert by_id[7] == len(ids_of(dict((r[0], r[1]) for r in ODD_ROWS)[7])) + 1
    assert packing.pack_documents(empty, PATH, end_id=1, capacity=64).count() == 0
