"""Mixing, sharding, search, near duplicates, languages and personal data against plain versions."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import kd_shards, language, mixing, near_dedup, personal_data, queries, top_k
from changeflow.llm.components import components
from changeflow.llm.shingles import shingle_hashes, text_chunks, word_hashes
from changeflow.llm.work import ROW_KEY, stored, with_row_key
from tests.helpers import sf_dir
from tests.llm.conftest import ODD_ROWS


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Mixing


def plain_targets(sizes, weights, budget, epochs):
    """Water-filling source by source: share, clamp what is above, share the rest again."""
    full = {}
    while True:
        left = [s for s in sizes if s not in full]
        free, weight = budget - sum(full.values()), sum(weights[s] for s in left)
        above = {s: epochs * sizes[s] for s in left if weights[s] * free / weight > epochs * sizes[s]}
        if not above:
            return full | {s: weights[s] * free / weight for s in left}
        full |= above


def test_mix_meets_the_targets(table):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 40), "en", rng.choice("aaaaaabbcdé")) for i in range(600)] + [(600, "w " * 9, "en", None)]
    found = mixing.mix(table(rows)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[3] for r in rows}
    for r in found:
        assert r["size"] == len(words_of(rows[r.doc_id][1])) and 0 <= r.taken <= 2 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert math.isclose(target[s], want[s], rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 1
    assert {(r.doc_id, r.taken) for r in found} == {(r.doc_id, r.taken) for r in mixing.mix(table(rows)).collect()}


def test_mixed_documents_hold_the_words_taken(odd, empty):
    taken = sum(r.taken for r in mixing.mix(odd).collect())
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert sum(len(words_of(r.text)) for r in mixed.select("text").collect()) == taken
    assert mixing.mixed_documents(empty).count() == 0


# Shards


def shard(docs, shards):
    rows = stored(with_row_key(docs, "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("bytes")), "rows")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    rows = kd_shards.with_rank(rows, "source", "by_source")
    by = [F.col("by_source"), F.col("bytes")]
    return kd_shards.with_slots(kd_shards.kd_shards(rows, by, "bytes", max(1, -(-total // shards))))


def test_shards_are_even_even_where_all_points_agree(table):
    rows = [(i, "x" * 40, "en", "same") for i in range(1500)] + [(2000 + i, "y" * (i % 80), "en", f"s{i % 5}") for i in range(1500)]
    found = shard(table(rows), 7).collect()
    each, slots = defaultdict(int), defaultdict(list)
    for r in found:
        each[r.shard] += r.bytes
        slots[r.shard].append(r.slot)
    assert len(found) == 3000 and sorted(each) == list(range(7))
    assert max(each.values()) - min(each.values()) < 0.05 * np.mean(list(each.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_few_sources_and_whole_groups(spark, tmp_path):
    rows = [(i, f"text {i // 3 if i % 50 else 'of many'} " * 9, "en", f"https://example.org/feeds/{i // 3 % 24:02}" if i % 70 > 2 else None, 0) for i in range(2400)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_shards(spark, str(tmp_path)).collect()}
    shards, sources = defaultdict(set), defaultdict(set)
    for i, text, _, source, _ in rows:
        shards[text].add(found[i].shard)
        sources[found[i].shard].add(source)
    size = np.bincount([r.shard for r in found.values()], [r.size for r in found.values()])
    assert len(size) == 24 and size.max() < 1.1 * size.min()
    assert np.mean([len(s) for s in sources.values()]) < 12
    assert sum(len(s) > 1 for s in shards.values()) <= 1


def test_shards_of_odd_and_empty_tables(odd, empty):
    found = shard(odd, 4).collect()
    assert len(found) == len(ODD_ROWS) and {r.shard for r in found} <= set(range(4))
    assert shard(empty, 4).count() == 0


# Search


def test_top_k_equals_full_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in np.where(rng.random(12) < 0.5, 0, rng.integers(-3, 4, 12) / 4)]) for i in range(120)]
    vectors += [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]), (None, [1.0]), (204, []), (205, [0.0] * 12), (50, vectors[7][1])]
    rows = spark.createDataFrame(vectors, "vec_id long, v array<float>").select("vec_id", top_k.scaled_terms(F.col("v"), 256).alias("terms"))
    found = defaultdict(list)
    for r in sorted(top_k.top_k(rows, F.col("vec_id") % 10 == 0, 5).collect()):
        found[r.query_id].append((r.vec_id, r.score))
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v in usable:
        if i % 10 == 0 and i != 50:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)[:5]
            assert found[i] == [(j, -s) for s, j in scores]
    assert len(found[50]) == 5 and 200 not in found


def test_top_k_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, v array<float>").select("vec_id", top_k.scaled_terms(F.col("v"), 256).alias("terms"))
    assert top_k.top_k(none, F.col("vec_id") % 10 == 0, 5).count() == 0


# Near duplicates


def shingle_set(text, width):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(rows, width, percent):
    sets = [shingle_set(r[1], width) for r in rows]
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[top(i)] = top(j)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[top(i)].append(rows[i][0])
    return sorted((r[0], min(groups[top(i)], key=lambda d: (d is None, d or 0))) for i, r in enumerate(rows) if r[0] is not None)


@pytest.mark.parametrize("block", [512, 8])
def test_components_equal_all_pairs(table, monkeypatch, block):
    # Small blocks make groups of copies fall into many of them.
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block)
    rng, rows = random.Random(6), []
    for _ in range(12):
        base = [str(rng.randint(0, 10**6)) for _ in range(rng.choice([3, 30, 90]))]
        for _ in range(rng.choice([2, 6, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "Changed" + str(rng.randint(0, 3))
            rows.append((len(rows), " ".join(copy)))
    found = near_dedup.near_copies(table(rows), width=3, percent=85, rows=4, bands=48).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == plain_components(rows, 3, 85)
    assert sum(r.kept for r in found) == len({r.component_id for r in found})


def test_near_copies_of_odd_and_empty_tables(odd, empty):
    found = near_dedup.near_copies(odd, width=3, percent=85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == plain_components(ODD_ROWS, 3, 85)
    assert all(r.kept for r in found if not r.n_shingles)
    assert near_dedup.near_copies(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 1) for i in range(1, 61)} | {(100, 100), (101, 100)}


def test_shingle_hashes_tell_shingles_apart():
    import pyarrow as pa

    rng = random.Random(7)
    texts = [r[1] for r in ODD_ROWS] + [" ".join(rng.choice(["a", "B", "b", "ab", "é"]) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    hash_of = {}
    for rows, data, offsets in text_chunks([pa.record_batch({"text": texts}).slice(1)]):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), 3)
        for text, a, b in zip(rows["text"].to_pylist(), bounds, bounds[1:]):
            sets = shingle_set(text, 3)
            assert len(set(hashes[a:b].tolist())) == len(sets)
            assert hash_of.setdefault(frozenset(sets), set(hashes[a:b].tolist())) == set(hashes[a:b].tolist())


# Languages


def test_languages_of_held_out_texts(table, odd, empty):
    rng = random.Random(8)
    parts = {"en": "the th ing er an re on".split(), "de": "der sch ung ei ie ch zu".split(), "fr": "les eau que ou ai é re".split()}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(3, 60)))
    rows = [(i, text(lang), lang, "a") for i, lang in enumerate(list(parts) * 60)]
    docs = table(rows)
    models = language.train(docs.where("doc_id < 120"))
    found = language.identify(docs.where("doc_id >= 120"), models).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert not any(r.rejected for r in found) and all(0 <= r.score <= 1 for r in found)
    other, none, digits = language.identify(table([(1, "Это совсем другой язык, его никто не учил"), (2, None), (3, "123 !?")]), models).orderBy("doc_id").collect()
    assert other.rejected and other.lang_pred in parts
    assert (none.lang_pred, digits.lang_pred, none.score) == ("und", "und", 0) and none.rejected and digits.rejected
    assert language.identify(odd, models).count() == len(ODD_ROWS)
    assert language.train(empty) is None and language.identify(odd, None).where("lang_pred <> 'und'").count() == 0


def test_an_unlearned_language_of_the_same_script_is_rejected(spark):
    rows = [r for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang").collect()]
    for unlearned in ("en", "fr"):
        models = language._fit(sorted(tuple(r) for r in rows if r.lang != unlearned and r.doc_id % 3))
        rejected = {new: np.mean(models.predict([r.text for r in rows if (r.lang == unlearned) == new and r.doc_id % 3 == 0])[2]) for new in (True, False)}
        assert rejected[True] > 0.9 and rejected[False] < 0.03


def test_long_training_texts_are_sampled_to_their_end(table):
    texts = ["a" * 50_000, "a" * 60_000 + "b" * 60_000 + "c"]
    short, long = (r[0] for r in table(list(enumerate(texts))).orderBy("doc_id").select(language.sampled_text(F.col("text"))).collect())
    assert short == texts[0] and long[-1] == "c" and abs(long.count("a") - long.count("b")) <= 1000 and len(long) < 51_000


def test_probabilities_of_the_next_letter_add_up():
    models = language.LanguageModels({"a": ["abc abd bcd " * 5], "b": ["xyz abc"]})
    codes = language.letter_codes(["abc abd bcd xyz"])[0]
    for log_p, keys in zip(models.log_p[1:2], models.keys[1:2]):
        at, there = language.find(keys, language.gram_hashes(np.unique(codes), 1))
        assert there.all() and len(set(at)) == len(keys)
        # All letters seen, and the share that is left for letters that no model has seen.
        left = np.exp(models.log_rest[0][:, 0]) * (1 - len(keys) / language.ALPHABET)
        assert np.allclose(np.exp(log_p).sum(axis=1) + left, 1, atol=1e-5)


# Personal data


def test_patterns_equal_plain_expressions():
    rng = random.Random(9)
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+){3}", 2: r"[0-9]([ -]?[0-9])+", 3: r"\+[0-9][ ().0-9-]+[0-9]"}
    digits = lambda t: re.sub("[^0-9]", "", t)
    passes = {0: lambda t: True, 1: lambda t: all(int(p) < 256 for p in t.split(".")), 2: lambda t: personal_data.is_card(digits(t)), 3: lambda t: 9 <= len(digits(t)) <= 15}
    for _ in range(5000):
        text = "".join(rng.choice("a@.@1290+-( )%é.") for _ in range(rng.randint(0, 40)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if passes[k](m[0])]
        assert personal_data.pattern_spans(text) == want


def test_card_check():
    assert personal_data.is_card("4111111111111111") and not personal_data.is_card("4111111111111112") and not personal_data.is_card("0" * 12)


def test_personal_data_in_unusual_forms(table, odd, empty):
    # All of these are made up for the test.
    texts = ["an a (041) 555-0177 b", "an erin.7 [at] post.example.org b", "an a 4111 1111 1111 1111 5500 0000 0000 0004 b", "only words, 12 of 40 in 2024", "a@b.example +1 (041) 555-0177"]
    found = personal_data.find_personal_data(table(list(enumerate(texts)))).orderBy("doc_id").collect()
    spans = [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.all_spans] for r in found]
    assert spans[0] == [("phone", "(041) 555-0177")] and spans[1] == [("email", "erin.7 [at] post.example.org")]
    assert spans[3] == [] and found[4].all_spans == found[4].pattern_spans and len(spans[4]) == 2
    assert personal_data.find_personal_data(odd).count() == len(ODD_ROWS)
    assert personal_data.find_personal_data(empty).count() == 0


def test_numbers_in_long_lists_are_found_wherever_they_stand():
    # The numbers are made up for the test.
    model = personal_data.ShapeModel(personal_data.labelled_lines(personal_data.EXAMPLES))
    numbers = [f"(0211) 555 {i:04}" for i in range(150)]
    for before in ("", "fax ", "12 fax ", "1 12 fax "):
        text = before + " or ".join(numbers)
        assert [text[a:b] for _, a, b in personal_data.model_spans(model, [text])[0]] == numbers


def test_tables_without_any_word(table):
    blank = table([(1, None), (2, ""), (3, " \n")])
    assert {(r.component_id, r.kept) for r in near_dedup.near_copies(blank).collect()} == {(1, True), (2, True), (3, True)}
    assert {r.taken for r in mixing.mix(blank).collect()} == {0}
    assert language.identify(blank, language.train(blank)).where("lang_pred = 'und' AND rejected").count() == 3
