"""Duplicate operators against brute force on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from matchlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_digest_runs, text_digests
from matchlens.llm.fingerprints import add_fingerprints, fingerprint_documents, likeness, subtract_fingerprints
from matchlens.llm.passages import APART, REACH, Continuations, compare_copies, pairs_within, repeated_passages
from matchlens.llm.simhash import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, id string, digest string"
SPACES = str.maketrans("", "", " \t\n\x0b\x0c\r")


def words(seed, count):
    made = random.Random(seed)
    return [made.choice("aeiou") + "".join(made.choices("bcdfghklmnprst", k=4)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    long = words(1, 400)
    near = [*long[:200], "changed", *long[201:]]
    return {
        1: " ".join(long),
        2: " ".join(near),
        3: " ".join(long),
        4: None,
        5: "",
        6: " \n\t",
        7: "One two",
        8: "one\x0btwo ",
        9: "onetwo",
        10: " ".join(words(2, 300)),
        11: "a b c d",
        12: "ä b  c",
        13: "x" * 100_000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    return spark.createDataFrame([(i, t, "other", None) for i, t in texts.items()], SCHEMA).repartition(5)


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def slow_simhash(text, width=4):
    # Only A-Z are lowered, and only ASCII white space separates words.
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i : i + width]) for i in range(max(1, len(found) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_exact_duplicates(docs, texts):
    bare = {i: (t or "").translate(SPACES) for i, t in texts.items()}
    rows = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert set(rows) == set(texts)
    for i, row in rows.items():
        group = [j for j in texts if bare[j] == bare[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), keep == i)
        assert row.text_sha256 == hashlib.sha256(bare[i].encode()).hexdigest()


def test_digest_runs_merge_to_the_same_groups_at_any_fan_in(docs):
    digests = text_digests(docs.repartition(9))
    assert sorted(merge_digest_runs(digests, 2).collect()) == sorted(merge_digest_runs(digests, 64).collect())


def test_exact_dedup_keeps_columns_and_one_row(docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in exact_duplicates(docs).filter("kept").collect())


def test_near_duplicates(docs, texts):
    prints = {i: slow_simhash(t) for i, t in texts.items()}
    root = components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in rows.items()} == root
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(root.values()))


def test_repeated_passages(spark):
    passage, other = words(3, 50), words(4, 70)
    rows = [
        (1, " ".join([*words(10, 90), *passage, *words(11, 30)]), None, None),
        (2, " ".join([*words(12, 7), *passage]), None, None),
        (3, " ".join([*other, *words(13, 5), *other]), None, None),  # repeats itself only
        (4, " ".join([*words(14, 60), *passage[:12], *words(15, 60)]), None, None),  # too little in common
        (5, None, None, None),
        (6, "", None, None),
        (7, "\n".join(passage), None, None),
    ]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found} == {1, 2, 7}
    assert {r.doc_id for r in found if not r.removed} == {1}
    text = {r[0]: r[1] for r in rows}
    for r in found:
        assert r.first_id == 1
        part = text[r.doc_id][r.start : r.start + r.length].split()
        assert part == passage
    assert len({r.cluster for r in found}) == 1


def changed(passage, at, how):
    new = {"change": ["other"], "add": [passage[at], "other"], "drop": []}[how]
    return [*passage[:at], *new, *passage[at + 1 :]]


def test_passages_with_one_changed_word(spark):
    """Every copy of 50 words with one word changed, added or missing is found, to its ends or to the change."""
    rows, shared = [], {}
    for at in range(50):
        for k, how in enumerate(("change", "add", "drop")):
            number, passage = 1000 + 3 * at + k, words(5000 + 3 * at + k, 50)
            copy = changed(passage, at, how)
            rows.append((number, " ".join([*words(2 * number, 60), *passage, *words(2 * number + 1, 40)]), None, None))
            rows.append((number + 5000, " ".join([*words(-number, 33), *copy, *words(number * 7, 9)]), None, None))
            shared[number + 5000] = " ".join(copy[5:-5] if 5 < at < 45 else copy[6:44])
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).filter("removed").collect()
    text = {r[0]: r[1] for r in rows}
    whole = [r for r in found if shared[r.doc_id] in text[r.doc_id][r.start : r.start + r.length]]
    assert all(r.first_id == r.doc_id - 5000 for r in found)
    assert len({r.doc_id for r in whole}) == len(found) == 150


def test_a_common_phrase_hides_no_passage(spark):
    """The first document holds only a phrase of the passage that two later ones share."""
    passage = words(3, 48)
    starts = range(0, 38)
    rows = [(i, " ".join([*words(100 + i, 50), *passage[i : i + 10], *words(200 + i, 50)]), None, None) for i in starts]
    rows += [(i, " ".join([*words(i, 50), *passage, *words(i + 10, 50)]), None, None) for i in (300, 301)]
    rows += [(None, " ".join(passage), None, None), (301, " ".join(passage), None, None)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.removed, r.first_id) for r in found) == [(0, True, 300), (300, False, 300), (301, True, 300), (301, True, 300)]
    assert {r.length for r in found} == {len(" ".join(passage))}


@pytest.mark.parametrize("others", [0, 60])
def test_later_copies_find_each_other(spark, others):
    """All documents share 36 words, and two later ones the whole passage, with a changed word; the first are like neither."""
    passage = words(3, 50)
    texts = [(i, [*words(100 + i, 50), *passage[2:38], *words(400 + i, 50)]) for i in range(3 + others)]
    texts += [(800, [*words(800, 50), *passage, *words(801, 50)]), (801, [*words(802, 50), *changed(passage, 38, "change"), *words(803, 50)])]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(t), None, None) for i, t in texts], SCHEMA)).collect()
    assert sorted((r.doc_id, r.removed, r.first_id) for r in found) == [(800, False, 800), (801, True, 800)]
    assert len({r.cluster for r in found}) == 1


def test_pairs_are_compared_by_hashes_as_word_by_word():
    """Runs of few different words, as in tables and lists, with changed, added and missing ones, and ends of texts."""
    made = np.random.default_rng(5)
    runs = [np.repeat(made.integers(1, 4, 90), made.integers(1, 30, 90)) for _ in range(12)]
    around = np.empty((300, 4 * REACH), "<u2")
    for row in around:
        sides = [runs[made.integers(12)][: 2 * REACH].copy() for _ in range(2)]
        for side in sides:
            side[made.integers(REACH)] = made.integers(1, 6)
        sides = [np.delete(side, made.integers(REACH)) if made.random() < 0.5 else side for side in sides]
        further = np.where(made.random(2 * REACH) < 0.01, APART, made.integers(1, 9, 2 * REACH))
        row[:] = np.concatenate([*(side[:REACH] for side in sides), further])
    one, two = np.triu_indices(300, 1)
    reach, near = compare_copies(around[one], around[two], 0.8)
    found, places = Continuations(around).compare(one, two, 0.8)
    assert 100 < near.sum() < len(one) / 2
    assert found.tolist() == np.flatnonzero(near).tolist() and places.tolist() == reach[:, near].tolist()


def test_pairs_of_large_groups_come_in_pieces(monkeypatch):
    monkeypatch.setattr("matchlens.llm.passages.MOST_PAIRS", 50)
    group = np.repeat([1, 2, 4, 5], [1, 30, 2, 9])
    pieces = list(pairs_within(group))
    assert max(len(one) for one, _ in pieces) < 50 + 30
    pairs = [(a, b) for one, two in pieces for a, b in zip(one.tolist(), two.tolist(), strict=True)]
    assert sorted(pairs) == [(a, b) for a in range(42) for b in range(a + 1, 42) if group[a] == group[b]]


def test_fingerprints_add_up_by_paragraph(spark):
    rows = [(1, "a b c d\ne f g"), (2, "e f g\na b c d"), (3, "a b c d"), (4, "e f g"), (5, None), (6, ""), (7, "a b c d\ne f g\ne f g")]
    prints = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert found[1] == found[2] != found[7] and found[5] == found[6]
    one = spark.createDataFrame([(found[1], found[3], found[4])], "whole array<long>, a array<long>, b array<long>")
    row = one.select(add_fingerprints(one.a, one.b).alias("sum"), subtract_fingerprints(one.whole, one.a).alias("rest"), likeness(one.whole, one.whole).alias("same")).first()
    assert row["sum"] == found[1] and row["rest"] == found[4] and row["same"] == 1.0


def test_likeness_orders_texts(spark):
    long = words(5, 600)
    rows = [(1, " ".join(long)), (2, " ".join([*long[:400], *words(6, 200)])), (3, " ".join(words(7, 600)))]
    prints = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    a, b, c = (r.fingerprint for r in prints.orderBy("doc_id").collect())
    row = spark.createDataFrame([(a, b, c)], "a array<long>, b array<long>, c array<long>")
    near, far = row.select(likeness(row.a, row.b), likeness(row.a, row.c)).first()
    assert near > 0.5 and near > far + 0.2


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
