"""Removal of repeated strings, importance resampling and vector codes against brute force on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlens.llm.quantization import codebook_digest, coded_vectors, compress_vectors, farthest_others
from matchlens.llm.resampling import resample, span_checksums
from matchlens.llm.suffixes import cut_repeats, equal_suffixes


def without_repeats(texts, length):
    texts = [(text or "").encode() for text in texts]
    places = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = tuple(m.span() for m in re.finditer(b"\1+", bytes(gone)))
        yield len(text), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)


@pytest.fixture(scope="module")
def passages():
    made = random.Random(3)
    text = lambda words: " ".join("".join(made.choices("abcdeéß", k=4)) for _ in range(words))
    shared = [text(60) for _ in range(4)]
    texts = [None, "", "x" * 1000, "ab" * 400, shared[0], shared[0], shared[0][:199], shared[0][:150]]
    for _ in range(60):
        passage, start = made.choice(shared), made.randrange(100)
        copy = passage[start : made.randrange(start + 100, len(passage) + 1)]
        texts.append(text(made.randrange(80)) + copy + text(made.randrange(50)) + made.choice([*shared, "", ""]))
    return texts


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_repeated_strings_go_and_all_else_stays(spark, passages, batch_rows):
    # Small batches put the places of one string into several blocks.  Ids repeat, and a column bears an inner name.
    docs = spark.createDataFrame([(i if i % 5 else 5, t, "x") for i, t in enumerate(passages)], "doc_id int, text string, key string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = cut_repeats(docs.repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = Counter((r.n_bytes, tuple((s.start, s.stop) for s in r.spans), bytes(r.kept)) for r in rows)
    assert found == Counter(without_repeats(passages, 200))


def test_repeats_in_an_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_suffixes_are_grouped():
    text = np.frombuffer(b"abcdefghij-abcdefghik-abcdefghij", np.uint8)
    first, other, last = equal_suffixes(text, np.array([0, 11, 22]), 10)
    assert first == last >= 0 and other == -1


def test_checksums_from_the_position_table():
    made = random.Random(1)
    data = bytes(made.randrange(256) for _ in range(5000))
    start = np.array([made.randrange(3000) for _ in range(300)])
    length = np.array([made.choice([1, 2, 5, 63, 64, 65, 128, 129, 700, 2000]) for _ in range(300)])
    assert span_checksums(np.frombuffer(data, np.uint8), start, length).tolist() == [
        zlib.crc32(data[a : a + b]) for a, b in zip(start, length, strict=True)
    ]


def drawn(docs, target, most_words, buckets, least, percent, seed):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(lower))

    def features(text):
        found = words(text)
        runs = (found[i : i + n] for n in range(1, most_words + 1) for i in range(len(found) - n + 1))
        return [zlib.crc32(" ".join(run).encode()) % buckets for run in runs]

    s, t = (Counter(f for text in texts for f in features(text)) for texts in ([d[1] for d in docs], target))
    up, down = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * up / ((s[b] + 1) * down))) for b in range(buckets)]
    rows = []
    for id_, text in docs:
        found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        noise = int(hashlib.sha256(f"{seed}:{id_}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        rows.append((id_, len(found), weight, score, len(words(text)) >= least))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("most_words", [1, 2])
def test_resampling(spark, most_words):
    made = random.Random(5)
    text = lambda pool, n: "".join(made.choice(pool) + made.choice([" ", "-", "\n", "  "]) for _ in range(n))
    near, far = ["Alpha", "beta7", "gamma", "Ünder", "x" * 150], ["one", "two", "THREE", "漢字", "4"]
    docs = [(i, text(near if i % 3 else far, made.randrange(60))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "!?"), (203, "a" * 5000)]
    target = [text(near, 40) for _ in range(5)] + [None]
    rows = resample(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, place string").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"),
        most_words=most_words, buckets=500, percent=25,
    ).collect()
    assert sorted(tuple(r) for r in rows) == drawn(docs, target, most_words, 500, 20, 25, 2024)


def test_resampling_without_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    lone = spark.createDataFrame([(None, "word " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resample(lone, none, percent=100).collect()] == [1]


def trained(vectors, parts, entries, rounds):
    points = np.array([[math.floor(1024 * x) for x in v] for v in vectors], np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((points[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = far.argmin(axis=2)
        for p in range(parts if step < rounds else 0):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = points[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, far.min(axis=2).sum(axis=1), books


def test_vector_codes(spark):
    made = np.random.default_rng(2)
    # Clusters, so that bounds do skip distances; rounded values make ties.
    vectors = (made.integers(0, 6, (600, 1)) + made.normal(0, 0.1, (600, 8))).round(1).tolist()
    odd = [None, [], [1.0] * 7 + [None], [math.nan] * 8, [math.inf] * 8, [1e30] * 8, [1.0] * 4]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, codes string").repartition(3)
    codes, error, books = trained(vectors, 4, 256, 4)
    labels = defaultdict(int)
    for i, e in enumerate(error.tolist()):
        labels[i % 3] += e
    found = sorted(tuple(r) for r in coded_vectors(table).collect())
    digest = codebook_digest(books)
    assert found == [(i, bytes(c.tolist()).hex(), e, labels[i % 3], digest) for i, (c, e) in enumerate(zip(codes, error.tolist(), strict=True))]


def test_few_vectors_and_none(spark):
    kind = "vec_id long, embedding array<float>, label int"
    coded, book = compress_vectors(spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.25] * 4, 2)], kind))
    assert book.shape == (4, 2, 1) and [r["error"] for r in coded.collect()] == [0, 0]
    assert coded_vectors(spark.createDataFrame([], kind)).count() == 0


def test_net_way_of_the_other_entries():
    then, now = np.array([[0, 0], [5, 5], [9, 9]]), np.array([[3, 4], [5, 5], [9, 10]])
    assert farthest_others(now, then).tolist() == [1.0, 5.0, 5.0]
