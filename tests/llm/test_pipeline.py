"""The corpus pipeline and its stages on rows that repeat an id or have none; all texts are made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from matchlens.llm.mixing import mix_shares, mix_sources, take_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, digest string"


def sentence(made, words=60):
    return " ".join(made.choice("bcdfgl") + made.choice("aeiou") + made.choice(["n", "r", "st", "m"]) + made.choice(["a", "o", ""]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    made = random.Random(4)
    texts = [sentence(made) for _ in range(60)]
    rows = [(i, t, "en", "abc"[i % 3]) for i, t in enumerate(texts)]
    # The same row three times, two texts with one id, and rows without an id.
    rows += [rows[0], rows[0], (1, sentence(made), "en", "a"), (None, sentence(made), "en", None), (None, texts[5], None, "b"), (None, None, None, None)]
    return [(*r, len(r[1] or ""), "x", "x") for r in rows]


def test_stages_decide_row_by_row(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        kept[name] = Counter(tuple(r) for r in docs.collect())
    assert sum(kept["quality classifier"].values()) >= 0.9 * len(rows)
    texts = Counter(r[1] or "" for r in kept["exact dedup"].elements())
    assert texts == Counter({r[1] or "" for r in kept["quality classifier"]})
    assert set(kept["near-duplicates"]) <= set(kept["exact dedup"])
    assert max(kept["source mix"].values()) <= 2 and set(kept["source mix"]) <= set(kept["near-duplicates"])


def test_stages_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.count() == 0


def test_the_mix_follows_the_weights(spark, rows):
    made = random.Random(6)
    docs = [(i, "w " * made.randrange(1, 40), made.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    size = Counter()
    for _, text, source in docs:
        size[source] += text.count("w")
    # Fill all sources by weight, none beyond twice its size.
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True))
    left, target, live = 1.5 * sum(size.values()), {}, set(weight)
    while live:
        full = {s for s in live if weight[s] * left / sum(weight[x] for x in live) > 2 * size[s]}
        if not full:
            target |= {s: weight[s] * left / sum(weight[x] for x in live) for s in live}
            break
        target |= {s: 2.0 * size[s] for s in full}
        left, live = left - sum(2 * size[s] for s in full), live - full
    source = {i: s for i, _, s in docs}
    taken = Counter()
    for r in mix_shares(table).collect():
        taken[source[r.doc_id]] += r.taken
        assert r.taken in (0, r.size, 2 * r.size) and r.target == pytest.approx(target[source[r.doc_id]])
    assert all(abs(taken[s] - target[s]) <= 80 for s in weight)
    order = [r.finish for r in mix_sources(table).collect()]
    assert len(order) == take_mix(table).count() and sum(a > b + 40 for a, b in zip(order, order[1:], strict=False)) == 0


def test_copies_of_a_row_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b", "x")] * 3 + [(None, "c", "x")], "doc_id long, text string, source string")
    # 10.5 of 7 tokens are shared out; no row is taken more than twice.
    shares = mix_shares(docs).collect()
    assert len(shares) == 4 and all(r.taken <= 2 * r.size for r in shares) and abs(sum(r.taken for r in shares) - 10.5) <= 2
    assert take_mix(docs).count() == sum(r.taken // r.size for r in shares)
