"""Document quality by perplexity under a character n-gram model of trusted text.

The model is interpolated modified Kneser-Ney.  Spark counts the n-grams of all trusted texts and turns the counts
into probabilities by joins sharded on the n-gram.  An n-gram is a whole number: 15 bits per character under a
leading one, so that its context and its suffix are plain bit operations.  Documents are scored in bundles: each
bundle looks up its distinct n-grams in the whole model, again by a join sharded on the n-gram, so no process ever
holds the model.  A document is rejected if its perplexity lies outside the two fences that the trusted documents of
its language set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import ROW_KEY, keep_rows, materialize, row_keys, whole_text

ORDER = 4
SYMBOL_BITS = 15
# Stands for a word that repeats the one before it, which a few characters of context do not show.
REPEAT = "\x01"
REPEATED = re.compile(r"(?<!\S)(\S++)((?:\s++\1(?!\S))++)")
BLOCK = 1 << 18
BUNDLE_CHARS = 1 << 24  # text that is scored together


def mark_repeats(text: str) -> str:
    """The text with ``REPEAT`` for every word that is the same as the one before it, and for the space between them."""
    return REPEATED.sub(lambda run: run[1] + REPEAT * len(run[2].split()), text)


def text_symbols(text: str) -> np.ndarray:
    """The code points of a text after ``ORDER - 1`` spaces; those beyond 15 bits are folded into 15.

    A repeated word is one symbol.
    """
    points = np.frombuffer((" " * (ORDER - 1) + mark_repeats(text)).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return (points & np.uint32((1 << SYMBOL_BITS) - 1)).astype(np.int64)


def ngram_keys(symbols: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each symbol from place ``order - 1`` on."""
    places = len(symbols) - order + 1
    keys = np.ones(max(places, 0), dtype=np.int64)
    for i in range(order if places > 0 else 0):
        keys = keys << SYMBOL_BITS | symbols[i : i + places]
    return keys


def text_ngrams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of the highest order that end at the characters of a text, in blocks."""
    symbols = text_symbols(text)
    for start in range(0, len(symbols) - ORDER + 1, BLOCK):
        yield ngram_keys(symbols[start : start + BLOCK + ORDER - 1], ORDER)


def count_ngrams(docs: DataFrame, text_col: str) -> DataFrame:
    """``ngram`` and ``count`` of the highest order over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                for keys in text_ngrams(text):
                    waiting.append(keys)
                    size += len(keys)
                    if size > 8 * BLOCK:
                        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
                        yield pd.DataFrame({"ngram": keys, "count": counts})
                        waiting, size = [], 0
        if waiting:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            yield pd.DataFrame({"ngram": keys, "count": counts})

    counted = docs.select(whole_text(text_col).alias("text")).mapInPandas(count, "ngram long, count long")
    return counted.groupBy("ngram").agg(F.sum("count").alias("count"))


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts of n-grams seen once, twice, and more often (Chen and Goodman)."""
    seen = [F.sum((F.col("count") == i).cast("long")).alias(f"n{i}") for i in (1, 2, 3, 4)]
    n1, n2, n3, n4 = (max(n or 0, 1) for n in counts.agg(*seen).first())
    y = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _suffix(ngram: Column, order: int) -> Column:
    """The n-gram without its first symbol."""
    bits = SYMBOL_BITS * (order - 1)
    return ngram.bitwiseAND((1 << bits) - 1).bitwiseOR(F.lit(1 << bits))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``ngram``, ``p`` (its interpolated probability) and ``rest`` (the mass it leaves to lower orders when it is a
    context), for all orders from the counts of the highest.  The empty n-gram has the probability of any symbol."""
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # Below the highest order an n-gram counts once for every symbol seen before it.
        above = levels[order + 1].groupBy(_suffix(F.col("ngram"), order + 1).alias("ngram"))
        levels[order] = materialize(above.agg(F.count("*").alias("count")), "ngram-counts")
    symbols = max(levels[1].count(), 1)
    found, lower = [], None
    for order in range(1, ORDER + 1):
        level = levels[order].withColumn("context", F.shiftright("ngram", SYMBOL_BITS))
        once, twice, more = _discounts(levels[order])
        cut = F.when(F.col("count") == 1, once).when(F.col("count") == 2, twice).otherwise(more)
        contexts = level.groupBy("context").agg((F.sum(cut) / F.sum("count")).alias("rest"), F.sum("count").alias("total"))
        level = level.join(contexts, "context").withColumn("own", (F.col("count") - cut) / F.col("total"))
        if lower is None:
            level = level.withColumn("below", F.lit(1.0 / symbols))
        else:
            shorter = lower.select(F.col("ngram").alias("suffix"), F.col("p").alias("below"))
            level = level.withColumn("suffix", _suffix(F.col("ngram"), order)).join(shorter, "suffix")
        level = level.select("ngram", (F.col("own") + F.col("rest") * F.col("below")).alias("p"))
        lower = materialize(level, "ngram-model")
        found.append(lower.withColumn("rest", F.lit(None).cast("double")))
        any_symbol = F.when(F.col("context") == 1, 1.0 / symbols).alias("p")
        found.append(contexts.select(F.col("context").alias("ngram"), any_symbol, "rest"))
    model = found[0]
    for part in found[1:]:
        model = model.unionByName(part)
    return model.groupBy("ngram").agg(F.max("p").alias("p"), F.max("rest").alias("rest"))


def shorter_ngrams(ngrams: np.ndarray) -> list[np.ndarray]:
    """For n-grams of the highest order, the n-grams that end alike, from the empty one up to themselves."""
    return [ngrams & ((1 << SYMBOL_BITS * n) - 1) | (1 << SYMBOL_BITS * n) for n in range(ORDER + 1)]


def log_probabilities(ngrams: np.ndarray, model: pd.DataFrame) -> np.ndarray:
    """The log probability of the last symbol of each n-gram of the highest order.

    ``model`` has at least the rows of the whole model that ``needed_ngrams`` names.
    """
    model = model.sort_values("ngram")
    known, p, rest = (model[c].to_numpy() for c in ("ngram", "p", "rest"))

    def look_up(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, values[at], np.nan)

    empty, *longer = shorter_ngrams(ngrams)
    found = np.nan_to_num(look_up(empty, p), nan=1.0)
    for keys in longer:
        # What an unseen n-gram gets is what its context leaves over; an unseen context leaves everything.
        left = np.nan_to_num(look_up(keys >> SYMBOL_BITS, rest), nan=1.0)
        own = look_up(keys, p)
        found = np.where(np.isnan(own), left * found, own)
    return np.log(found)


def needed_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """All n-grams and contexts that the probabilities of ``ngrams`` depend on."""
    ends = shorter_ngrams(ngrams)
    return np.unique(np.concatenate([np.unique(keys) for keys in [*ends, *(keys >> SYMBOL_BITS for keys in ends[1:])]]))


def distinct_ngrams(texts: pd.Series) -> np.ndarray:
    """The n-grams of the highest order in all texts, sorted."""
    found, waiting, size = np.empty(0, np.int64), [], 0
    for text in texts:
        for keys in text_ngrams(text):
            waiting.append(keys)
            size += len(keys)
            if size > 8 * BLOCK:
                found, waiting, size = np.unique(np.concatenate([found, *waiting])), [], 0
    return np.unique(np.concatenate([found, *waiting]))


def perplexities(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``id``, ``lang``, ``chars`` and ``perplexity`` of every document under the model of ``trusted`` texts."""
    model = kneser_ney(materialize(count_ngrams(trusted, text_col), "ngram-counts"))
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{lang_col}`").cast("string").alias("lang"),
        F.length(whole_text(text_col)).cast("long").alias("chars"),
        whole_text(text_col).alias("text"),
    )
    bundles = (rows.agg(F.sum("chars")).first()[0] or 0) // BUNDLE_CHARS + 1
    rows = rows.withColumn("bundle", F.pmod(F.xxhash64("id", "text"), F.lit(bundles))).repartition("bundle")

    def ask(bundle: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bundle": bundle["bundle"].iloc[0], "ngram": needed_ngrams(distinct_ngrams(bundle["text"]))})

    def score(bundle: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        ngrams = distinct_ngrams(bundle["text"])
        logs = log_probabilities(ngrams, model)
        found = []
        for text in bundle["text"]:
            parts = [logs[np.searchsorted(ngrams, keys)] for keys in text_ngrams(text)]
            found.append(np.exp(-sum(float(part.sum()) for part in parts) / max(1, sum(map(len, parts)))))
        return bundle[["id", "lang", "chars"]].assign(perplexity=found)

    asked = rows.groupBy("bundle").applyInPandas(ask, "bundle long, ngram long")
    answers = asked.join(model, "ngram").select("bundle", "ngram", "p", "rest")
    scored = rows.groupBy("bundle").cogroup(answers.groupBy("bundle"))
    return scored.applyInPandas(score, "id long, lang string, chars long, perplexity double")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    spread: float = 2.0,
    short_text: float = 5.0,
) -> DataFrame:
    """For every document: ``id_col``, ``lang``, ``perplexity``, ``lower_threshold``, ``threshold`` and ``kept``.

    Trusted text is every document that ``labels`` (``id_col``, ``quality``, ``toxic``) marks as good and not toxic.
    A language's upper fence lies ``spread`` times as far above the median log perplexity of its trusted documents as
    their 95 % quantile does, and the lower one as far below it by their 5 % quantile, so no fixed share is rejected.
    The upper one is measured on trusted documents that the model has not seen; without any, there is none.
    Texts of few characters get an allowance of ``short_text`` over the square root of their length, for chance.  A
    language without trusted text has no thresholds and keeps everything; documents without a language share one fence.  A null text counts as empty and is kept.
    """
    good = labels.filter("quality = 1 AND toxic = 0").select(F.col(f"`{id_col}`"))
    trusted = keep_rows(docs, good, id_col)
    scores = materialize(perplexities(docs, trusted, id_col, text_col, lang_col), "perplexities")
    # A model knows its own texts too well, so one half of them shows how the other half's model reads new ones.
    half = F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(2))
    unseen = perplexities(trusted.filter(half == 1), trusted.filter(half == 0), id_col, text_col, lang_col)
    seen = keep_rows(scores.withColumnRenamed("id", id_col), good, id_col)

    def quantiles(measured: DataFrame, *shares: float) -> DataFrame:
        found = F.percentile_approx(F.log("perplexity"), list(shares)).alias("q")
        return measured.filter("chars > 0").groupBy(F.col("lang").alias("of")).agg(found)

    def fence(name: str) -> Column:
        return (F.col("q")[0] + spread * (F.col("q")[1] - F.col("q")[0])).alias(name)

    lower = quantiles(seen, 0.5, 0.05).select("of", fence("least"))
    upper = quantiles(unseen, 0.5, 0.95).select(F.col("of").alias("also"), fence("most"))
    fences = lower.join(upper, F.col("of").eqNullSafe(F.col("also")), "left")
    allowance = F.lit(short_text) / F.sqrt(F.greatest("chars", F.lit(1)))
    least, most = F.col("least") - allowance, F.col("most") + allowance
    return scores.join(fences, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col),
        "lang",
        "perplexity",
        F.exp(least).alias("lower_threshold"),
        F.exp(most).alias("threshold"),
        (F.col("chars") == 0) | F.coalesce(F.log("perplexity") >= least, F.lit(True)) & F.coalesce(F.log("perplexity") <= most, F.lit(True)),
    ).toDF(id_col, "lang", "perplexity", "lower_threshold", "threshold", "kept")


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects, all columns unchanged.

    Rows are judged one by one, also where ids repeat or are missing; a label holds for every row with its id.
    """
    rows = row_keys(docs, id_col, ROW_KEY)
    ids = rows.select(F.col(f"`{id_col}`").alias("of"), ROW_KEY)
    labels = labels.select(F.col(f"`{id_col}`").alias("of"), "quality", "toxic").join(ids, "of")
    return keep_rows(rows, judge_quality(rows, labels, ROW_KEY).filter("kept"), ROW_KEY).drop(ROW_KEY)
