"""Drawing documents that resemble a target text collection, by importance resampling on hashed features.

Features are runs of consecutive words, hashed to buckets by CRC-32.  Documents score the mean log ratio of how often
the target and the corpus use their buckets; Gumbel noise on top turns the highest scores into a weighted draw without
replacement.

CRC-32 is linear: the checksum of a span is the exclusive or of what each byte contributes, which depends only on the
byte and its distance from the end, and of a constant for the length.  So one table look-up per byte and one
``bitwise_xor.reduceat`` over the spans hash every feature of a batch of texts at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.buffers import bytes_of, stretch
from matchlens.llm.staging import materialize, whole_text
from matchlens.operators.ingest import number_rows

# Bytes from the end of a span that the table covers; longer spans are folded in blocks of this size.
REACH = 64
# Bytes of features that are hashed at once.
BLOCK = 1 << 21
SPACE = 0x20


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """``table[distance, byte]``: what a byte contributes so far from the end; and ``moved[i, byte]``: what byte i
    (lowest first) of a checksum contributes after ``REACH`` more bytes."""
    zeros = [zlib.crc32(bytes(n)) for n in range(REACH + 5)]
    table = np.array(
        [[zlib.crc32(bytes([b]) + bytes(far)) ^ zeros[far + 1] for b in range(256)] for far in range(REACH + 4)], np.uint32
    )
    # A checksum meets the next bytes as if it had been written over them.
    moved = table[REACH - 1 - np.arange(4)]
    return table[:REACH], moved


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The checksum of as many zero bytes."""
    sizes, place = np.unique(lengths, return_inverse=True)
    found, value, at = [], 0, 0
    for size in sizes.tolist():
        while at < size:
            step = min(size - at, 1 << 16)
            value, at = zlib.crc32(bytes(step), value), at + step
        found.append(value)
    return np.array(found, np.uint32)[place]


def span_checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``length`` bytes (1 at least) of ``data`` from each ``start``; spans may overlap."""
    table, moved = _crc_tables()
    found = np.zeros(len(start), np.uint32)
    blocks = -(-length // REACH)
    # The first block of a span takes what does not fill whole ones.
    size = length - (blocks - 1) * REACH
    at, live = start.copy(), np.arange(len(start))
    while len(live):
        own = size[live]
        bytes_ = data[stretch(at[live], own)]
        distance = np.repeat(np.cumsum(own), own) - np.arange(own.sum()) - 1
        sums = np.bitwise_xor.reduceat(table[distance, bytes_], np.cumsum(own) - own)
        before = found[live]
        carried = np.bitwise_xor.reduce([moved[i][before >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])
        found[live] = sums ^ carried
        at[live] += own
        size[live] = REACH
        blocks[live] -= 1
        live = live[blocks[live] > 0]
    return found ^ _length_constants(length)


def _word_bytes() -> np.ndarray:
    """Whether a byte belongs to a word: digits, letters, and everything beyond ASCII."""
    found = np.zeros(256, bool)
    found[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    return found


LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
IN_WORD = _word_bytes()


def text_buckets(
    data: np.ndarray, ends: np.ndarray, most_words: int, buckets: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The features of texts that lie one after another, between ``ends``.

    Yields a number of words with the text number and the bucket of runs of so many words.
    """
    # Texts are taken in groups of about BLOCK bytes.
    for group in np.split(np.arange(len(ends) - 1), np.flatnonzero(np.diff((ends[:-1] - ends[0]) // BLOCK)) + 1):
        if not len(group):
            continue
        low, high = ends[group[0]], ends[group[-1] + 1]
        text = LOWER[data[low:high]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = IN_WORD[text]
        # A word ends where its text does.
        border = ends[group[1:]] - low
        cut = border[(border > 0) & (border < len(text))]
        cut = np.unique(cut[inside[cut] & inside[cut + 1]])
        change = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = np.sort(np.concatenate([change[::2], cut])), np.sort(np.concatenate([change[1::2], cut]))
        if not len(first):
            continue
        owner = np.searchsorted(ends[group] - low, first, side="right") - 1
        # All words, with one space after each, so that a run of words is one span.
        size = last - first + 1
        joined = text[np.minimum(stretch(first, size), len(text) - 1)]
        stop = np.cumsum(size) - 1
        joined[stop] = SPACE
        begin = stop + 1 - size
        for words in range(1, most_words + 1):
            runs = np.flatnonzero(owner[words - 1 :] == owner[: len(owner) - words + 1])
            for some in np.array_split(runs, max(1, words * len(text) // BLOCK)):
                if len(some):
                    sums = span_checksums(joined, begin[some], stop[some + words - 1] - begin[some])
                    yield words, group[owner[some]], (sums % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, most_words: int = 1, buckets: int = 10_000) -> DataFrame:
    """``bucket`` and ``count`` over all features of ``texts`` (``bytes``); buckets without any are absent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket in text_buckets(*bytes_of(batch.column("bytes")), most_words, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "count": total[used]})

    parts = texts.select("bytes").mapInArrow(count, "bucket long, count long")
    return materialize(parts.groupBy("bucket").agg(F.sum("count").alias("count")), "bucket-counts")


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """``bucket`` and ``gain`` for every bucket: 1000 times the log ratio of its share in the target to its share in
    the corpus, each count raised by one, rounded down."""
    both = (
        corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
        .join(corpus.select("bucket", F.col("count").alias("s")), "bucket", "left")
        .join(target.select("bucket", F.col("count").alias("t")), "bucket", "left")
        .fillna(0, ["s", "t"])
    )
    sums = both.agg(F.sum("s").alias("s"), F.sum("t").alias("t")).first()
    up = (F.col("t") + 1).cast("double") * (sums["s"] + buckets)
    down = (F.col("s") + 1).cast("double") * (sums["t"] + buckets)
    return both.select("bucket", F.floor(F.log(up / down) * 1000).cast("long").alias("gain"))


def _noise(id_: Column, seed: int) -> Column:
    """Gumbel noise, times 1000 and rounded down, that depends on the seed and the id only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.log(-F.log(share)) * -1000).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    most_words: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that the drawn ones read like ``target``.

    A-Z count as a-z; words are runs of ASCII letters, digits and characters beyond ASCII.  Returns for every row
    ``id_col``, ``n_features`` (runs of up to ``most_words`` words), ``weight`` (mean gain of its features, rounded
    down, 0 without any), ``score`` (weight plus noise) and ``rank``: 1, 2 and so on for the drawn ones, highest score
    first and the smaller id on ties, null for the others.  Only documents with ``least_words`` words are drawn from.

    A null text has no words.  The noise depends on the id, so rows that repeat an id get the same; they are ranked
    one after another.  Without target texts or without documents the result is defined all the same.  Other columns
    are ignored.  The table of gains has one number per bucket and is the only thing every task holds.
    """
    corpus, wanted = (
        bucket_counts(rows.select(whole_text(column).cast("binary").alias("bytes")), most_words, buckets)
        for rows, column in ((docs, text_col), (target, target_col))
    )
    gains = np.zeros(buckets, np.int64)
    for row in bucket_gains(corpus, wanted, buckets).collect():  # one row per bucket
        gains[row["bucket"]] = row["gain"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, words, gain = (np.zeros(len(batch), np.int64) for _ in range(3))
            data, ends = bytes_of(batch.column("bytes"))
            for run, text, bucket in text_buckets(data, ends, most_words, buckets):
                found = np.bincount(text, minlength=len(batch))
                features += found
                words += found * (run == 1)
                np.add.at(gain, text, gains[bucket])
            weight = gain // np.maximum(features, 1)
            yield pa.record_batch({"id": batch.column("id"), "n_features": features, "n_words": words, "weight": weight})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).cast("binary").alias("bytes"))
    scored = materialize(texts.mapInArrow(weigh, f"id {kind}, n_features long, n_words long, weight long"), "weights")
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)).withColumn("behind", -F.col("score"))
    able = F.col("n_words") >= least_words
    # Documents with enough words come first, in the order of the draw, so a place is a rank.
    numbered = number_rows(scored.withColumn("short", ~able), ["short", "behind", "id"], 1, "place")
    drawn = numbered.agg(F.count_if(able).alias("able")).first()["able"] * percent // 100
    rank = F.when(able & (F.col("place") <= drawn), F.col("place").cast("long"))
    return numbered.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank")
    )

