"""Strings that stand more than once anywhere in a corpus, found by sorting suffixes.

Only the first ``length`` bytes of a suffix matter: two places repeat a string when they agree that far.  Sorting every
suffix of a large corpus would move each byte ``length`` times, so the work is done in two sorts, each spread over
ranges that Spark takes from sampled splitters.

1.  Neighbouring suffixes are bundled.  Each one is led by a token, the ``token`` bytes inside its first ``length``
    that hash lowest, and suffixes in a row with the same leading token form one string.  Equal suffixes always have
    equal leading tokens, so sorting the strings by token puts everything that can agree side by side.  Equal strings
    repeat as a whole; a string whose token nobody else has is done.
2.  What is left is the strings at the edges of a repeat, which share a token but differ further out.  They are sorted
    by token together with their text, and each block of them sorts its suffixes by multikey quicksort, eight bytes
    at a time.

A leading token that many texts share spreads over several blocks.  What lies next to the boundary of a block is
passed on: by the first sort to the second, and by the second to another turn of both sorts, in which tokens are
longer and so far fewer suffixes share one.  After the last turn, digests of the whole suffixes that are still open are
counted over all blocks.  No task needs all places of a token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.buffers import bytes_of, stretch
from matchlens.llm.staging import few_rows, materialize, row_keys, whole_text

# Suffixes that start within so many bytes are hashed at once; with the last one's text they span less than 2^22.
BLOCK = 1 << 20
PLACE_BITS = np.uint64(22)
MULTIPLIER = 6364136223846793005
STRINGS = "key long, digest long, row long, at long, start long, suffixes long"


@lru_cache(maxsize=1)
def _hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of the multiplier and of its inverse modulo 2^64."""
    values = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    powers = [np.multiply.accumulate(np.full(size, m, np.uint64)) for m in (MULTIPLIER, inverse)]
    return values, *powers


def token_hashes(text: np.ndarray, token: int) -> np.ndarray:
    """A hash of the ``token`` bytes that start at each place of ``text``."""
    values, powers, inverses = _hash_tables(1 << int(PLACE_BITS))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * powers[: len(text)], out=sums[1:])
    found = (sums[token:] - sums[:-token]) * inverses[: len(sums) - token]
    found ^= found >> np.uint64(32)
    return found * np.uint64(0x9E3779B97F4A7C15)


def leading_places(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` hashes the place of the lowest one, the first of equals."""
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.concatenate([ranked, np.full(-len(ranked) % span, ~np.uint64(0))]).reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    runs = len(ranked) - span + 1
    return (np.minimum(behind[:runs], ahead[span - 1 : span - 1 + runs]) & low).astype(np.int64)


def _cut(length: int, token: int):
    """Texts (``row``, ``at``, ``bytes``) to strings of suffixes that share their leading token."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = bytes_of(batch.column("bytes"))
            names = batch.column("row").to_numpy(), batch.column("at").to_numpy()
            whole = np.maximum(np.diff(ends) - length + 1, 0)
            parts = -(-whole // BLOCK)  # a very long text is hashed in several parts
            text = np.repeat(np.arange(len(whole)), parts)
            ahead = stretch(np.zeros(len(parts), np.int64), parts) * BLOCK
            first, count = ends[text] + ahead, np.minimum(whole[text] - ahead, BLOCK)
            block = (first - first[:1]) // BLOCK
            for near in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
                if len(near):
                    yield _strings(data, names, ends, text[near], first[near], count[near], length, token)

    return cut


def _strings(data, names, ends, text, first, count, length, token) -> pa.RecordBatch:
    base = first[0]
    hashes = token_hashes(data[base : first[-1] + count[-1] + length - 1], token)
    place = stretch(first - base, count)
    lead = leading_places(hashes, length - token + 1)[place]
    new = np.ones(len(place), bool)
    new[1:] = lead[1:] != lead[:-1]
    new[np.cumsum(count)[:-1]] = True
    at = np.flatnonzero(new)
    suffixes = np.diff(np.append(at, len(place)))
    start = place[at] + base
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    digests = [digest(view[a:b]) for a, b in zip(start.tolist(), (start + suffixes + length - 1).tolist(), strict=True)]
    owner = np.repeat(text, count)[at]
    return pa.record_batch(
        {
            "key": hashes[lead[at]].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "row": names[0][owner],
            "at": names[1][owner],
            "start": start - ends[owner] + names[1][owner],
            "suffixes": suffixes,
        }
    )


COMPARED = ("key", "row", "at", "start", "suffixes")


def compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings in sorted order to those that repeat as a whole (``same``) or may repeat in part (``open``).

    Neighbours tell both.  What the row beyond the edge of a batch holds is not known here, so a string at the edge
    stays open.
    """
    for batch in batches:
        key, digest = (batch.column(name).to_numpy() for name in ("key", "digest"))
        if not len(key):
            continue
        token = key[1:] == key[:-1]
        equal = token & (digest[1:] == digest[:-1])
        part = token & ~equal
        same = np.append(False, equal) | np.append(equal, False)
        unsure = np.append(True, part) | np.append(part, True)
        kept = pa.array(same | unsure)
        found = pa.record_batch({name: batch.column(name) for name in COMPARED} | {"same": same, "open": unsure})
        yield found.filter(kept)


def equal_suffixes(text: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """A group number for every suffix that another one equals in its first ``length`` bytes, else -1.

    Multikey quicksort: suffixes are split by eight bytes at a time, each group on its own, and those that are alone
    drop out.  The outermost bytes come first, as suffixes with a common token mostly differ there.
    """
    words = np.ndarray(max(len(text) - 7, 0), ">u8", buffer=text, strides=(1,))
    steps = sorted({*range(0, length - 7, 8), length - 8}, key=lambda at: min(at, length - 8 - at))
    alive, group = np.arange(len(place)), np.zeros(len(place), np.int64)
    for at in steps:
        word = words[place[alive] + at].astype(np.uint64)
        order = np.lexsort((word, group))
        alive, group, word = alive[order], group[order], word[order]
        new = np.ones(len(alive) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        shared = ~(new[:-1] & new[1:])
        alive, group = alive[shared], np.cumsum(new[:-1])[shared]
    found = np.full(len(place), -1)
    found[alive] = group
    return found


def _runs(chosen: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the chosen suffixes that follow each other in one string."""
    new = np.ones(len(chosen) + 1, bool)
    new[1:-1] = (np.diff(chosen) > 1) | (string[chosen[1:]] != string[chosen[:-1]])
    return chosen[new[:-1]], chosen[new[1:]]


def _sort_suffixes(length: int):
    """Strings in order of their token (``key``, ``row``, ``start``, ``bytes``) to spans of repeated suffixes.

    Spans with ``bytes`` are still to be compared with other batches: suffixes whose token stands at an edge of the
    batch, one for all that are equal in it.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            data, ends = bytes_of(batch.column("bytes"))
            key, row, start = (batch.column(name).to_numpy() for name in ("key", "row", "start"))
            count = np.diff(ends) - length + 1
            string, place = np.repeat(np.arange(len(count)), count), stretch(ends[:-1], count)
            group = equal_suffixes(data, place, length)
            again = np.flatnonzero(group >= 0)
            one = group < 0
            one[again[np.unique(group[again], return_index=True)[1]]] = True
            edge = ((key == key[0]) | (key == key[-1]))[string]
            first, last = _runs(again, string)
            open_first, open_last = _runs(np.flatnonzero(edge & one), string)
            texts = [data[a : b + length].tobytes() for a, b in zip(place[open_first], place[open_last], strict=True)]
            begin, end = np.append(first, open_first), np.append(last, open_last)
            shift = start[string] - ends[string]
            yield pa.record_batch(
                {
                    "row": row[string[begin]],
                    "start": (place + shift)[begin],
                    "stop": (place + shift)[end] + length,
                    "bytes": pa.array([None] * len(first) + texts, pa.binary()),
                }
            )

    return sort


def _digests(length: int):
    """Texts (``row``, ``at``, ``bytes``) to the digest of each suffix."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = bytes_of(batch.column("bytes"))
            count = np.diff(ends) - length + 1
            text, place = np.repeat(np.arange(len(count)), count), stretch(ends[:-1], count)
            view, of = memoryview(data), xxhash.xxh3_128_digest
            start = batch.column("at").to_numpy()[text] + place - ends[text]
            found = pa.array([of(view[p : p + length]) for p in place.tolist()], pa.binary())
            yield pa.record_batch({"digest": found, "row": batch.column("row").to_numpy()[text], "start": start})

    return digest


def repeated_spans(texts: DataFrame, length: int = 200, tokens: Sequence[int] = (64, 184)) -> DataFrame:
    """``row``, ``start`` and ``stop`` of every stretch of bytes that is covered by repeated strings.

    ``texts`` holds a unique long ``row`` and ``bytes``.  A string of ``length`` bytes is repeated when it starts at
    two places, in one text or in two; copies may overlap.  Spans of a row can overlap each other.  ``tokens`` are the
    lengths of leading tokens, one for each turn.
    """
    if any(not 1 <= token < length for token in tokens) or length < 8:
        raise ValueError("tokens are shorter than the repeated string, which has at least 8 bytes")
    if "at" not in texts.columns:
        texts = texts.withColumn("at", F.lit(0).cast("long"))
    if not tokens:
        digests = materialize(texts.select("row", "at", "bytes").mapInArrow(_digests(length), "digest binary, row long, start long"), "suffixes")
        common = digests.groupBy("digest").count().where("count > 1").select("digest")
        return digests.join(common, "digest", "left_semi").select("row", "start", (F.col("start") + length).alias("stop"))

    strings = materialize(texts.select("row", "at", "bytes").mapInArrow(_cut(length, tokens[0]), STRINGS), "strings")
    order = ["key", "digest", "row", "start"]
    compared = strings.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare_strings, "key long, row long, at long, start long, suffixes long, same boolean, open boolean"
    )
    compared = materialize(compared, "compared-strings")
    whole = compared.where("same").select("row", "start", (F.col("start") + F.col("suffixes") + (length - 1)).alias("stop"))

    wanted = compared.where("open").groupBy("row", "at").agg(F.collect_list(F.struct("key", "start", "suffixes")).alias("parts"))
    place = lambda p: (p["start"] - F.col("at")).cast("int") + 1
    text = lambda p: F.substring(F.col("bytes"), place(p), p["suffixes"].cast("int") + (length - 1))
    parts = F.transform("parts", lambda p: F.struct(p["key"].alias("key"), p["start"].alias("start"), text(p).alias("bytes")))
    opened = texts.join(few_rows(wanted, F.size("parts"), "open-strings"), ["row", "at"]).select("row", F.explode(parts).alias("p"))
    opened = materialize(opened.select("row", "p.*"), "open-texts")
    by_token = opened.repartitionByRange("key", "row", "start").sortWithinPartitions("key", "row", "start")
    found = by_token.mapInArrow(_sort_suffixes(length), "row long, start long, stop long, bytes binary")
    found = materialize(found, "repeated-suffixes")
    passed = found.where("bytes is not null").select("row", F.col("start").alias("at"), "bytes")
    settled = found.where("bytes is null").select("row", "start", "stop")
    return whole.unionByName(settled).unionByName(repeated_spans(passed, length, tokens[1:]))


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their spans to the merged spans and the bytes outside them."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        data, ends = bytes_of(batch.column("bytes"))
        view = memoryview(data)
        merged, kept = [], []
        for i, spans in enumerate(batch.column("spans")):
            runs: list[dict] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            base, at, rest = int(ends[i]), 0, []
            for run in runs:
                rest.append(view[base + at : base + run["start"]])
                at = run["stop"]
            kept.append(b"".join([*rest, view[base + at : int(ends[i + 1])]]))
            merged.append(runs)
        yield pa.record_batch(
            {"row": batch.column("row"), "spans": pa.array(merged, kind), "kept": pa.array(kept, pa.binary())}
        )


def cut_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, tokens: Sequence[int] = (64, 184)
) -> DataFrame:
    """Every text without the strings of ``length`` bytes that stand anywhere else in the corpus.

    Texts are taken as UTF-8, a null one as empty.  A byte goes when a repeated string covers it; all copies go, the
    first one too, and strings are judged on the texts as they were.  Returns per row ``id_col``, ``n_bytes``,
    ``spans`` (the maximal runs that went, ``start`` and ``stop``) and ``kept`` (the other bytes in order, which may
    begin or end inside a character).  Texts shorter than ``length`` stay whole.  Rows may repeat an id or have none:
    each is a text of its own, and repeats the others' strings.  An empty table gives an empty result; other columns
    are ignored.
    """
    texts = row_keys(docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).cast("binary").alias("bytes")), "id")
    spans = repeated_spans(texts, length, tokens)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = texts.join(few_rows(spans, F.size("spans"), "spans"), "row", "left")
    kind = dict(texts.dtypes)["id"]
    out = joined.select("id", "row", "bytes", "spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for done in _keep_rest(iter([batch])):
                size = np.diff(bytes_of(batch.column("bytes"))[1])
                yield pa.record_batch(
                    {"id": batch.column("id"), "n_bytes": size, "spans": done.column("spans"), "kept": done.column("kept")}
                )

    found = out.mapInArrow(keep, f"id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    return found.withColumnRenamed("id", id_col)
