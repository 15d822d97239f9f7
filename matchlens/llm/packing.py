"""Packing tokenized documents into fixed-length sequences.

Only lengths matter to the packing, and there are at most ``capacity`` different ones.  So Spark tokenizes and
counts the pieces of each length, the packing is planned on those counts, and Spark deals the pieces out by the
plan.  The plan first fills sequences exactly: a piece of length n takes one, two or three pieces whose lengths sum
to its gap.  What remains is packed by best fit.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from matchlens.llm.staging import materialize, whole_text

END_ID = 1
LETTERS, NUMBERS = "a-zªµºß-öø-ɏ", "0-9²³¹¼½¾"
# Texts of these characters need no Unicode normalisation; the tokenizer splits their words like this.  Capitals whose
# lower case lies beyond ɏ, such as İ and Ə, are not among them.
PLAIN_LETTERS = "".join(c for c in map(chr, range(0xA1, 0x250)) if max(c.lower()) <= "ɏ")
PLAIN_TEXT = re.compile(f"[\t\n\r\x20-\x7e{PLAIN_LETTERS}]*")
PLAIN_PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
CACHED_WORDS = 400_000


class WordCache(dict):
    """Bytes by word, made on first use; a full cache keeps what it has."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        ids = self.make(word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    The tokenizer's own model does the merging.  Ordinary texts go through it word by word, so that a word is merged
    once; a text with any other character is left to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        model = self.tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x250)}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.pieces = WordCache(lambda p: b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(p.translate(letters))]))
        self.words = WordCache(lambda w: b"".join(map(self.pieces.__getitem__, PLAIN_PIECE.findall(w.lower()))))

    def encode(self, text: str) -> bytes:
        if PLAIN_TEXT.fullmatch(text) and not self.special.search(text):
            return b"".join(map(self.words.__getitem__, text.split()))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


_loaded: dict[str, WordTokenizer] = {}


def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, loaded once per worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length``, ``ids_crc32``: every document's token ids, cut only if too long."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_tokenizer(tokenizer).encode
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInPandas(cut, "id long, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences to build from ``counts`` pieces per length: (lengths in order, how many such sequences).

    Longest pieces go first.  Each looks up its gap in the index of available lengths, pairs and triples, and as many
    sequences as the counts allow are filled exactly at once.  The rest is packed by best fit, again many alike at
    once, so the plan's size depends on the number of different lengths and not of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        each = dict.fromkeys(lengths, 0)
        for n in lengths:
            each[n] += 1
        times = min(int(left[n]) // k for n, k in each.items())
        for n, k in each.items():
            left[n] -= times * k
        plan.append((lengths, times))

    def pair_for(gap: int, taken: dict[int, int]) -> tuple[int, ...] | None:
        """Two available lengths that sum to ``gap``, the larger as large as possible."""
        large = np.arange(gap - 1, (gap - 1) // 2, -1)
        free = left[: gap + 1].copy()
        for n, k in taken.items():
            if n <= gap:
                free[n] -= k
        fits = (free[large] > 0) & (free[gap - large] > np.where(large * 2 == gap, 1, 0))
        at = int(np.argmax(fits)) if len(large) else 0
        return (int(large[at]), gap - int(large[at])) if len(large) and fits[at] else None

    # Which sums two available lengths can make.  Lengths only run out, so an old index misses none.
    sums = np.zeros(2 * capacity + 1, dtype=bool)

    def index_pairs() -> None:
        free = (left > 0).astype(np.float64)
        sums[:] = np.rint(np.fft.irfft(np.fft.rfft(free, 4 * capacity) ** 2, 4 * capacity)[: 2 * capacity + 1]) > 0

    index_pairs()

    def complement(first: int) -> tuple[int, ...] | None:
        gap = capacity - first
        if gap == 0:
            return ()
        if left[gap] > (gap == first):
            return (gap,)
        if pair := pair_for(gap, {first: 1}):
            return pair
        second = np.arange(gap - 1, 0, -1)
        for second in second[(left[second] > 0) & sums[gap - second]].tolist():
            taken = {first: 1}
            taken[second] = taken.get(second, 0) + 1
            if left[second] >= taken[second] and (pair := pair_for(gap - second, taken)):
                return (second, *pair)
            index_pairs()
            if not sums[gap - second] and not (sums[: gap + 1][::-1] & (left[: gap + 1] > 0)).any():
                return None
        return None

    for first in range(capacity, 0, -1):
        while left[first] and (rest := complement(first)) is not None:
            use((first, *rest))
    while left.any():
        lengths, gap = [], capacity
        free = left.copy()
        while gap and len(fitting := np.flatnonzero(free[: gap + 1])):
            lengths.append(int(fitting[-1]))
            free[lengths[-1]] -= 1
            gap -= lengths[-1]
        use(tuple(lengths))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan by length: pieces ``first`` to ``last`` of a length go to sequences from ``sequence`` on."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            first = used.get(n, 0)
            rows.append((n, first, first + times - 1, sequence, offset))
            used[n] = first + times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"]).sort_values(["length", "first"])


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096
) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A document is
    its token ids and the end id 1; a null text counts as empty and is the end id alone.  Documents of up to
    ``capacity`` tokens stay whole, longer ones are cut into full pieces and a last one.  Pieces lie in a sequence
    without gaps from 0.  ``tokenizer`` is the path of a word tokenizer file, by default ``word_bpe_49k.json`` in the
    folder ``TOKENIZER_DIR``.  Rows that repeat an id are packed once each.  An empty table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, id_col, text_col, capacity)
    pieces = materialize(pieces.withColumn("part", F.spark_partition_id()), "token-pieces")
    # Numbers the pieces of each length: a part's pieces follow those of the parts before it.
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("length", "part").orderBy("id", "piece")
    numbered = pieces.withColumn("number", F.row_number().over(inside) - 1).join(ahead, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("ahead"))
    # At most one row per token count up to the capacity.
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(plan_packing(lengths, capacity))
    table = docs.sparkSession.sparkContext.broadcast(
        {n: tuple(s[c].to_numpy() for c in ("first", "sequence", "offset")) for n, s in slots.groupby("length")}
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = table.value
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            numbers, sizes = batch["number"].to_numpy(), batch["length"].to_numpy()
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                first, start, offsets = slots[n]
                at = np.searchsorted(first, numbers[rows], side="right") - 1
                sequence[rows] = start[at] + numbers[rows] - first[at]
                offset[rows] = offsets[at]
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    columns = ["id", "piece", "start", "length", "ids_crc32"]
    placed = numbered.select(*columns, "number").mapInPandas(
        place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return placed.withColumnRenamed("id", id_col)
