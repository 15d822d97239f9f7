"""Passages that documents share, found by MinHash banding of short paragraphs.

Shared text often stands in the middle of other text, so paragraphs are not taken from the layout: every run of
``PARAGRAPH_WORDS`` words is one.  A paragraph's MinHash is the least hash of its runs of ``SEED_WORDS`` words.
Neighbouring paragraphs mostly have it in common, so it is kept once, with its place, and called a seed.  Of a passage
of 45 words with one word changed, added or missing, one side still holds a whole paragraph if both copies meet the
similarity, so they have a seed in common.  From there the copies are compared word by word to both ends of the passage,
and their similarity is that of the whole passage.  Connected components of the seeds say which passages belong together.

Most copies of a seed are like the first one, which links them all.  Those that are not are compared with every other copy
that has the next words on one side in common, so two later copies find each other whatever the first one looks like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.staging import few_rows, materialize, row_keys, small_side, whole_text
from matchlens.operators.components import connected_components

SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 23
SEED_WORDS = 10
# A passage of 50 words with a change near its end is alike in this many.
PASSAGE_WORDS = 45
# Words compared on each side of a seed: to the end of a passage of 50 words, wherever its seed and its change are.
REACH = 40
NEXT_WORDS = 7  # of a paragraph's words beside its seed, one side has as many
GROUP_BYTES = 1 << 17  # texts hashed together
BLOCK_ROWS = 8192  # copies compared by one task with the same first copy, and rows sent to Spark at once
WORD_ROWS = 2048  # pairs compared word by word at once
PAIR_ROWS = 1024  # copies of one key of which all pairs are compared at once
MOST_PAIRS = 1 << 18  # pairs judged at once
APART = 65535  # stands for a word that is missing, or so long that it ends a passage
NO_ID = (1 << 63) - 1  # rows without an id count as one document, after all others
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPAN = "row long, who long, removed boolean, start int, end int, first long"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_tables: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The powers of ``base`` from the one of 0 on, modulo 2^64."""
    if len(_tables.get(base, ())) < count:
        powers = np.full(max(count, 1 << 16), base)
        powers[0] = 1
        _tables[base] = np.cumprod(powers)
    return _tables[base][:count]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``pick``) of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def _sequence_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per run ``starts`` to ``ends`` of ``items``, from running sums of a polynomial."""
    powers = _powers(BASE, len(items))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * powers)])
    # Divided by the power at its start, a sum does not depend on the run's place.
    return _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(items))[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of several UTF-8 texts in a row: hashes, places in code points, and the first word of each text."""

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        opens = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        edges = np.flatnonzero(np.diff((raw != 32) & ((raw < 9) | (raw > 13)), prepend=False))
        starts, ends = edges[::2], edges[1::2]
        self.hashes = _sequence_hashes(raw.astype(np.uint64) + np.uint64(1), starts, ends)
        self.first = np.searchsorted(starts, opens)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        self.starts, self.ends = (points[x] - points[opens[self.text]] for x in (starts, ends))

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The word at which each seed starts, and its digest."""
        at = np.arange(max(len(self.hashes) - SEED_WORDS + 1, 0))
        at = at[self.text[at] == self.text[at + SEED_WORDS - 1]]
        if not len(at):
            return at, at
        digests = _sequence_hashes(self.hashes, at, at + SEED_WORDS)
        width = PARAGRAPH_WORDS - SEED_WORDS + 1
        # Texts stand so far apart that no paragraph sees two of them.
        apart = at + (self.text[at] + 1) * width
        spaced = np.full(apart[-1] + width + 1, ~np.uint64(0))
        spaced[apart] = digests
        lowest = _sliding(np.maximum, _sliding(np.minimum, spaced, width), width)
        chosen = lowest[apart - width + 1] == digests
        # Where one word is repeated on and on, all runs are equal, and a few of them are enough.
        chosen[1:] &= (digests[1:] != digests[:-1]) | (at[1:] % width == 0)
        return at[chosen], digests[chosen].view(np.int64)

    def surroundings(self, at: np.ndarray) -> np.ndarray:
        """For seeds at the words ``at``: hashes of the words before and after each one, nearest first, then by how many
        code points each of these words takes a passage further."""
        text = self.text[at]
        before, after = at[:, None] - 1 - np.arange(REACH), at[:, None] + SEED_WORDS + np.arange(REACH)
        inside = np.hstack([before >= self.first[text][:, None], after < self.first[text + 1][:, None]])
        before, after = np.maximum(before, 0), np.minimum(after, len(self.hashes) - 1)
        further = np.hstack([self.starts[before + 1] - self.starts[before], self.ends[after] - self.ends[after - 1]])
        further = np.where(inside, np.minimum(further, APART), APART)
        hashes = (self.hashes >> np.uint64(48))[np.hstack([before, after])]
        return np.hstack([np.where(inside, hashes, 0), further]).astype("<u2")


def _small_groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``GROUP_BYTES``, each with its first row."""
    first, group, size = 0, [], 0
    for row, text in enumerate(texts):
        group.append(text.as_py())
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield first, group
            first, group, size = row + 1, [], 0
    if group:
        yield first, group


def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row``, ``who``, ``at`` (the word where it starts) and ``digest`` of every seed."""
    for batch in batches:
        for first, texts in _small_groups(batch.column("text")):
            words = Words(texts)
            at, digests = words.seeds()
            text = words.text[at]
            row, who = (batch.column(c).take(pa.array(text + first)) for c in ("row", "who"))
            places = pa.array((at - words.first[text]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([row, who, places, pa.array(digests)], names=["row", "who", "at", "digest"])


def _binary(rows: np.ndarray) -> pa.Array:
    """Every row of numbers as one binary value."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def read_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds in ``hits`` with their places in code points and what stands around them."""
    for batch in batches:
        hits, lengths = batch.column("hits"), batch.column("hits").value_lengths().to_numpy()
        ends, seeds = np.cumsum(lengths), hits.flatten()
        for first, texts in _small_groups(batch.column("text")):
            words = Words(texts)
            many = lengths[first : first + len(texts)]
            low, text = ends[first] - lengths[first], np.repeat(np.arange(len(texts)), many)
            for start in range(0, len(text), BLOCK_ROWS):
                owner = text[start : start + BLOCK_ROWS]
                found = seeds.slice(low + start, len(owner))
                at = words.first[owner] + found.field("at").to_numpy()
                place = pa.array(owner + first)
                columns = {c: batch.column(c).take(place) for c in ("row", "who")}
                columns |= {c: found.field(c) for c in ("digest", "least", "parts")}
                columns |= {"start": pa.array(words.starts[at].astype(np.int32)), "end": pa.array(words.ends[at + SEED_WORDS - 1].astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns | {"around": _binary(words.surroundings(at))})


def _alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How far two copies agree on one side of a seed: words in common up to the first difference, then what one changed,
    added or missing word lets follow: words in common, and all words that this adds to either copy."""
    known = [np.logical_and.accumulate(x[1] < APART, axis=1) for x in (left, right)]

    def following(skip_left: int, skip_right: int) -> np.ndarray:
        """The number of equal words from each place on, when one copy is read some words further on."""
        width = REACH - max(skip_left, skip_right)
        a, b = slice(skip_left, skip_left + width), slice(skip_right, skip_right + width)
        equal = (left[0][:, a] == right[0][:, b]) & known[0][:, a] & known[1][:, b]
        ends = np.full((len(equal), REACH + 2), width)
        ends[:, :width] = np.where(equal, width, np.arange(width))
        ends = np.minimum.accumulate(ends[:, ::-1], axis=1)[:, ::-1]
        return np.maximum(ends - np.arange(REACH + 2), 0)

    rows = np.arange(len(left[0]))
    same = following(0, 0)
    until = same[:, 0]
    ways = np.stack([same[rows, until + 1], following(1, 0)[rows, until], following(0, 1)[rows, until]])
    way, more = ways.argmax(axis=0), ways.max(axis=0)
    more = np.where(more >= SHINGLE_WORDS, more, 0)
    return np.stack([until, more, np.where(more > 0, more + (way != 2), 0), np.where(more > 0, more + (way != 1), 0)])


def _longest(sides: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """By how many words the longest similar passage reaches over a seed, before and after it, in either copy, and whether
    there is one; ``sides`` are as :func:`_alike` returns them."""
    best, reach = np.zeros(len(sides[0][0]), np.int64), np.zeros((4, len(sides[0][0])), np.int64)
    for beyond in ((0, 0), (0, 1), (1, 0), (1, 1)):
        taken = np.stack([side[0] + on * side[k] for k in (2, 3) for side, on in zip(sides, beyond, strict=True)])
        sizes = SEED_WORDS + taken[0] + taken[1], SEED_WORDS + taken[2] + taken[3]
        lost = SHINGLE_WORDS - 1
        shared = SEED_WORDS + sides[0][0] + sides[1][0] - lost
        shared = shared + sum(on * np.maximum(side[1] - lost, 0) for side, on in zip(sides, beyond, strict=True))
        fits = shared >= similarity * (sizes[0] + sizes[1] - 2 * lost - shared)
        fits &= (np.minimum(*sizes) >= PASSAGE_WORDS) & (sizes[0] > best)
        best, reach = np.where(fits, sizes[0], best), np.where(fits, taken, reach)
    return reach, best > 0


def compare_copies(ours: np.ndarray, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """By how many code points a passage reaches over its seed, before and after it, in our copy and in the first one.

    The second result says which pairs have a passage long enough in common, with a Jaccard similarity of at least
    ``similarity`` between their sets of five-word shingles.
    """
    ours, first = (x.reshape(-1, 4, REACH).astype(np.int64) for x in (ours, first))
    reach, near = _longest([_alike((ours[:, i], ours[:, i + 2]), (first[:, i], first[:, i + 2])) for i in (0, 1)], similarity)
    further = [np.pad(np.cumsum(x[:, i], axis=1), ((0, 0), (1, 0))) for x in (ours, first) for i in (2, 3)]
    rows = np.arange(len(ours))
    return np.stack([f[rows, r] for f, r in zip(further, reach, strict=True)]), near


def _against_first(rows: DataFrame, similarity: float) -> DataFrame:
    """Compares the rows of each ``key`` with the first copy, which is in the document ``least``.

    Returns the passages (both copies) and, with ``key`` and ``around``, the rows that have none in common with the first
    copy (``alone``) and those that one of these may still be like.  A key with many rows is dealt out in ``parts``, and
    the first copy goes to each.
    """
    columns = ["row", "who", "removed", "start", "end", "first", "digest", "key", "alone", "around"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if not len(table):
                continue
            value = {c: table[c].to_numpy() for c in ("key", "part", "parts", "row", "who", "start", "end", "digest")}
            around = np.frombuffer(b"".join(table["around"].to_pylist()), "<u2").reshape(len(table), -1)
            opens = np.ones(len(table), bool)
            opens[1:] = (value["key"][1:] != value["key"][:-1]) | (value["part"][1:] != value["part"][:-1])
            lead = np.maximum.accumulate(np.where(opens, np.arange(len(table)), 0))
            held = table.slice(int(lead[-1]), 1).to_batches()[0]
            elsewhere = value["who"] != value["who"][lead]
            ours = np.flatnonzero(elsewhere)
            # What looks just like the first copy can't be like a row that the first copy is not like.
            other = (around != around[lead]).any(axis=1) & (elsewhere | (value["part"] == 0))
            # The rest of these keys is compared elsewhere, and may hold rows that are alone.
            unsettled = value["parts"] > 1
            unsettled[lead[[0, -1]]] = True
            leads, lead = lead, lead[ours]
            some = [slice(at, at + WORD_ROWS) for at in range(0, max(len(ours), 1), WORD_ROWS)]
            reach, near = map(np.hstack, zip(*(compare_copies(around[ours[x]], around[lead[x]], similarity) for x in some), strict=True))
            apart = ours[~near]
            unsettled[lead[~near]] = True
            other[apart] = False
            apart = np.concatenate([apart, np.flatnonzero(other & unsettled[leads])])
            alone = np.arange(len(apart)) < np.count_nonzero(~near)
            ours, lead, reach = ours[near], lead[near], reach[:, near]
            copies = np.stack([value[c][ours] for c in ("row", "who", "start", "end", "digest")])
            firsts = np.stack([value[c][lead] for c in ("row", "who", "start", "end", "digest")])
            copies[2:4] += np.stack([-reach[0], reach[1]])
            firsts[2:4] += np.stack([-reach[2], reach[3]])
            earliest = value["who"][lead]
            firsts = np.unique(firsts, axis=1)
            left = np.stack([value[c][apart] for c in ("row", "who", "start", "end", "digest")])
            row, who, start, end, digest = np.hstack([copies, firsts, left])
            removed = np.arange(len(row)) < len(ours)
            first = np.concatenate([earliest, firsts[1], left[1]])
            settled = len(row) - len(apart)
            key, alone = np.pad(value["key"][apart], (settled, 0)), np.pad(alone, (settled, 0))
            spare = pa.concat_arrays([pa.nulls(settled, pa.binary()), _binary(around[apart])])
            arrays = [row, who, removed, start.astype(np.int32), end.astype(np.int32), first, digest, key, alone]
            yield pa.RecordBatch.from_arrays([*map(pa.array, arrays), spare], names=columns)

    leads = F.col("who") == F.col("least")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.when(leads, everywhere).otherwise(F.array(F.pmod(F.xxhash64("row", "start"), F.col("parts")).cast("int")))
    dealt = rows.select("key", F.explode(part).alias("part"), (~leads).alias("later"), "parts", "row", "who", "start", "end", "digest", "around")
    dealt = dealt.repartition("key", "part").sortWithinPartitions("key", "part", "later", "row", "start").drop("later")
    return dealt.mapInArrow(compare, f"{SPAN}, digest long, key long, alone boolean, around binary")


def pairs_within(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that stand in the same ``group`` (side by side), about ``MOST_PAIRS`` at a time."""
    rows = np.arange(len(group))
    before = rows - np.searchsorted(group, group)
    ends = np.cumsum(before)
    for some in np.split(rows, np.flatnonzero(np.diff(ends // MOST_PAIRS)) + 1):
        two = np.repeat(some, before[some])
        yield two - 1 - np.arange(len(two)) + np.repeat(ends[some] - before[some] - ends[some[0]] + before[some[0]], before[some]), two


class Continuations:
    """What stands around copies of one seed, hashed so that any two of them are compared by a few numbers.

    Gives the same results as :func:`compare_copies`, which is faster where each copy is compared once.
    """

    PLACES = REACH + 2  # a word may be missing behind the last one

    def __init__(self, around: np.ndarray):
        self.runs, self.further = [], []
        # What is missing is unlike anything in other copies.
        own = _mixed(np.arange(1 << 16, len(around) + (1 << 16), dtype=np.uint64))[:, None]
        for i in (0, REACH):
            words, further = around[:, i : i + REACH], around[:, i + 2 * REACH : i + 3 * REACH]
            run = np.tile(own, (1, self.PLACES))
            known = np.logical_and.accumulate(further < APART, axis=1)
            run[:, :REACH] = np.where(known, _mixed(words + np.uint64(1)), own)
            runs, size = [run.ravel()], 1
            while 2 * size <= REACH:
                longer = np.tile(own, (1, self.PLACES))
                many = REACH - 2 * size + 1
                longer[:, :many] = _mixed(run[:, :many] * BASE + run[:, size : size + many])
                run, size = longer, 2 * size
                runs.append(run.ravel())
            self.runs.append(runs)
            self.further.append(np.pad(np.cumsum(further, axis=1, dtype=np.int64), ((0, 0), (1, 0))))

    @staticmethod
    def _in_common(runs: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from the places ``a`` and ``b`` on."""
        start = a
        for power in reversed(range(len(runs))):
            same = (runs[power][a] == runs[power][b]).astype(np.int64) << power
            a, b = a + same, b + same
        return a - start

    def compare(self, one: np.ndarray, two: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of copies that are alike, as their places in ``one``, and how many code points their passages reach over
        the seed, before and after it, in the first and in the second copy."""
        untils, most = [], np.full(len(one), SEED_WORDS)
        for runs in self.runs:
            a, b = one * self.PLACES, two * self.PLACES
            until = self._in_common(runs, a, b)
            a, b, four = a + until, b + until, runs[2]
            # Most passages end here, and most pairs are too short then.
            more = (four[a + 1] == four[b + 1]) | (four[a + 1] == four[b]) | (four[a] == four[b + 1])
            most += np.where(more, REACH, until)
            untils.append(until)
        likely = np.flatnonzero(most >= PASSAGE_WORDS)
        one, two, sides = one[likely], two[likely], []
        for runs, until in zip(self.runs, untils, strict=True):
            until = until[likely]
            a, b = one * self.PLACES + until, two * self.PLACES + until
            ways = np.stack([self._in_common(runs, a + x, b + y) for x, y in ((1, 1), (1, 0), (0, 1))])
            way, more = ways.argmax(axis=0), ways.max(axis=0)
            more = np.where(more >= SHINGLE_WORDS, more, 0)
            sides.append(np.stack([until, more, np.where(more > 0, more + (way != 2), 0), np.where(more > 0, more + (way != 1), 0)]))
        reach, near = _longest(sides, similarity)
        one, two, reach = one[near], two[near], reach[:, near]
        points = [self.further[i % 2][copy, reach[i]] for i, copy in enumerate((one, one, two, two))]
        return likely[near], np.stack(points)


def _every_pair(rows: DataFrame, similarity: float) -> DataFrame:
    """Compares the rows of each ``key`` that are ``alone`` with all others, and returns the passages (both copies).

    The rows of a key are dealt out in ``parts``, and one task at a time sees two of these, so a phrase that very many
    documents hold takes time, but no more memory.
    """

    def compare(cell: pa.Table) -> pa.RecordBatch:
        value = {c: cell[c].to_numpy() for c in ("key", "low", "high", "own", "alone", "row", "who", "start", "end", "digest")}
        around = np.frombuffer(b"".join(cell["around"].to_pylist()), "<u2").reshape(len(cell), -1)
        opens = np.any([np.diff(value[c], prepend=value[c][:1]) != 0 for c in ("key", "low", "high")], axis=0)
        group, texts = np.cumsum(opens), Continuations(around)
        # Every copy is reported once as a later and once as an earlier one, as far as it is like any other.
        start, end = np.tile(value["start"], (2, 1)), np.tile(value["end"], (2, 1))
        first, found = np.tile(value["who"], (2, 1)), np.zeros((2, len(cell)), bool)
        for one, two in pairs_within(group):
            needed = (value["who"][one] != value["who"][two]) & (value["alone"][one] | value["alone"][two])
            needed &= (value["own"][one] != value["own"][two]) | (value["low"][one] == value["high"][one])
            one, two = one[needed], two[needed]
            later = np.where(value["who"][one] > value["who"][two], one, two)
            earlier = one + two - later
            near, reach = texts.compare(later, earlier, similarity)
            a, b = later[near], earlier[near]
            for i, copy in enumerate((a, b)):
                found[i, copy] = True
                np.minimum.at(start[i], copy, (value["start"][copy] - reach[2 * i]).astype(np.int32))
                np.maximum.at(end[i], copy, (value["end"][copy] + reach[2 * i + 1]).astype(np.int32))
            np.minimum.at(first[0], a, value["who"][b])
        kind, copy = np.nonzero(found)
        arrays = [value["row"][copy], value["who"][copy], kind == 0, start[found], end[found], first[found], value["digest"][copy]]
        return pa.RecordBatch.from_arrays([*map(pa.array, arrays)], names=["row", "who", "removed", "start", "end", "first", "digest"])

    def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            last = np.all([table[c].to_numpy() == table[c][-1].as_py() for c in ("key", "low", "high")], axis=0)
            ready = int(np.argmax(last))
            if ready:
                yield compare(table.slice(0, ready))
            held = table.slice(ready).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    own = F.pmod(F.xxhash64("row", "start"), F.col("parts")).cast("int").alias("own")
    columns = ["key", "own", "alone", "row", "who", "start", "end", "digest", "around"]
    dealt = rows.withColumn("own", own).select(*columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *columns)
    # These rows are few but take long, so they are dealt to all tasks, however small they are.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInArrow(whole_cells, f"{SPAN}, digest long")


def _shared_keys(rows: DataFrame, part_rows: int = BLOCK_ROWS) -> DataFrame:
    """The keys that stand in several documents, with the first of these and the number of parts to deal them out in.

    Of rows that were compared before, only keys with one that is still ``alone``.
    """
    wanted = F.bool_or("alone") if "alone" in rows.columns else F.lit(True)
    found = rows.groupBy("key").agg(F.min("who").alias("least"), F.max("who").alias("most"), F.count("*").alias("rows"), wanted.alias("wanted"))
    return found.filter("least != most AND wanted").select("key", "least", F.ceil(F.col("rows") / part_rows).cast("int").alias("parts"))


def passage_copies(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """The text around every shared seed that is alike in two documents: ``row``, ``who``, ``removed``, ``start``, ``end``
    (code points), ``first`` (the document it was compared with) and the seed's ``digest``."""
    who = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("who")
    texts = row_keys(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), id_col, "__row")
    texts = texts.select(F.col("__row").alias("row"), who, whole_text(text_col).cast("binary").alias("text"))
    seeds = materialize(texts.mapInArrow(find_seeds, "row long, who long, at int, digest long"), "seeds")
    shared = small_side(_shared_keys(seeds.select(F.col("digest").alias("key"), "who")), "shared-seeds")
    hits = seeds.join(shared, seeds["digest"] == shared["key"]).groupBy("row")
    hits = few_rows(hits.agg(F.collect_list(F.struct("at", "digest", "least", "parts")).alias("hits")), F.size("hits"), "seed-places")
    schema = "row long, who long, digest long, least long, parts int, start int, end int, around binary"
    around = texts.join(hits, "row").mapInArrow(read_surroundings, schema)
    found = materialize(_against_first(around.withColumn("key", F.col("digest")), similarity), "compared-copies")
    # The first copy of a common phrase may go on differently from others that agree with each other.  Those have the
    # next words on one side in common too.
    sides = []
    for i in (0, 1):
        inside = F.substring("around", 1 + 2 * (REACH * (2 + i) + NEXT_WORDS - 1), 2) != F.lit(APART.to_bytes(2, "little"))
        sides.append(F.when(inside, F.xxhash64("digest", F.lit(i), F.substring("around", 1 + 2 * REACH * i, 2 * NEXT_WORDS))))
    left = found.filter("around IS NOT NULL").withColumn("key", F.explode(F.array_compact(F.array(*sides))))
    again = materialize(_against_first(left.join(_shared_keys(left), "key"), similarity), "copies-compared-again")
    left = again.filter("around IS NOT NULL")
    rest = _every_pair(left.join(_shared_keys(left, PAIR_ROWS), "key"), similarity)
    compared = found.unionByName(again).filter("around IS NULL").drop("key", "alone", "around")
    return compared.unionByName(rest)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Every passage of at least ``PASSAGE_WORDS`` words that stands in more than one document.

    Two copies are alike if their sets of five-word shingles have a Jaccard similarity of at least ``similarity`` around
    each seed.  Text that a document with a smaller id holds too is to be removed, so one copy always stays.
    Overlapping finds are reported as one passage.  Returns ``id_col``, ``start`` and ``length`` (code points),
    ``removed``, ``first_id`` (the smallest id that any of it was found in) and ``cluster``, a number that all passages
    which are linked by common text share.

    Documents without such a passage have no row, nor have null, empty and short texts.  Passages that only one document
    repeats are left alone.  Rows that repeat an id count as one document, and so do all rows without an id.  A word or
    gap of over 65,000 characters ends a passage.  Other columns are ignored.
    """
    keys = ["row", "who", "removed", "start", "end", "digest"]
    # A first copy is found once for each of the others.
    copies = passage_copies(docs, id_col, text_col, similarity).groupBy(*keys).agg(F.min("first").alias("first"))
    # Near the ends of a text there are seeds that an earlier copy lacks.  What is removed for its sake isn't a first copy.
    earlier = F.max(F.when(F.col("removed"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    copies = copies.withColumn("gone", F.coalesce(earlier >= F.col("end"), F.lit(False))).filter("removed OR NOT gone").drop("gone")
    order = Window.partitionBy("row", "removed").orderBy("start", "end", "digest")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    copies = copies.withColumn("opens", F.when(F.col("start") <= reach + 1, 0).otherwise(1))
    copies = copies.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    copies = copies.withColumn("seed", F.min("digest").over(Window.partitionBy("row", "removed", "passage")))
    copies = materialize(copies.drop("opens"), "passage-copies")
    # Only what stands in passages of different kinds links them.
    links = copies.groupBy("digest").agg(F.min("seed").alias("least"), F.max("seed").alias("most")).filter("least != most")
    links = copies.select("digest", "seed").distinct().join(links, "digest").select("seed", "least").distinct()
    clusters = connected_components(links, "seed", "least")
    spans = copies.groupBy("row", "who", "removed", "passage", "seed")
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"))
    spans = spans.join(clusters, F.col("seed") == F.col("node"), "left")
    given = [F.when(F.col(c) != NO_ID, F.col(c)).alias(name) for c, name in (("who", id_col), ("first", "first_id"))]
    length = (F.col("end") - F.col("start")).cast("long").alias("length")
    return spans.select(given[0], F.col("start").cast("long").alias("start"), length, "removed", given[1], F.coalesce("component", "seed").alias("cluster"))
