"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order.  A document's virtual finish time is the number
of tokens its source has sent by then, divided by the source's weight.  Sorting all documents by that time gives a
sequence in which every source keeps its share at every point; cutting it at the token budget gives the mix.  A
source that runs out is sent again, up to ``passes`` times, after which the others share what it leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.staging import ROW_KEY, materialize, row_keys, small_side, whole_text, word_count

# Documents whose order is settled together, on average; one window never spans a whole source.
BLOCK_ROWS = 4096


def document_sizes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *more: Column
) -> DataFrame:
    """``id``, ``source`` and ``size`` (words; a null text has none) of every row, and ``more`` of its columns."""
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").cast("string").alias("source"),
        word_count(whole_text(text_col)).alias("size"),
        *more,
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2) -> DataFrame:
    """Per source: ``weight``, ``source_size``, ``target`` and ``close`` (the virtual time at which the mix ends).

    Sources take the weights in turn, ordered by code point with null last.  Together they share ``share`` times all
    tokens; no target exceeds ``passes`` times its source's size, and the excess goes to the others by weight.  That
    is where fair queueing ends: source i has sent min(weight_i * t, passes * size_i) tokens at virtual time t.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(turn, (place % len(weights) + 1).cast("int")))
    totals = totals.withColumn("empty_at", F.col("source_size") * passes / F.col("weight"))
    by_end = Window.orderBy("empty_at", F.col("source").asc_nulls_last())
    done = by_end.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    # When the mix would end if the sources from here on were all still sending.  It holds for the first source that
    # is not empty by then; the values of later ones are never larger.
    ends = (budget - F.coalesce(F.sum("source_size").over(done) * passes, F.lit(0))) / F.sum("weight").over(rest)
    totals = totals.withColumn("ends", F.when(ends <= F.col("empty_at"), ends))
    close = F.coalesce(F.max("ends").over(everything), F.max("empty_at").over(everything))
    target = F.least(F.col("weight") * F.col("close"), F.col("source_size") * float(passes))
    return totals.withColumn("close", close).withColumn("target", target).drop("ends", "empty_at")


def _queued(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Every document with ``sent``: its source's tokens up to and including it, in the shuffled order.

    A source's queue is cut into blocks by the leading bits of the shuffle key.  Running totals over the few block
    sums, plus one within each block, give the total without sorting a source in one task.
    """
    key = F.xxhash64(F.lit(seed), "id", "size")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_rows") / BLOCK_ROWS))
    spot = F.shiftrightunsigned(key, 33)  # 31 bits
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["*"], "source_size", "weight", "target", "close", key.alias("key"), F.floor(spot * blocks / 2**31).alias("block")
    )
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    sums = sums.select(
        F.col("source").alias("s"), F.col("block").alias("b"), F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("ahead")
    )
    inside = Window.partitionBy("source", "block").orderBy(F.shiftrightunsigned("key", 33), "key", "id")
    rows = rows.withColumn("sent", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.join(sums, rows["source"].eqNullSafe(sums["s"]) & (rows["block"] == sums["b"])).select(
        rows["*"], (F.col("sent") + F.col("ahead")).alias("served")
    )


def _mix(sizes: DataFrame, targets: DataFrame, passes: int, seed: int) -> DataFrame:
    """The mix in its order: ``id``, ``copy``, ``finish`` and ``size`` of every document that is sent before the budget
    is spent.

    Documents are sorted by the virtual time at which half of them is sent, in ranges, and running totals go on from
    range to range; the sequence ends where the total reaches the sum of all targets.
    """
    queue = _queued(sizes, targets, seed)
    copies = queue.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    finish = (F.col("served") + (F.col("copy") - 1) * F.col("source_size")) / F.col("weight")
    copies = copies.select("id", "copy", "size", finish.alias("finish"), (finish - F.col("size") / F.col("weight") / 2).alias("half"))
    order = ["half", "id", "copy"]
    ranges = copies.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    # The number of a row holds its range above bit 33.
    ranges = materialize(ranges.withColumn("range", F.shiftright("at", 33)), "mix-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ahead = ranges.groupBy("range").agg(F.sum("size").alias("sum")).select("range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("ahead"))
    so_far = F.sum("size").over(Window.partitionBy("range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("budget")).first()["budget"]
    total = ranges.withColumn("total", so_far).join(ahead, "range")
    return total.where(F.col("ahead") + F.col("total") - F.col("size") / 2 <= budget).select("id", "copy", "finish", "size", "at")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The mix as a sequence: one row per document taken and pass, in the order of :func:`_mix`.

    Columns ``id_col``, ``copy`` (from 1), ``finish`` (virtual time), ``size``.  Documents are whole; the one that a
    source is sending at the close stays if at least half of it was sent, so a source misses its target by about half
    a document.  Sizes are words; documents without words are sent with their neighbours.  The order depends on ids, sizes
    and ``seed`` alone, so reruns agree.  An empty table gives an empty mix.
    """
    sizes = materialize(document_sizes(docs, id_col, text_col, source_col), "document-sizes")
    targets = small_side(source_targets(sizes, weights, share, passes), "source-targets")
    return _mix(sizes, targets, passes, seed).orderBy("at").select(F.col("id").alias(id_col), "copy", "finish", "size")


def mix_shares(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """For every document, in the mix or not: ``id_col``, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken`` (the tokens the mix takes from it, repeats counted).  The rules are those of ``mix_sources``.  Rows that
    repeat an id are documents of their own."""
    rows = row_keys(docs, id_col, ROW_KEY)
    name = F.col(f"`{id_col}`").alias("name")
    sizes = materialize(document_sizes(rows, ROW_KEY, text_col, source_col, name), "document-sizes")
    targets = small_side(source_targets(sizes, weights, share, passes), "source-targets")
    taken = _mix(sizes, targets, passes, seed).groupBy("id").agg(F.sum("size").alias("taken"))
    of_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    return sizes.join(of_source, F.col("source").eqNullSafe(F.col("of"))).join(taken, "id", "left").select(
        F.col("name").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it, all columns unchanged."""
    rows = row_keys(docs, id_col, ROW_KEY)
    mix = mix_sources(rows, ROW_KEY, text_col, source_col).select(F.col(ROW_KEY))
    return rows.join(mix, ROW_KEY).drop(ROW_KEY)
