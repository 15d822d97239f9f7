"""Exact duplicates of whole texts, found by merging sorted digest runs up a tree.

Every input partition is one run: its digests, each with the best row that carries it.  Each round merges up
to ``fan_in`` runs into one and keeps a single row per digest, until one run covers the corpus.  A merged run is
spread over the cluster by digest, so no task ever holds a whole run, and a text that a third of all rows share
reaches a merge as at most ``fan_in`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import ROW_KEY, WHITE_SPACE, keep_rows, materialize, row_keys, whole_text


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``digest`` (SHA-256 of the text without white space), ``length`` (code points of
    that text) and ``chars`` (code points of the original)."""
    text = whole_text(text_col)
    bare = F.translate(text, WHITE_SPACE, "")
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.length(bare).cast("long").alias("length"),
        F.length(text).cast("long").alias("chars"),
    )


def _merge(runs: DataFrame, run: Column) -> DataFrame:
    """Merge the runs that share a new run number; equal means same digest and same length."""
    return runs.groupBy("digest", "length", run.alias("run")).agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))


def merge_digest_runs(digests: DataFrame, fan_in: int = 4) -> DataFrame:
    """One row per distinct text: ``digest``, ``length``, ``keep_id``, ``group_size``.

    The row that stays has the most original code points, then the smallest id.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    runs = digests.select(
        "digest",
        "length",
        F.spark_partition_id().alias("run"),
        F.struct((-F.col("chars")).alias("order"), F.col("id")).alias("best"),
        F.lit(1).cast("long").alias("rows"),
    )
    count = max(1, digests.rdd.getNumPartitions())
    while count > fan_in:
        runs = _merge(runs, F.floor(F.col("run") / fan_in).cast("int"))
        count = -(-count // fan_in)
    merged = _merge(runs, F.lit(0))
    return merged.select("digest", "length", F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 4) -> DataFrame:
    """For every row, dropped ones too, which row of its group of equal texts stays.

    Texts are equal when they are identical after deleting white space; a null text counts as empty, and all
    empty texts form one group.  Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Rows that repeat an id share its fate.  An empty table gives an empty result; other columns are ignored.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text-digests")
    groups = merge_digest_runs(digests, fan_in)
    return digests.join(groups, ["digest", "length"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, all columns unchanged.

    Where ids repeat or are missing, the earliest row of several equally long ones stays.
    """
    rows = row_keys(docs, id_col, ROW_KEY)
    return keep_rows(rows, exact_duplicates(rows, ROW_KEY, text_col).filter("kept"), ROW_KEY).drop(ROW_KEY)
