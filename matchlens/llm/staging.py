"""Small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.session import materialize

# The white space that separates words: space and the control characters tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(column: str) -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


# A side of a join is copied to every executor only up to this many narrow rows; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (ids and other narrow columns) written out and counted, marked for broadcast if they are few.

    Joining texts with a small side leaves the texts where they are; with a large one Spark shuffles both.
    """
    rows = materialize(rows, name)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def few_rows(rows: DataFrame, weight: Column, name: str) -> DataFrame:
    """Like :func:`small_side` for rows that hold arrays: ``weight`` is the number of elements in a row."""
    rows = materialize(rows, name)
    total = rows.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("total")).first()["total"]
    return F.broadcast(rows) if total <= BROADCAST_ROWS else rows


# Column under which operators that return the input's own rows keep their keys meanwhile.
ROW_KEY = "__row"
WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def row_keys(rows: DataFrame, id_col: str, name: str = "row") -> DataFrame:
    """``rows`` with a unique long column ``name`` that stays the same however often the rows are read.

    Ids that are whole numbers, never null and never repeated are the keys.  Otherwise the rows are numbered and
    written out once, so that rows with the same id, or none, can be told apart.
    """
    column = F.col(f"`{id_col}`")
    if dict(rows.dtypes)[id_col] in WHOLE_NUMBERS:
        doubtful = rows.groupBy(column.alias("id")).count().where("id is null or count > 1")
        if doubtful.isEmpty():
            return rows.withColumn(name, column.cast("long"))
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def keep_rows(rows: DataFrame, kept: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``rows``, with all their columns, whose id is in ``kept``."""
    ids = small_side(kept.select(F.col(f"`{id_col}`").alias("__kept_id")).distinct(), "kept-ids")
    return rows.join(ids, F.col(f"`{id_col}`").eqNullSafe(F.col("__kept_id")), "left_semi")
