"""Report and snapshot writers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def export_report_csv(report: DataFrame, path: str, headers: list[str] | None = None) -> bool:
    """Writes a report as one CSV file with a header row in column order.

    Empty cells stay empty (no quotes) and spaces are kept.  An empty report
    writes nothing and returns False.
    """
    if report.isEmpty():
        return False
    out = report.toDF(*headers) if headers else report
    (
        out.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return True


def write_snapshot(table: DataFrame, path: str) -> str:
    """Writes the next snapshot of a table to a new location; the previous one is left as it is."""
    table.write.mode("errorifexists").parquet(path)
    return path


@contextmanager
def exact_numbers(spark: SparkSession) -> Iterator[None]:
    """Parquet files written meanwhile keep every number inside VARIANT columns as it is.

    Otherwise Spark gives a field one type for the whole file, and 1 comes back as 1.0 where another row has 2.5.
    """
    setting = "spark.sql.variant.inferShreddingSchema"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
