"""Reading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet folder at ``path``, or no rows if nothing was written there yet.

    Any other failure to list or read the folder is raised: state that cannot be read is not empty state.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
