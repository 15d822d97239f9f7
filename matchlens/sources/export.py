"""Exporting stored matches as JSON documents, one per match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _portable(col: Column, dt: T.DataType) -> Column:
    """A column rewritten for JSON: timestamps and intervals as seconds, map keys as strings, at any depth."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp")) / F.lit(1e6)
    if isinstance(dt, T.DayTimeIntervalType):
        return col.cast(T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)).cast("long")
    if isinstance(dt, T.DateType):
        return F.unix_seconds(col.cast("timestamp")).cast("double")
    if isinstance(dt, T.StructType):
        if not _needs_rewrite(dt):
            return col
        return F.when(col.isNull(), F.lit(None)).otherwise(
            F.struct(*[_portable(col[f.name], f.dataType).alias(f.name) for f in dt.fields])
        )
    if isinstance(dt, T.ArrayType):
        if not _needs_rewrite(dt.elementType):
            return col
        return F.transform(col, lambda x: _portable(x, dt.elementType))
    if isinstance(dt, T.MapType):
        out = col
        if not isinstance(dt.keyType, T.StringType):
            out = F.transform_keys(out, lambda k, v: k.cast("string"))
        if _needs_rewrite(dt.valueType):
            out = F.transform_values(out, lambda k, v: _portable(v, dt.valueType))
        return out
    return col


def _needs_rewrite(dt: T.DataType) -> bool:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DayTimeIntervalType, T.DateType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_needs_rewrite(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _needs_rewrite(dt.elementType)
    if isinstance(dt, T.MapType):
        return not isinstance(dt.keyType, T.StringType) or _needs_rewrite(dt.valueType)
    return False


def export_documents(table: DataFrame, key: str = "seq") -> DataFrame:
    """``key`` and ``doc``: every other column as one JSON object, nulls written as JSON null."""
    body = [_portable(F.col(f.name), f.dataType).alias(f.name) for f in table.schema.fields if f.name != key]
    return table.select(key, F.to_json(F.struct(*body), {"ignoreNullFields": "false"}).alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Writes the documents as JSON Lines text files, one document per line."""
    docs.select("doc").write.mode("errorifexists").text(path)
