"""Champion win rates kept current as stored matches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.facts import explode_participants
from matchlens.operators.lookups import attach_champion_names
from matchlens.session import scratch_path
from matchlens.sources.matches import MATCHES


def running_win_rates(matches_stream: DataFrame) -> DataFrame:
    """Streaming aggregate of wins, games and the smallest stored name per champion.

    There is no watermark: uniqueness and counts have no time limit, so an old
    match counts whenever it arrives.
    """
    parts = explode_participants(matches_stream, ["champion_id", "champion_name", "win"])
    return parts.groupBy("champion_id").agg(
        F.count_if(F.col("win")).alias("wins"),
        F.count(F.lit(1)).alias("games"),
        F.min("champion_name").alias("stored_name"),
    )


def start_win_rates_stream(
    spark: SparkSession,
    source: str,
    champions: DataFrame,
    result_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Starts the stream; each trigger rewrites the complete named results table at ``result_path``.

    State lives in ``checkpoint`` and survives a restart.
    """
    reader = spark.readStream.schema(MATCHES)
    # Spark takes a plain path for a folder; a pattern may name a single file as well.
    source = source.rstrip("/")
    source = f"{source[:-1]}[{source[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = running_win_rates(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        named = attach_champion_names(batch, champions)
        out = named.select(
            "champion_id", "champion", "wins", "games",
            (F.col("wins").cast("double") / F.col("games").cast("double")).alias("win_rate"),
        )
        out.write.mode("overwrite").parquet(result_path)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def champion_win_rates_stream(spark: SparkSession, base: str) -> DataFrame:
    """Runs the stream over the stored matches until caught up and returns the final results table."""
    run = scratch_path(spark, "win-rates-stream")
    query = start_win_rates_stream(
        spark,
        f"{base.rstrip('/')}/matches.parquet",
        spark.read.parquet(f"{base.rstrip('/')}/champions.parquet"),
        f"{run}/result",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/result")
