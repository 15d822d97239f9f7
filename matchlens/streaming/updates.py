"""The continuous match update: history snapshots arrive as files; each micro-batch stores new matches.

Every batch reads the store, roster and progress left by earlier batches and
writes its own outputs under its batch id with overwrite, in this order: new
store rows, the log of new keys and the unavailable entries, then the advanced
roster and progress.  A batch replayed after a stop reads the same inputs and
rewrites the same files, so a restart neither loses nor duplicates anything,
and a matches-first order means a crash never advances a cursor past an
unstored match.  Streaming runs one batch at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.operators import ingest
from matchlens.session import scratch_path
from matchlens.sources.matches import MATCHES, STORE_KEY
from matchlens.tables import read_if_written

HISTORY = T.StructType(
    [
        T.StructField("snapshot", T.LongType()),
        T.StructField("puuid", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("platform", T.StringType()),
        T.StructField("match_id", T.LongType()),
    ]
)

LOG_COLUMNS = ("id", "matchId", "platform", "continent", "region", "tracked_id")


class UpdateState:
    """Locations of one continuous update: the initial store and roster, and this job's outputs."""

    def __init__(self, spark: SparkSession, store: str, roster: str, payloads: str, out: str):
        self.spark = spark
        self.store = store
        self.roster = roster
        self.payloads = payloads
        self.out = out.rstrip("/")

    def _earlier(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        return read_if_written(self.spark, f"{self.out}/{name}", schema).where(F.col("batch_id") < batch_id)

    def store_before(self, batch_id: int) -> DataFrame:
        added_schema = T.StructType([*MATCHES.fields, T.StructField("batch_id", T.LongType())])
        added = self._earlier("store", batch_id, added_schema).drop("batch_id")
        return self.spark.read.schema(MATCHES).parquet(self.store).unionByName(added)

    def roster_before(self, batch_id: int) -> DataFrame:
        initial = self.spark.read.parquet(self.roster)
        cols = initial.columns
        schema = T.StructType([*initial.schema.fields, T.StructField("batch_id", T.LongType())])
        later = self._earlier("roster", batch_id, schema)
        if later.isEmpty():
            return initial
        last = later.agg(F.max("batch_id")).first()[0]
        return later.where(F.col("batch_id") == last).select(*cols)

    def progress_before(self, batch_id: int) -> DataFrame:
        schema = T.StructType(
            [T.StructField("puuid", T.StringType()), T.StructField("snapshot", T.LongType()), T.StructField("batch_id", T.LongType())]
        )
        return self._earlier("progress", batch_id, schema).groupBy("puuid").agg(F.max("snapshot").alias("_applied"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: store new bodies, log them, then write cursors and progress."""
        spark = self.spark
        progress = self.progress_before(batch_id)
        fresh = batch.distinct().join(progress, "puuid", "left").where(
            F.col("_applied").isNull() | (F.col("snapshot") > F.col("_applied"))
        ).drop("_applied")
        fresh = fresh.checkpoint()
        roster = self.roster_before(batch_id).checkpoint()
        store = self.store_before(batch_id)
        pending = ingest.replay_pending(roster, fresh)
        payloads = spark.read.parquet(self.payloads)
        new, unavailable = ingest.new_stored_keys(pending, payloads, store, order=ingest.REPLAY_ORDER)
        new = new.checkpoint()
        next_seq = (store.agg(F.max("seq")).first()[0] or 0) + 1
        rows = ingest.new_rows_for_store(new, payloads, next_seq, order=ingest.REPLAY_ORDER).select(*MATCHES.fieldNames())
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        part = f"batch_id={batch_id}"
        rows.select("*", tag).drop("batch_id").write.mode("overwrite").parquet(f"{self.out}/store/{part}")
        new.select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{self.out}/log/{part}")
        unavailable.select("tracked_id", "match_id", "platform", "snapshot").write.mode("overwrite").parquet(
            f"{self.out}/unavailable/{part}"
        )
        ingest.replay_cursors(roster, fresh).write.mode("overwrite").parquet(f"{self.out}/roster/{part}")
        fresh.groupBy("puuid").agg(F.max("snapshot").alias("snapshot")).write.mode("overwrite").parquet(
            f"{self.out}/progress/{part}"
        )


def start_update_stream(
    spark: SparkSession,
    history_source: str,
    state: UpdateState,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Starts the update; the default trigger polls every 300 seconds, ``{"availableNow": True}`` runs on demand."""
    feed = spark.readStream.schema(HISTORY).parquet(history_source)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(state.apply)
    return writer.trigger(**(trigger or {"processingTime": "300 seconds"})).start()


def stage_history_feed(history: DataFrame, path: str) -> None:
    """Writes history as a file feed in which every snapshot sits whole inside one file."""
    history.repartition("snapshot").sortWithinPartitions("snapshot", "puuid", "position").write.mode(
        "errorifexists"
    ).parquet(path)


def new_keys(spark: SparkSession, out: str) -> DataFrame:
    """Every store key newly stored by the run, with the tracked id that first reached it."""
    kinds = {f.name: f.dataType for f in MATCHES.fields} | {"tracked_id": T.LongType()}
    schema = T.StructType([T.StructField(name, kinds[name]) for name in LOG_COLUMNS])
    return read_if_written(spark, f"{out.rstrip('/')}/log", schema).select(*LOG_COLUMNS)


def update_matches_stream(spark: SparkSession, base: str) -> DataFrame:
    """Runs the continuous update over the history table until caught up; returns the new store keys."""
    base = base.rstrip("/")
    run = scratch_path(spark, "update-stream")
    stage_history_feed(spark.read.parquet(f"{base}/history.parquet"), f"{run}/feed")
    state = UpdateState(spark, f"{base}/matches.parquet", f"{base}/tracked.parquet", f"{base}/payloads.parquet", f"{run}/out")
    query = start_update_stream(spark, f"{run}/feed", state, f"{run}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return new_keys(spark, f"{run}/out")
