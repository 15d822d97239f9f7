"""Live lineups: as games about to start arrive, emit each game's matchup cells against stored history.

Matchup rates over the stored aram matches are computed once when the stream
starts and written to the job's folder; each micro-batch then joins only its
few lineup rows with that small table.  A game is emitted once its ten
distinct rows have arrived; repeated rows, within or across batches, add
nothing.  Games still incomplete when the stream stops are emitted from the
rows seen.  Every batch writes under its batch id with overwrite and reads
only earlier batches, so a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.operators.matchups import matchup_win_rates
from matchlens.operators.reports import lineup_cells
from matchlens.session import scratch_path
from matchlens.tables import read_if_written

LINEUP = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("side", T.LongType()),
        T.StructField("summoner_name", T.StringType()),
        T.StructField("champion_id", T.LongType()),
    ]
)

GAME_SIZE = 10
FLUSHED = 1 << 62  # the batch number of games written before they were complete
CELL_COLUMNS = ("game_id", "row_label", "column_label", "cell")


class LineupState:
    """Folders of one live-lineup run."""

    def __init__(self, spark: SparkSession, rates: DataFrame, champions: DataFrame, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        rates.select("champion_id", "opponent_champion_id", "games", "wins").write.mode("overwrite").parquet(f"{self.out}/rates")
        self.rates = spark.read.parquet(f"{self.out}/rates")
        self.champions = champions

    def _earlier(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        return read_if_written(self.spark, f"{self.out}/{name}", full).where(F.col("batch_id") < batch_id)

    def seen_before(self, batch_id: int) -> DataFrame:
        return self._earlier("seen", batch_id, LINEUP).drop("batch_id")

    def emitted_before(self, batch_id: int) -> DataFrame:
        return self._earlier("emitted", batch_id, T.StructType([T.StructField("game_id", T.LongType())])).drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        seen = self.seen_before(batch_id)
        new = batch.select(*LINEUP.fieldNames()).distinct().exceptAll(seen.distinct()).checkpoint()
        part = f"batch_id={batch_id}"
        new.write.mode("overwrite").parquet(f"{self.out}/seen/{part}")
        everything = seen.unionByName(new)
        complete = (
            everything.groupBy("game_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= GAME_SIZE).select("game_id")
        )
        ready = complete.join(self.emitted_before(batch_id), "game_id", "left_anti").checkpoint()
        rows = everything.join(ready, "game_id", "left_semi")
        lineup_cells(rows, self.rates, self.champions).select(*CELL_COLUMNS).write.mode("overwrite").parquet(
            f"{self.out}/cells/{part}"
        )
        ready.write.mode("overwrite").parquet(f"{self.out}/emitted/{part}")

    def flush(self) -> None:
        """Emits every game not emitted yet from the rows seen (used when the stream stops)."""
        pending = self.seen_before(FLUSHED).join(self.emitted_before(FLUSHED), "game_id", "left_anti")
        lineup_cells(pending, self.rates, self.champions).select(*CELL_COLUMNS).write.mode("overwrite").parquet(
            f"{self.out}/cells/batch_id={FLUSHED}"
        )

    def cells(self) -> DataFrame:
        """Every game's cells.  What a flush wrote for a game gives way once the game is complete."""
        cells = self.spark.read.parquet(f"{self.out}/cells")
        early = cells.where(F.col("batch_id") == FLUSHED).join(self.emitted_before(FLUSHED), "game_id", "left_anti")
        return cells.where(F.col("batch_id") < FLUSHED).select(*CELL_COLUMNS).unionByName(early.select(*CELL_COLUMNS))


def start_lineup_stream(spark: SparkSession, source: str, state: LineupState, checkpoint: str, trigger: dict | None = None):
    """Starts the stream; by default it polls for new lineups every 15 seconds."""
    feed = spark.readStream.schema(LINEUP).parquet(source)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(state.apply)
    return writer.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def live_lineup_matchups(spark: SparkSession, base: str, aram_matches: DataFrame | None = None) -> DataFrame:
    """Runs the lineup stream over the lineups table until caught up, flushes, and returns every cell."""
    from matchlens.plans.statistics import aram_matches as load_aram

    base = base.rstrip("/")
    run = scratch_path(spark, "lineup-stream")
    lineups = spark.read.parquet(f"{base}/lineups.parquet")
    lineups.repartition(4, "game_id").write.parquet(f"{run}/feed")
    matches = aram_matches if aram_matches is not None else load_aram(spark, base)
    state = LineupState(spark, matchup_win_rates(matches), spark.read.parquet(f"{base}/champions.parquet"), f"{run}/out")
    query = start_lineup_stream(spark, f"{run}/feed", state, f"{run}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    state.flush()
    return state.cells()
