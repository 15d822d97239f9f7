"""Store repair jobs: purge, id alignment, puuid backfill and the re-key to a new id space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.operators import corrections, repair, roster
from matchlens.plans.statistics import _matches
from matchlens.session import materialize, scratch_path
from matchlens.sources.matches import MATCHES
from matchlens.sources.sinks import write_snapshot
from matchlens.tables import read_if_written, read_table


def purge_all_bot_matches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Seq and id of every stored row that stays after purging all-bot matches.

    With ``out`` the purged store is written there and the number of purged
    rows is returned alongside by :func:`purge_into`.
    """
    kept = repair.purge_all_bot_matches(_matches(spark, base))
    if out:
        write_snapshot(kept, out)
    return kept.select("seq", "id")


def purge_into(spark: SparkSession, store_path: str, out: str) -> int:
    """Writes the purged store to ``out`` and returns how many rows were purged."""
    store = spark.read.parquet(store_path)
    write_snapshot(repair.purge_all_bot_matches(store), out)
    return repair.purged_rows(store).count()


def align_match_ids(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Seq, id and matchId after aligning id to matchId; with ``out`` the aligned store is written there."""
    aligned = repair.align_match_ids(_matches(spark, base))
    if out:
        write_snapshot(aligned, out)
    return aligned.select("seq", "id", "matchId")


def account_puuid_map(spark: SparkSession, base: str) -> DataFrame:
    """Account id -> puuid learned from the store."""
    return repair.account_puuid_map(_matches(spark, base))


def count_missing_puuids(spark: SparkSession, base: str) -> DataFrame:
    """Number of stored rows with a non-bot participant lacking a puuid."""
    return repair.count_missing_puuids(_matches(spark, base))


def backfill_puuids(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per non-bot participant without a puuid: the filled puuid and its source.

    With ``out`` the filled store is written there.
    """
    nxt, sources = repair.backfill_puuids(
        _matches(spark, base), read_table(spark, base, "directory"), read_table(spark, base, "platforms")
    )
    if out:
        write_snapshot(nxt, out)
    return sources


def rekey_tracked(spark: SparkSession, base: str) -> DataFrame:
    """The roster re-resolved by name into the directory's current ids."""
    return roster.rekey_tracked(read_table(spark, base, "tracked"), read_table(spark, base, "directory"))


def _rekey(spark: SparkSession, base: str, staged: DataFrame | None = None):
    return repair.rekey_matches(
        _matches(spark, base), read_table(spark, base, "payloads"), read_table(spark, base, "directory"),
        read_table(spark, base, "platforms"), staged,
    )


def rekey_matches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome per stored row of the re-key; with ``out`` the re-keyed store is written there."""
    nxt, outcomes = _rekey(spark, base)
    if out:
        write_snapshot(nxt, out)
    return outcomes


def update_api_key(spark: SparkSession, base: str, store_out: str | None = None, roster_out: str | None = None) -> DataFrame:
    """The whole re-key: new roster and new store (old ones kept), and the four counters."""
    nxt, outcomes = _rekey(spark, base)
    if store_out:
        write_snapshot(nxt, store_out)
    if roster_out:
        write_snapshot(rekey_tracked(spark, base), roster_out)
    return repair.rekey_summary(outcomes)


REKEYED_MATCHES = T.StructType([*MATCHES.fields, T.StructField("partial_migration", T.BooleanType())])


def resume_api_key_update(spark: SparkSession, base: str, staging: str) -> DataFrame:
    """Completes a re-key whose new roster and store lie in ``staging``, and returns the outcome per stored row.

    Players and matches that are there already (``staging/tracked`` and ``staging/matches``, either may be missing) are
    skipped; the others are moved and appended.  Then ``staging`` holds the whole new roster and store, and
    ``staging/reports`` the four counters of every run.  The tables in ``base`` stay as they are.
    """
    players, store = f"{staging.rstrip('/')}/tracked", f"{staging.rstrip('/')}/matches"
    tracked = read_table(spark, base, "tracked").select(*roster.ROSTER_COLUMNS)
    staged_players = read_if_written(spark, players, tracked.schema)
    staged_matches = read_if_written(spark, store, REKEYED_MATCHES)
    new_rows, outcomes = _rekey(spark, base, staged_matches)
    outcomes = materialize(outcomes, "resumed-outcomes")
    roster.rekey_tracked(tracked, read_table(spark, base, "directory"), staged_players).write.mode("append").parquet(players)
    new_rows.write.mode("append").parquet(store)
    repair.rekey_summary(outcomes).write.mode("append").parquet(f"{staging.rstrip('/')}/reports")
    return outcomes


def corrected_champion_stats(spark: SparkSession, base: str, figures: str | None = None, out: str | None = None) -> DataFrame:
    """Champion figures before and after the fetched bodies renew the store and all-bot matches leave it.

    ``figures`` is the ``out`` of an earlier run, whose figures belong to the stored matches; without it they are
    counted once.  ``out`` (a new folder, by default one under the checkpoint folder) gets the changed store as
    ``matches`` and its figures as ``champions`` and ``matchups``, from which the next change goes on.
    """
    out = out or scratch_path(spark, "corrected-figures")
    matches = _matches(spark, base)
    change = corrections.renewed_store(matches, read_table(spark, base, "payloads"))
    counts = {"champions": corrections.champion_counts, "matchups": corrections.matchup_counts}
    before = {}
    for name, count in counts.items():
        before[name] = spark.read.parquet(f"{figures}/{name}") if figures else materialize(count(matches), f"{name}-before")
        write_snapshot(corrections.corrected(before[name], change, count), f"{out}/{name}")
    write_snapshot(change.apply(matches), f"{out}/matches")
    old = before["champions"].select(F.col("champion_id").alias("of"), F.col("games").alias("games_before"), F.col("wins").alias("wins_before"))
    new = spark.read.parquet(f"{out}/champions")
    return new.join(old, new["champion_id"].eqNullSafe(old["of"]), "left").select(
        "champion_id",
        F.coalesce("games_before", F.lit(0)).alias("games_before"),
        F.coalesce("wins_before", F.lit(0)).alias("wins_before"),
        "games",
        "wins",
        F.when(F.col("games") > 0, F.col("wins") / F.col("games")).alias("win_rate"),
    ).where("games_before > 0 or games > 0")
