"""Roster and incremental-update jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import ingest, roster
from matchlens.operators.filters import prune_matches as _prune
from matchlens.operators.lookups import resolve_players as _resolve
from matchlens.plans.statistics import _matches
from matchlens.sources.matches import STORE_KEY
from matchlens.sources.sinks import write_snapshot
from matchlens.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------- roster


def resolve_players(spark: SparkSession, base: str) -> DataFrame:
    """Every request handle resolved against the directory, with a status."""
    return _resolve(_t(spark, base, "requests"), _t(spark, base, "directory"))


def list_tracked(spark: SparkSession, base: str) -> DataFrame:
    """Id and name of every tracked player."""
    return roster.list_tracked(_t(spark, base, "tracked"))


def track_players(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The next roster after the track requests; with ``out``, also written there."""
    nxt, _ = roster.track_players(_t(spark, base, "tracked"), _t(spark, base, "requests"), _t(spark, base, "directory"))
    if out:
        write_snapshot(nxt, out)
    return nxt


def track_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Status of every track request."""
    return roster.track_players(_t(spark, base, "tracked"), _t(spark, base, "requests"), _t(spark, base, "directory"))[1]


def untrack_players(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The roster left after the untrack requests; with ``out``, also written there."""
    nxt, _ = roster.untrack_players(_t(spark, base, "tracked"), _t(spark, base, "requests"), _t(spark, base, "directory"))
    if out:
        write_snapshot(nxt, out)
    return nxt


def untrack_statuses(spark: SparkSession, base: str) -> DataFrame:
    """``removed`` or ``not_tracked`` per untrack request."""
    return roster.untrack_players(_t(spark, base, "tracked"), _t(spark, base, "requests"), _t(spark, base, "directory"))[1]


def refresh_tracked(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Roster profile fields refreshed from the directory."""
    nxt, _ = roster.refresh_tracked(_t(spark, base, "tracked"), _t(spark, base, "directory"))
    if out:
        write_snapshot(nxt, out)
    return nxt


def refresh_not_found(spark: SparkSession, base: str) -> int:
    """Number of tracked players missing from the directory."""
    return roster.refresh_tracked(_t(spark, base, "tracked"), _t(spark, base, "directory"))[1].count()


# ---------------------------------------------------------------- incremental update


def pending_history(spark: SparkSession, base: str) -> DataFrame:
    """Per tracked row and snapshot, the history entries ahead of the cursor."""
    return ingest.pending_history(_t(spark, base, "tracked"), _t(spark, base, "history"))


def _latest_pending(spark: SparkSession, base: str) -> DataFrame:
    return ingest.pending_history(_t(spark, base, "tracked"), ingest.latest_snapshots(_t(spark, base, "history")))


def advance_cursors(spark: SparkSession, base: str) -> DataFrame:
    """The roster with each cursor moved to the newest pending entry of the player's latest snapshot."""
    tracked = _t(spark, base, "tracked")
    return ingest.advance_cursors(tracked, _latest_pending(spark, base))


def prune_matches(spark: SparkSession, base: str) -> DataFrame:
    """Fetched bodies without team participant copies and history links."""
    return _prune(_t(spark, base, "payloads"))


def append_unique_matches(spark: SparkSession, base: str) -> DataFrame:
    """Fetched bodies (pruned) whose store key is new; repeated fetches count once."""
    incoming = ingest.unique_bodies(_prune(_t(spark, base, "payloads")))
    return ingest.append_unique_matches(_matches(spark, base), incoming, order=[*STORE_KEY])


def ingest_new_matches(spark: SparkSession, base: str) -> DataFrame:
    """Store keys newly stored by one update run, each with the first tracked id that reached it."""
    new, _ = ingest.new_stored_keys(_latest_pending(spark, base), _t(spark, base, "payloads"), _matches(spark, base))
    return new.select("id", "matchId", "platform", "continent", "region", "tracked_id")


def unavailable_entries(spark: SparkSession, base: str) -> DataFrame:
    """Pending (tracked_id, match_id) pairs without a fetched body, to retry later."""
    _, unavailable = ingest.new_stored_keys(_latest_pending(spark, base), _t(spark, base, "payloads"), _matches(spark, base))
    return unavailable.select("tracked_id", "match_id")


def update_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per tracked row with pending entries: pending, unavailable and newly stored counts."""
    pending = _latest_pending(spark, base)
    new, unavailable = ingest.new_stored_keys(pending, _t(spark, base, "payloads"), _matches(spark, base))
    return ingest.ingest_summary(pending, unavailable, new)


def run_update(
    spark: SparkSession, store_path: str, roster_path: str, history: DataFrame, payloads: DataFrame, roster_out: str
) -> dict:
    """One incremental update against a store the caller owns.

    New bodies are pruned, numbered after the store's largest ``seq`` and
    appended to ``store_path`` first; the advanced roster is written to
    ``roster_out`` only after that, so a crash replays work and the unique key
    absorbs it.  Returns two tables, ``summary`` (per tracked row) and
    ``unavailable`` (entries to retry), and the number of rows ``added``.
    """
    store = spark.read.parquet(store_path)
    tracked = spark.read.parquet(roster_path)
    pending = ingest.pending_history(tracked, ingest.latest_snapshots(history))
    new, unavailable = ingest.new_stored_keys(pending, payloads, store)
    # Kept before the store grows: afterwards none of these keys would be new.
    new = new.checkpoint()
    added = new.count()
    if added:
        next_seq = (store.agg(F.max("seq")).first()[0] or 0) + 1
        rows = ingest.new_rows_for_store(new, payloads, next_seq).select(*store.columns)
        rows.write.mode("append").parquet(store_path)
    write_snapshot(ingest.advance_cursors(tracked, pending), roster_out)
    return {
        "summary": ingest.ingest_summary(pending, unavailable, new),
        "unavailable": unavailable.select("tracked_id", "match_id"),
        "added": added,
    }


def replay_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Final cursor per tracked row after applying every history snapshot in order."""
    return ingest.replay_cursors(_t(spark, base, "tracked"), _t(spark, base, "history")).select(
        "id", "last_updated_match_id"
    )


def update_matches_stream(spark: SparkSession, base: str) -> DataFrame:
    """Store keys newly stored when every snapshot is applied in order, with the tracked id first reaching each.

    This is the result the continuous update reaches over the whole feed.
    """
    pending = ingest.replay_pending(_t(spark, base, "tracked"), _t(spark, base, "history"))
    new, _ = ingest.new_stored_keys(pending, _t(spark, base, "payloads"), _matches(spark, base), order=ingest.REPLAY_ORDER)
    return new.select("id", "matchId", "platform", "continent", "region", "tracked_id")
