"""Incremental ingestion: pending history, new bodies, the unique store key and cursor moves.

The only state is each tracked player's cursor and the store's unique key.
History rows are snapshots of a player's match list, newest first (position 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.filters import prune_matches
from matchlens.sources.matches import STORE_KEY

PENDING_COLUMNS = ("tracked_id", "snapshot", "puuid", "position", "platform", "match_id")


def latest_snapshots(history: DataFrame) -> DataFrame:
    """Distinct history rows of each puuid's highest snapshot."""
    distinct = history.distinct()
    latest = distinct.groupBy("puuid").agg(F.max("snapshot").alias("snapshot"))
    return distinct.join(latest, ["puuid", "snapshot"], "left_semi")


def pending_history(tracked: DataFrame, history: DataFrame) -> DataFrame:
    """Per tracked row and snapshot holding its puuid, the entries ahead of the cursor.

    The stop is the smallest position whose match id, as decimal text, equals
    the cursor; without a stop (null or unlisted cursor) every entry is
    pending.  The stop is a grouped minimum joined back, so a player holding a
    large share of the history is pre-aggregated instead of windowed.
    """
    distinct = history.distinct()
    roster = tracked.select(F.col("id").alias("tracked_id"), "puuid", F.col("last_updated_match_id").alias("_cursor"))
    entries = distinct.join(roster, "puuid")
    stops = (
        entries.where(F.col("match_id").cast("string") == F.col("_cursor"))
        .groupBy("tracked_id", "snapshot")
        .agg(F.min("position").alias("_stop"))
    )
    kept = entries.join(stops, ["tracked_id", "snapshot"], "left").where(
        F.col("_stop").isNull() | (F.col("position") < F.col("_stop"))
    )
    return kept.select(*PENDING_COLUMNS)


def advance_cursors(tracked: DataFrame, pending: DataFrame) -> DataFrame:
    """Moves each cursor to the newest pending id (smallest position), even if that match was unavailable.

    A player with nothing pending keeps its cursor.
    """
    newest = pending.groupBy("tracked_id").agg(F.min_by("match_id", "position").alias("_newest"))
    joined = tracked.join(newest, tracked["id"] == newest["tracked_id"], "left")
    cursor = F.coalesce(F.col("_newest").cast("string"), F.col("last_updated_match_id"))
    return joined.select(*[cursor.alias(c) if c == "last_updated_match_id" else F.col(c) for c in tracked.columns])


def unique_bodies(payloads: DataFrame) -> DataFrame:
    """One body per (id, platform): repeated fetches are identical copies."""
    return payloads.dropDuplicates(["id", "platform"])


def attach_store_keys(pending: DataFrame, payloads: DataFrame) -> DataFrame:
    """Pending entries with the store key of their fetched body and whether there is one (``available``).

    Only the five key columns of the bodies are read and moved.
    """
    fetched = payloads.select(*STORE_KEY).dropDuplicates(["id", "platform"])
    fetched = fetched.select(F.struct(*STORE_KEY).alias("key"), F.lit(True).alias("available"))
    same = (F.col("match_id") == F.col("key.id")) & (pending["platform"] == F.col("key.platform"))
    return pending.join(fetched, same, "left").withColumn("available", F.coalesce("available", F.lit(False)))


def key_equal(left: DataFrame, right: DataFrame, key=STORE_KEY) -> Column:
    """Null-safe equality on every key column; still planned as an equi-join."""
    cond = F.lit(True)
    for k in key:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def stored_keys_among(store: DataFrame, candidate_keys: DataFrame, key=STORE_KEY) -> DataFrame:
    """The candidate keys already present in the store.

    The small candidate set filters the large store (a semi-join reading only
    the key columns), so the store is never shuffled against the whole batch.
    """
    keys = candidate_keys.select(*key).distinct()
    stored = store.select(*key)
    return stored.join(keys, key_equal(stored, keys, key), "left_semi").distinct()


def append_unique_matches(
    existing: DataFrame, incoming: DataFrame, order: list[str] | None = None, key=STORE_KEY
) -> DataFrame:
    """Incoming rows whose key is new: the first by ``order`` per key wins and nothing is updated."""
    order = order or ["seq"]
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*order)
    first = incoming.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    seen = stored_keys_among(existing, first, key)
    return first.join(seen, key_equal(first, seen, key), "left_anti")


ENTRY_ORDER = ("tracked_id", "position")


def new_stored_keys(
    pending: DataFrame, payloads: DataFrame, store: DataFrame, order=ENTRY_ORDER
) -> tuple[DataFrame, DataFrame]:
    """Store keys of available pending bodies that are not stored, credited to the first entry reaching them.

    Entries are ordered by ``order`` (tracked id, then position, for one run;
    snapshots first when several are replayed).  Returns ``(new keys with
    tracked_id, snapshot and position, unavailable entries)``; the bodies stay
    where they are until :func:`new_rows_for_store` fetches those of the new keys.
    """
    attached = attach_store_keys(pending, payloads)
    unavailable = attached.where(~F.col("available")).select("tracked_id", "match_id", "platform", "snapshot", "position")
    available = attached.where("available").select("tracked_id", "snapshot", "position", "key.*")
    # The order columns come first in the struct, so its minimum is the first entry.
    entry = F.struct(*dict.fromkeys([*order, "tracked_id", "snapshot", "position"]))
    first = available.groupBy(*STORE_KEY).agg(F.min(entry).alias("_first")).select(
        *STORE_KEY, "_first.tracked_id", "_first.snapshot", "_first.position"
    )
    seen = stored_keys_among(store, first)
    new = first.join(seen, key_equal(first, seen), "left_anti")
    return new, unavailable


def number_rows(rows: DataFrame, order: list[str], first: int, name: str = "seq") -> DataFrame:
    """``rows`` with consecutive numbers from ``first`` in ``order``, without sorting them all in one task.

    Rows are range-partitioned and sorted; a row's number is its place in its partition after the sizes of the
    partitions before it.  The places are checkpointed, so a lost executor cannot change them.
    """
    # monotonically_increasing_id holds the partition above bit 33 and the row's place in it below.
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    spread = spread.withColumns({"_part": F.shiftright("_at", 33), "_place": F.col("_at").bitwiseAND((1 << 33) - 1)}).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    sizes = spread.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    return spread.join(sizes, "_part").withColumn(name, F.lit(first) + F.col("_ahead") + F.col("_place")).drop("_at", "_part", "_place", "_ahead")


def new_rows_for_store(new: DataFrame, payloads: DataFrame, next_seq: int, order=ENTRY_ORDER) -> DataFrame:
    """Pruned bodies of new keys with arrival numbers continuing from ``next_seq`` in entry order."""
    numbered = number_rows(new.select(*order, *STORE_KEY), [*order, *STORE_KEY], next_seq).select("seq", *STORE_KEY)
    keys = numbered.select("seq", F.struct(*STORE_KEY).alias("_key"))
    same = F.lit(True)
    for k in STORE_KEY:
        same = same & payloads[k].eqNullSafe(F.col(f"_key.{k}"))
    fetched = payloads.join(keys, same).drop("_key").dropDuplicates(["seq"])
    return prune_matches(fetched)


def ingest_summary(pending: DataFrame, unavailable: DataFrame, new: DataFrame) -> DataFrame:
    """Per tracked row with pending entries: pending, unavailable and newly stored counts."""
    p = pending.groupBy("tracked_id").agg(F.count(F.lit(1)).alias("pending"))
    u = unavailable.groupBy("tracked_id").agg(F.count(F.lit(1)).alias("unavailable"))
    n = new.groupBy("tracked_id").agg(F.count(F.lit(1)).alias("inserted"))
    out = p.join(u, "tracked_id", "left").join(n, "tracked_id", "left")
    return out.select(
        "tracked_id", "pending",
        F.coalesce("unavailable", F.lit(0)).alias("unavailable"),
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
    )


REPLAY_ORDER = ("snapshot", "tracked_id", "position")


def replay_pending(tracked: DataFrame, history: DataFrame) -> DataFrame:
    """Pending entries of every snapshot when snapshots are applied one after another in snapshot order.

    Applying a snapshot moves the cursor to its newest entry whenever anything
    is pending, and leaves it there otherwise (then the newest entry already
    equals the cursor), so the cursor in force for a snapshot is the previous
    snapshot's newest entry, or the roster's cursor for the first one.  That
    makes the ordered replay a ``lag`` over each player's snapshot heads.
    """
    distinct = history.distinct()
    roster = tracked.select(F.col("id").alias("tracked_id"), "puuid", F.col("last_updated_match_id").alias("_initial"))
    entries = distinct.join(roster, "puuid")
    heads = entries.groupBy("tracked_id", "snapshot", "_initial").agg(F.min_by("match_id", "position").alias("_head"))
    w = Window.partitionBy("tracked_id").orderBy("snapshot")
    cursors = heads.select(
        "tracked_id", "snapshot",
        F.coalesce(F.lag(F.col("_head").cast("string")).over(w), F.col("_initial")).alias("_cursor"),
    )
    with_cursor = entries.join(cursors, ["tracked_id", "snapshot"])
    stops = (
        with_cursor.where(F.col("match_id").cast("string") == F.col("_cursor"))
        .groupBy("tracked_id", "snapshot")
        .agg(F.min("position").alias("_stop"))
    )
    kept = with_cursor.join(stops, ["tracked_id", "snapshot"], "left").where(
        F.col("_stop").isNull() | (F.col("position") < F.col("_stop"))
    )
    return kept.select(*PENDING_COLUMNS)


def replay_cursors(tracked: DataFrame, history: DataFrame) -> DataFrame:
    """Each tracked row after applying every snapshot in order.

    Every applied snapshot leaves the cursor at its newest entry (see
    :func:`replay_pending`), so the final cursor is the newest entry of the
    last snapshot holding the player; a player in no snapshot keeps its cursor.
    """
    roster = tracked.select(F.col("id").alias("tracked_id"), "puuid")
    entries = history.distinct().join(roster, "puuid")
    last = entries.groupBy("tracked_id").agg(
        F.max_by(F.struct("snapshot", "position", "match_id"), F.struct("snapshot", F.negative("position"))).alias("_last")
    )
    pending = last.select("tracked_id", F.col("_last.match_id").alias("match_id"), F.lit(0).alias("position"))
    return advance_cursors(tracked, pending)
