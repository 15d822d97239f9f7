"""Roster maintenance: each change takes request rows and returns the next roster snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.components import connected_components
from matchlens.operators.ingest import number_rows
from matchlens.operators.lookups import handle_matches
from matchlens.session import materialize

ROSTER_COLUMNS = ("id", "puuid", "name", "tagline", "region", "account_id", "summoner_id", "last_updated_match_id")


def list_tracked(tracked: DataFrame) -> DataFrame:
    """Id and stored name of every tracked row."""
    return tracked.select("id", "name")


def track_players(tracked: DataFrame, requests: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds resolved players with an empty cursor; returns ``(next roster, status per track request)``.

    Status: ``empty``, ``not_found``, ``ambiguous``, ``already_tracked`` (tracked
    before, or added by an earlier request) or ``added``.  New ids continue
    after the largest existing id in request order.
    """
    track = requests.where(F.col("action") == "track").select("seq", "name", "tagline", "region")
    hits = handle_matches(track, directory)
    known = tracked.select(F.col("puuid").alias("dir_puuid"), F.lit(True).alias("_tracked")).distinct()
    flagged = hits.join(known, "dir_puuid", "left")
    new = flagged.where((F.col("name") != "") & F.col("_tracked").isNull() & F.col("dir_puuid").isNotNull())
    flagged = flagged.join(new.groupBy("dir_puuid").agg(F.min("seq").alias("_first")), "dir_puuid", "left")
    status = (
        F.when(F.col("name") == "", "empty")
        .when(F.col("matches") == 0, "not_found")
        .when(F.col("matches") > 1, "ambiguous")
        .when(F.col("_tracked") | (F.col("_first") < F.col("seq")), "already_tracked")
        .otherwise("added")
    )
    statuses = flagged.select("seq", "name", "tagline", "region", F.col("dir_puuid").alias("puuid"), status.alias("status"))
    max_id = tracked.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    added = number_rows(flagged.where(status == "added"), ["seq"], max_id + 1, "_id")
    new_rows = added.select(
        F.col("_id").cast("long").alias("id"),
        F.col("dir_puuid").alias("puuid"),
        F.col("dir_name").alias("name"),
        F.col("dir_tagline").alias("tagline"),
        F.col("dir_region").alias("region"),
        F.col("dir_account_id").alias("account_id"),
        F.col("dir_summoner_id").alias("summoner_id"),
        F.lit(None).cast("string").alias("last_updated_match_id"),
    )
    return tracked.select(*ROSTER_COLUMNS).unionByName(new_rows), statuses


def _removed_in_order(requests: Column, rows: Column) -> Column:
    """``seq`` and ``removed_id`` per request, each taking the first row with its target that is still there."""

    def apply(left: Column, request: Column) -> Column:
        hits = F.filter(left["rows"], lambda r: F.array_contains(r["targets"], request["target"]))
        gone = F.get(hits, 0)["id"]
        return F.struct(
            F.filter(left["rows"], lambda r: ~r["id"].eqNullSafe(gone)).alias("rows"),
            F.concat(left["done"], F.array(F.struct(request["seq"].alias("seq"), gone.alias("removed_id")))).alias("done"),
        )

    start = F.struct(rows.alias("rows"), F.array().cast("array<struct<seq: bigint, removed_id: bigint>>").alias("done"))
    return F.aggregate(requests, start, apply)["done"]


def untrack_players(tracked: DataFrame, requests: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Removes at most one row per untrack request, in request order; returns ``(next roster, statuses)``.

    A handle that resolves to one directory row targets the tracked rows with that puuid; any other one targets the
    rows whose stored name equals the request name exactly.  The lowest id that is still there goes.  Requests only
    depend on each other when they can reach the same rows, so each such group is replayed on its own.
    """
    untrack = requests.where(F.col("action") == "untrack").select("seq", "name", "tagline", "region")
    by_puuid, by_name = (lambda c: F.concat(F.lit("puuid:"), c)), (lambda c: F.concat(F.lit("name:"), c))
    wanted = handle_matches(untrack, directory).select(
        "seq", F.when(F.col("matches") == 1, by_puuid(F.col("dir_puuid"))).otherwise(by_name(F.col("name"))).alias("target")
    )
    wanted = materialize(wanted, "untrack-requests")
    reached = tracked.select("id", F.explode(F.array(by_puuid(F.col("puuid")), by_name(F.col("name")))).alias("target"))
    reached = reached.join(wanted.select("target").distinct(), "target", "left_semi")
    rows = materialize(reached.groupBy("id").agg(F.sort_array(F.collect_set("target")).alias("targets")), "untrack-rows")
    ends = rows.select(F.array_min("targets").alias("a"), F.array_max("targets").alias("b"))
    groups = connected_components(ends).select(F.col("node").alias("target"), F.col("component").alias("_group"))
    group = F.coalesce("_group", "target").alias("group")

    asked = wanted.join(groups, "target", "left").select(group, "seq", "target")
    asked = asked.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("seq", "target"))).alias("requests"))
    there = rows.withColumn("target", F.array_min("targets")).join(groups, "target", "left").select(group, "id", "targets")
    there = there.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("id", "targets"))).alias("rows"))
    nobody = F.array().cast("array<struct<id: bigint, targets: array<string>>>")
    done = asked.join(there, "group", "left").select(
        F.inline(_removed_in_order(F.col("requests"), F.coalesce("rows", nobody)))
    )
    statuses = done.select(
        "seq", "removed_id", F.when(F.col("removed_id").isNull(), "not_tracked").otherwise("removed").alias("status")
    )
    removed = statuses.where(F.col("removed_id").isNotNull()).select(F.col("removed_id").alias("id"))
    return tracked.join(removed, "id", "left_anti").select(*ROSTER_COLUMNS), statuses


def refresh_tracked(tracked: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrites profile fields from the directory by puuid, keeping id, puuid and cursor.

    Returns ``(next roster, players not found)``; unresolved players stay as they are.
    """
    d = directory.select(
        F.col("puuid").alias("_d_puuid"),
        *[F.col(c).alias(f"_d_{c}") for c in ("name", "tagline", "region", "account_id", "summoner_id")],
        F.lit(True).alias("_found"),
    )
    joined = tracked.join(d, tracked["puuid"] == d["_d_puuid"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    roster = joined.select(
        "id", "puuid",
        *[F.when(found, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "tagline", "region", "account_id", "summoner_id")],
        "last_updated_match_id",
    )
    missing = joined.where(~found).select("id", "puuid", "name")
    return roster, missing


def rekey_tracked(tracked: DataFrame, directory: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Re-resolves the roster by exact name and region into the directory's current ids.

    With exactly one directory row, puuid, account id and summoner id take its
    values; otherwise the row is unchanged.  When several rows end with one
    puuid, only the lowest id stays.

    ``staged`` holds the roster rows that an earlier, unfinished run has moved.  They are skipped, and no other row
    with one of their puuids is added.
    """
    if staged is not None:
        tracked = tracked.join(staged.select("id"), "id", "left_anti")
    d = directory.select(
        F.col("name").alias("_d_name"), F.col("region").alias("_d_region"),
        F.struct(F.col("puuid"), F.col("account_id"), F.col("summoner_id")).alias("_d"),
    )
    joined = tracked.join(d, (tracked["name"] == d["_d_name"]) & (tracked["region"] == d["_d_region"]), "left")
    per_row = joined.groupBy(*ROSTER_COLUMNS).agg(F.count("_d").alias("_n"), F.max("_d").alias("_d"))
    one = F.col("_n") == 1
    rekeyed = per_row.select(
        "id",
        F.when(one, F.col("_d.puuid")).otherwise(F.col("puuid")).alias("puuid"),
        "name", "tagline", "region",
        F.when(one, F.col("_d.account_id")).otherwise(F.col("account_id")).alias("account_id"),
        F.when(one, F.col("_d.summoner_id")).otherwise(F.col("summoner_id")).alias("summoner_id"),
        "last_updated_match_id",
    )
    if staged is not None:
        rekeyed = rekeyed.join(staged.select("puuid"), "puuid", "left_anti")
    keep = rekeyed.groupBy("puuid").agg(F.min("id").alias("id"))
    return rekeyed.join(keep, ["puuid", "id"], "left_semi").select(*ROSTER_COLUMNS)
