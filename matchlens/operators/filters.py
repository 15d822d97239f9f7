"""Match filters.

Parameters are resolved to literals on the driver (from the small region and
queue catalogues) so that the predicates reach the Parquet scan as pushed
filters; comparisons are made on the literal side, never by transforming the
column.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UnknownQueueGroupError(ValueError):
    """A queue alias that names no queue group."""


def region_platform(platforms: DataFrame, region: str) -> str:
    """The platform value of a region code, looked up in the region catalogue."""
    row = platforms.where(F.col("region") == region).select("platform").limit(1).collect()
    if not row:
        raise ValueError(f"unknown region {region!r}")
    return row[0]["platform"]


def filter_region(matches: DataFrame, platforms: DataFrame, region: str) -> DataFrame:
    """Keeps matches on the region's platform (exact, case-sensitive)."""
    return matches.where(F.col("platform") == F.lit(region_platform(platforms, region)))


def filter_queue(matches: DataFrame, queue_id: int) -> DataFrame:
    """Keeps one queue."""
    return matches.where(F.col("queue") == F.lit(queue_id))


def queue_group_ids(queues: DataFrame, groups: str) -> list[int] | None:
    """Queue ids of comma-separated, case-insensitive group aliases; ``None`` for an empty list.

    Each alias is lower-cased but not trimmed and must name a group of the
    queue catalogue.
    """
    if not groups:
        return None
    aliases = [part.lower() for part in groups.split(",")]
    rows = queues.where(F.col("queue_group").isNotNull()).select("queue_id", "queue_group").collect()
    known = {r["queue_group"] for r in rows}
    unknown = [a for a in aliases if a not in known]
    if unknown:
        raise UnknownQueueGroupError(f"unknown queue alias(es): {', '.join(map(repr, unknown))}")
    wanted = set(aliases)
    return sorted({r["queue_id"] for r in rows if r["queue_group"] in wanted})


def filter_queue_groups(matches: DataFrame, queues: DataFrame, groups: str = "aram") -> DataFrame:
    """Keeps matches whose queue is in any named group; an empty alias list keeps every row."""
    ids = queue_group_ids(queues, groups)
    if ids is None:
        return matches
    return matches.where(F.col("queue").isin(ids))


def filter_start_range(matches: DataFrame, after: float | None = None, before: float | None = None) -> DataFrame:
    """``after <= start <= before`` in epoch seconds; both bounds inclusive and optional."""
    cond: Column = F.lit(True)
    if after is not None:
        cond = cond & (F.col("start") >= F.lit(float(after)))
    if before is not None:
        cond = cond & (F.col("start") <= F.lit(float(before)))
    return matches if after is None and before is None else matches.where(cond)


def midnight_epoch(day: str, zone: str = "UTC") -> float:
    """Epoch seconds of midnight at the start of ``YYYY-MM-DD`` in ``zone``."""
    date = _dt.date.fromisoformat(day)
    return _dt.datetime(date.year, date.month, date.day, tzinfo=ZoneInfo(zone)).timestamp()


def filter_creation_dates(
    matches: DataFrame, after: str | None = None, before: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Creation time strictly between two calendar-date midnights in ``zone``; each bound optional."""
    if after is not None:
        matches = matches.where(F.col("creation") > F.lit(midnight_epoch(after, zone)))
    if before is not None:
        matches = matches.where(F.col("creation") < F.lit(midnight_epoch(before, zone)))
    return matches


@dataclass(frozen=True)
class MatchFilters:
    """The filter set of a request; every unset field leaves matches unrestricted."""

    region: str | None = None
    queue: int | None = None
    start_after: float | None = None
    start_before: float | None = None
    queue_groups: str | None = None
    created_after: str | None = None
    created_before: str | None = None
    zone: str = "UTC"


def filter_matches(matches: DataFrame, filters: MatchFilters, platforms=None, queues=None) -> DataFrame:
    """ANDs whichever filters are set; none set keeps every row."""
    if filters.region is not None:
        matches = filter_region(matches, platforms, filters.region)
    if filters.queue is not None:
        matches = filter_queue(matches, filters.queue)
    matches = filter_start_range(matches, filters.start_after, filters.start_before)
    if filters.queue_groups:
        matches = filter_queue_groups(matches, queues, filters.queue_groups)
    return filter_creation_dates(matches, filters.created_after, filters.created_before, filters.zone)


def matches_with_player(matches: DataFrame, puuid: str) -> DataFrame:
    """Whole matches in which a player appears, with ``slot``: the 0-based index of its first element."""
    position = F.array_position(F.col("participants.puuid"), F.lit(puuid))
    return matches.withColumn("slot", (position - 1).cast("int")).where(position > 0)


def filter_players(parts: DataFrame, players: DataFrame | list[str], key: str = "puuid") -> DataFrame:
    """Participant rows of the listed players; an empty list keeps none."""
    if isinstance(players, list):
        return parts.where(F.col(key).isin(players)) if players else parts.limit(0)
    return parts.join(players.select(key).distinct(), key, "left_semi")


def prune_matches(bodies: DataFrame) -> DataFrame:
    """Drops each team's participant copies and each participant's history link."""
    out = bodies
    team_fields = bodies.schema["teams"].dataType.elementType.fieldNames()
    if "participants" in team_fields:
        out = out.withColumn("teams", F.transform("teams", lambda t: t.dropFields("participants")))
    part_fields = bodies.schema["participants"].dataType.elementType.fieldNames()
    if "matchHistoryUri" in part_fields:
        out = out.withColumn("participants", F.transform("participants", lambda p: p.dropFields("matchHistoryUri")))
    return out
