"""Statistics jobs over the stored matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import coplayers as co
from matchlens.operators import facts, filters, matchups, stats, trends
from matchlens.sources.matches import scan_matches
from matchlens.tables import read_table

ARAM = "aram"


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return scan_matches(spark, f"{base.rstrip('/')}/matches.parquet")


def aram_matches(spark: SparkSession, base: str) -> DataFrame:
    """Stored matches of the ``aram`` queue group, the default scope of the legacy reports."""
    return filters.filter_queue_groups(_matches(spark, base), read_table(spark, base, "queues"), ARAM)


def scan_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """The stored matches under their declared schema."""
    return _matches(spark, base)


def participant_facts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One fact row per participant; with ``out``, also written partitioned by platform and queue."""
    result = facts.participant_facts(_matches(spark, base))
    if out:
        facts.write_participant_facts(result, out)
    return result


def champion_win_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per champion: wins, games, win rate, name and smallest platform."""
    return stats.champion_win_rates(_matches(spark, base), read_table(spark, base, "champions"))


def player_champion_win_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per player and champion: wins, games and win rate."""
    return stats.player_champion_win_rates(_matches(spark, base), read_table(spark, base, "champions"))


def champion_kda(spark: SparkSession, base: str) -> DataFrame:
    """Per champion KDA as a ratio of sums."""
    return stats.champion_kda(_matches(spark, base), read_table(spark, base, "champions"))


def player_champion_kda(spark: SparkSession, base: str) -> DataFrame:
    """Per player and champion KDA as a ratio of sums."""
    return stats.player_champion_kda(_matches(spark, base))


def champion_best_damage(spark: SparkSession, base: str) -> DataFrame:
    """Per champion: games and best damage."""
    return stats.champion_best_damage(_matches(spark, base))


def player_champion_best_damage(spark: SparkSession, base: str) -> DataFrame:
    """Personal best damage per player and champion."""
    return stats.player_champion_best_damage(_matches(spark, base))


def all_players_champion_stats(spark: SparkSession, base: str) -> DataFrame:
    """Global and per-player champion measures in one pass."""
    return stats.all_players_champion_stats(_matches(spark, base))


def queue_group_champion_win_rates(spark: SparkSession, base: str) -> DataFrame:
    """Champion win rates per queue group."""
    return stats.queue_group_champion_win_rates(
        _matches(spark, base), read_table(spark, base, "queues"), read_table(spark, base, "champions")
    )


def match_relative_damage(spark: SparkSession, base: str) -> DataFrame:
    """Per participant: damage relative to the match's top damage."""
    return stats.match_relative_damage(_matches(spark, base))


def champion_damage_share(spark: SparkSession, base: str) -> DataFrame:
    """Per champion: top-damage share and mean relative damage."""
    return stats.champion_damage_share(_matches(spark, base))


def opponent_pairs(spark: SparkSession, base: str) -> DataFrame:
    """All ordered pairs of opponents in each stored row."""
    return matchups.opponent_pairs(_matches(spark, base))


def matchup_win_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per champion pair: games, wins and rate."""
    return matchups.matchup_win_rates(_matches(spark, base))


def player_matchup_win_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per tracked player and champion pair: games, wins and rate."""
    return matchups.player_matchup_win_rates(_matches(spark, base), read_table(spark, base, "tracked"))


def champion_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per month and champion: games, wins, share of picks and the win rate's change from the month before."""
    return trends.champion_monthly_trend(_matches(spark, base), read_table(spark, base, "champions"))


def player_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Per player: longest winning and losing streak and the current one."""
    return trends.player_streaks(_matches(spark, base))


def player_name_history(spark: SparkSession, base: str) -> DataFrame:
    """Per player, every display name with games and first and last start."""
    return stats.player_name_history(_matches(spark, base))


def duplicate_match_ids(spark: SparkSession, base: str) -> DataFrame:
    """Match ids held by more than one stored row."""
    return stats.duplicate_match_ids(_matches(spark, base))


# ---------------------------------------------------------------- filters

FILTER_COLUMNS = ("seq", "id", "platform", "queue")


def filter_matches(
    spark: SparkSession,
    base: str,
    region: str | None = "EUW",
    queue: int | None = 450,
    after: float | None = 1704067200,
    before: float | None = 1767139200,
) -> DataFrame:
    """Matches on one region's platform, in one queue, with start inside an inclusive range."""
    spec = filters.MatchFilters(region=region, queue=queue, start_after=after, start_before=before)
    kept = filters.filter_matches(_matches(spark, base), spec, platforms=read_table(spark, base, "platforms"))
    return kept.select(*FILTER_COLUMNS)


def filter_queue_groups(spark: SparkSession, base: str, groups: str = "Ranked,ARAM") -> DataFrame:
    """Matches whose queue belongs to any named group."""
    kept = filters.filter_queue_groups(_matches(spark, base), read_table(spark, base, "queues"), groups)
    return kept.select(*FILTER_COLUMNS)


def filter_creation_dates(
    spark: SparkSession, base: str, after: str | None = "2024-03-01", before: str | None = "2024-09-01", zone: str = "UTC"
) -> DataFrame:
    """Matches created strictly between two calendar-date midnights."""
    kept = filters.filter_creation_dates(_matches(spark, base), after, before, zone)
    return kept.select("seq", "id", "creation")


def first_tracked(spark: SparkSession, base: str) -> DataFrame:
    """The tracked row with the lowest id."""
    return read_table(spark, base, "tracked").orderBy("id").limit(1)


def matches_with_player(spark: SparkSession, base: str) -> DataFrame:
    """Stored matches holding the lowest-id tracked player, with the first slot holding it."""
    row = first_tracked(spark, base).select("puuid").collect()
    if not row:
        return _matches(spark, base).limit(0).select("seq", "id", F.lit(None).cast("int").alias("slot"))
    kept = filters.matches_with_player(_matches(spark, base), row[0]["puuid"])
    return kept.select("seq", "id", "slot")


# ---------------------------------------------------------------- co-players (aram matches)


def co_participants(spark: SparkSession, base: str) -> DataFrame:
    """Every counted participant of every aram match of every tracked player."""
    return co.co_participants(aram_matches(spark, base), read_table(spark, base, "tracked"))


def co_player_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per tracked player and co-player: games and wins with and against."""
    return co.co_player_stats(co_participants(spark, base))


def co_player_names(spark: SparkSession, base: str) -> DataFrame:
    """Per tracked player and co-player: first and all names."""
    return co.co_player_names(co_participants(spark, base))


def most_seen(spark: SparkSession, base: str, n: int = 50, all_names: bool = False) -> DataFrame:
    """Top co-players of the lowest-id tracked player, as report cells."""
    rows = co.co_participants(aram_matches(spark, base), first_tracked(spark, base))
    return co.most_seen(rows, n=n, all_names=all_names).drop("anchor_id")


def most_seen_all_names(spark: SparkSession, base: str) -> DataFrame:
    """The most-seen report with all names that each co-player used."""
    return most_seen(spark, base, all_names=True)


def roster_most_seen(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Top co-players of every tracked player at once."""
    return co.most_seen(co_participants(spark, base), n=n)


def export_match_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each stored match as one JSON document; with ``out``, also written as JSON Lines."""
    from matchlens.sources.export import export_documents, write_json_lines

    docs = export_documents(_matches(spark, base))
    if out:
        write_json_lines(docs, out)
    return docs
