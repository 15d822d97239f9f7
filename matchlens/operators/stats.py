"""Per-champion and per-player statistics over stored matches.

Every statistic counts participant rows: every stored row counts, also one that
repeats a match id on another platform, and bots count unless a player key is
asked for.  All measures are partial aggregates (map-side combine) followed by
one shuffle on the grouping key, so a hot champion or player costs no more
than its number of partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.predicates import is_player_puuid
from matchlens.operators.facts import explode_participants
from matchlens.operators.lookups import attach_champion_names


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / denominator.cast("double")


def kda_of(kills: Column, deaths: Column, assists: Column) -> Column:
    """(kills + assists) / deaths, with divisor 1 when deaths <= 0."""
    divisor = F.when(deaths <= 0, F.lit(1)).otherwise(deaths)
    return _ratio(kills + assists, divisor)


def sum_by_name(parts: DataFrame, keys: list[str], measures: list[Column], texts: dict[str, str] | None = None) -> DataFrame:
    """Additive ``measures`` per ``keys``, with the smallest value of text columns (by default the champion's name).

    A smallest text rules out hash aggregation, so the participant rows are first added up by key and text, and only
    those few sums are sorted.
    """
    texts = texts or {"champion_name": "stored_name"}
    each = parts.groupBy(*dict.fromkeys([*keys, *texts])).agg(*measures)
    names = [c for c in each.columns if c not in keys and c not in texts]
    return each.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names], *[F.min(c).alias(name) for c, name in texts.items()])


def win_measures() -> list[Column]:
    """Wins and games of participant rows."""
    return [F.count_if(F.col("win")).alias("wins"), F.count(F.lit(1)).alias("games")]


def champion_win_rates(matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Per champion: wins, games, win rate in 0..1, a name and the smallest platform."""
    parts = explode_participants(matches, ["champion_id", "champion_name", "win"], match_columns=("platform",))
    agg = sum_by_name(parts, ["champion_id"], win_measures(), {"champion_name": "stored_name", "platform": "platform"})
    named = attach_champion_names(agg, champions)
    return named.select(
        "champion_id", "champion", "platform", "wins", "games", _ratio(F.col("wins"), F.col("games")).alias("win_rate")
    )


def player_rows(matches: DataFrame, leaves: list[str], key: str = "puuid", match_columns=("seq",)) -> DataFrame:
    """Participant rows of real players keyed by ``key`` (``puuid`` or ``account_id``).

    Bot placeholders and null keys are left out before any shuffle, so the
    shared bot ids never form a hot key.
    """
    needed = list(dict.fromkeys([key, "puuid", *leaves]))
    parts = explode_participants(matches, needed, match_columns=match_columns)
    if key == "puuid":
        return parts.where(is_player_puuid(F.col("puuid")))
    return parts.where(F.col(key).isNotNull() & (F.col(key) != F.lit("0")))


def player_champion_win_rates(matches: DataFrame, champions: DataFrame, key: str = "puuid") -> DataFrame:
    """Per player and champion: wins, games and win rate."""
    parts = player_rows(matches, ["champion_id", "champion_name", "win"], key=key)
    agg = sum_by_name(parts, [key, "champion_id"], win_measures())
    named = attach_champion_names(agg, champions)
    return named.select(
        key, "champion_id", "champion", "wins", "games", _ratio(F.col("wins"), F.col("games")).alias("win_rate")
    )


def _kda_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("kills"), F.lit(0)).alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
        F.coalesce(F.sum("assists"), F.lit(0)).alias("assists"),
    ]


def _kda_columns() -> list[Column]:
    return [
        "games", "kills", "deaths", "assists",
        _ratio(F.col("kills"), F.col("games")).alias("avg_kills"),
        _ratio(F.col("deaths"), F.col("games")).alias("avg_deaths"),
        _ratio(F.col("assists"), F.col("games")).alias("avg_assists"),
        kda_of(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
    ]


def champion_kda(matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Per champion: games, summed and per-game kills, deaths, assists, and KDA as a ratio of sums."""
    parts = explode_participants(matches, ["champion_id", "champion_name", "kills", "deaths", "assists"])
    agg = sum_by_name(parts, ["champion_id"], _kda_measures())
    named = attach_champion_names(agg, champions)
    return named.select("champion_id", "champion", *_kda_columns())


def player_champion_kda(matches: DataFrame, key: str = "puuid") -> DataFrame:
    """Per player and champion: the measures of :func:`champion_kda`."""
    parts = player_rows(matches, ["champion_id", "kills", "deaths", "assists"], key=key)
    agg = parts.groupBy(key, "champion_id").agg(*_kda_measures())
    return agg.select(key, "champion_id", *_kda_columns())


def champion_best_damage(matches: DataFrame) -> DataFrame:
    """Per champion: games and the highest damage dealt to champions in one game."""
    parts = explode_participants(matches, ["champion_id", "damage"])
    return parts.groupBy("champion_id").agg(
        F.count(F.lit(1)).alias("games"), F.max("damage").alias("best_damage")
    )


def player_champion_best_damage(matches: DataFrame, key: str = "puuid") -> DataFrame:
    """Personal best damage per player and champion."""
    parts = player_rows(matches, ["champion_id", "damage"], key=key)
    return parts.groupBy(key, "champion_id").agg(
        F.count(F.lit(1)).alias("games"), F.max("damage").alias("best_damage")
    )


def all_players_champion_stats(matches: DataFrame) -> DataFrame:
    """Global (scope ``*``) and per-player champion measures from one scan and one shuffle.

    Each participant row is expanded to its scopes (``*`` and, for a real player,
    its puuid) before the partial aggregate, which is what grouping sets do.
    """
    parts = explode_participants(matches, ["puuid", "champion_id", "win", "kills", "deaths", "assists", "damage"])
    scopes = F.when(is_player_puuid(F.col("puuid")), F.array(F.lit("*"), F.col("puuid"))).otherwise(
        F.array(F.lit("*"))
    )
    agg = (
        parts.select(F.explode(scopes).alias("scope"), "champion_id", "win", "kills", "deaths", "assists", "damage")
        .groupBy("scope", "champion_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("win")).alias("wins"),
            F.coalesce(F.sum("kills"), F.lit(0)).alias("kills"),
            F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
            F.coalesce(F.sum("assists"), F.lit(0)).alias("assists"),
            F.max("damage").alias("best_damage"),
        )
    )
    return agg.select(
        "scope", "champion_id", "games", "wins", "kills", "deaths", "assists",
        kda_of(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"), "best_damage",
    )


def queue_group_champion_win_rates(matches: DataFrame, queues: DataFrame, champions: DataFrame) -> DataFrame:
    """Champion win rates per queue group, pre-aggregated per queue before the group lookup."""
    parts = explode_participants(matches, ["champion_id", "champion_name", "win"], match_columns=("queue",))
    per_queue = sum_by_name(parts, ["queue", "champion_id"], win_measures())
    groups = queues.where(F.col("queue_group").isNotNull()).select(
        F.col("queue_id").alias("queue"), "queue_group"
    )
    agg = (
        per_queue.join(groups, "queue")
        .groupBy("queue_group", "champion_id")
        .agg(F.sum("wins").alias("wins"), F.sum("games").alias("games"), F.min("stored_name").alias("stored_name"))
    )
    named = attach_champion_names(agg, champions)
    return named.select(
        "queue_group", "champion_id", "champion", "wins", "games", _ratio(F.col("wins"), F.col("games")).alias("win_rate")
    )


def match_relative_damage(matches: DataFrame) -> DataFrame:
    """Per participant: damage over the match's top damage on either team, and whether it is the top.

    The top is an array maximum taken before the explode, so no window or
    shuffle is needed.  A top of 0 or null gives a null ratio; every player
    tied with the top is top, and a null damage never is.
    """
    with_top = matches.select(
        "seq", "participants", F.array_max("participants.stats.totalDamageDealtToChampions").alias("top_damage")
    )
    parts = explode_participants(with_top, ["champion_id", "damage"], match_columns=("seq", "top_damage"))
    ratio = F.when(F.col("top_damage") > 0, _ratio(F.col("damage"), F.col("top_damage")))
    return parts.select(
        "seq", "slot", "champion_id", "damage", "top_damage", ratio.alias("ratio"),
        F.coalesce(F.col("damage") == F.col("top_damage"), F.lit(False)).alias("is_top"),
    )


def champion_damage_share(matches: DataFrame) -> DataFrame:
    """Per champion: games, games with the top damage, their share, and the mean of damage ratios."""
    rel = match_relative_damage(matches)
    agg = rel.groupBy("champion_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("is_top").alias("top_games"), F.avg("ratio").alias("avg_relative")
    )
    return agg.select(
        "champion_id", "games", "top_games", _ratio(F.col("top_games"), F.col("games")).alias("top_share"), "avg_relative"
    )


def player_name_history(matches: DataFrame) -> DataFrame:
    """Per player, every display name seen with games and first and last match start."""
    parts = player_rows(matches, ["summoner_name"], match_columns=("start",)).where(F.col("summoner_name").isNotNull())
    return parts.groupBy("puuid", "summoner_name").agg(
        F.count(F.lit(1)).alias("games"), F.min("start").alias("first_start"), F.max("start").alias("last_start")
    )


def duplicate_match_ids(matches: DataFrame) -> DataFrame:
    """Match ids held by two or more stored rows, with their platforms and arrival numbers."""
    agg = (
        matches.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("platform")).alias("platforms"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return agg.where(F.col("rows") >= 2)
