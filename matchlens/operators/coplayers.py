"""Who a tracked player plays with and against.

For every anchor (tracked player) and every stored row holding its puuid, the
anchor's side is the side of its first slot, and every counted participant of
that row (the anchor included) becomes one co-participant row.  The roster is
joined to each match's distinct puuids, then the counted participants are
exploded from the same match row, so the only shuffle is the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.predicates import BOT_PUUIDS, is_player_puuid
from matchlens.functions.text import rate_cell
from matchlens.operators.matchups import indexed_participants

_CO_LEAVES = {
    "puuid": "puuid",
    "summoner_name": "summonerName",
    "side": "side",
    "is_bot": "isBot",
    "win": "stats.win",
}


def co_participants(matches: DataFrame, anchors: DataFrame) -> DataFrame:
    """One row per (anchor id, stored row, slot) of every counted participant of the anchor's matches.

    Counted: not flagged a bot and with a real puuid.  ``same_team`` compares
    the participant's side with the anchor's.
    """
    arr = indexed_participants(matches, _CO_LEAVES)
    per_match = matches.select("seq", arr.alias("_all"))
    present = per_match.select("seq", "_all", F.explode(F.array_distinct(F.col("_all.puuid"))).alias("_puuid"))
    # The placeholders that all bots share would meet in one task of the join.
    present = present.where(is_player_puuid(F.col("_puuid")))
    roster = anchors.select(F.col("id").alias("anchor_id"), F.col("puuid").alias("_anchor_puuid"))
    hit = present.join(roster, F.col("_puuid") == F.col("_anchor_puuid"))
    anchor_side = F.get(F.filter("_all", lambda x: x["puuid"] == F.col("_anchor_puuid")), 0)["side"]
    counted = F.filter(
        "_all",
        lambda x: ~F.coalesce(x["is_bot"], F.lit(False)) & x["puuid"].isNotNull() & ~x["puuid"].isin(*BOT_PUUIDS),
    )
    rows = hit.select("anchor_id", "seq", anchor_side.alias("_anchor_side"), F.explode(counted).alias("p"))
    return rows.select(
        "anchor_id",
        "seq",
        F.col("p.slot").alias("slot"),
        F.col("p.puuid").alias("puuid"),
        F.col("p.summoner_name").alias("summoner_name"),
        (F.col("p.side") == F.col("_anchor_side")).alias("same_team"),
        F.col("p.win").alias("win"),
    )


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("same_team")).alias("games_with"),
        F.count_if(F.col("same_team") & F.col("win")).alias("wins_with"),
        F.count_if(~F.coalesce(F.col("same_team"), F.lit(False)) & ~F.coalesce(F.col("win"), F.lit(False))).alias(
            "wins_against"
        ),
    ]


def _names() -> list[Column]:
    named = F.when(F.col("summoner_name").isNotNull(), F.struct("seq", "slot", "summoner_name"))
    return [
        F.min(named)["summoner_name"].alias("first_name"),
        F.array_join(F.array_sort(F.collect_set("summoner_name")), ",").alias("all_names"),
    ]


def co_player_stats(co_rows: DataFrame) -> DataFrame:
    """Per anchor and co-player: games together, as teammates and as opponents, with wins and rates.

    A win against means the co-player did not win.
    """
    games_against = F.col("games") - F.col("games_with")
    return co_rows.groupBy("anchor_id", "puuid").agg(*_counts()).select(
        "anchor_id", "puuid", "games", "games_with", "wins_with",
        games_against.alias("games_against"),
        "wins_against",
        F.when(F.col("games_with") > 0, F.col("wins_with") / F.col("games_with")).alias("rate_with"),
        F.when(games_against > 0, F.col("wins_against") / games_against).alias("rate_against"),
    )


def co_player_names(co_rows: DataFrame) -> DataFrame:
    """Per anchor and co-player: the first name seen (by stored row, then slot) and all distinct names."""
    return co_rows.groupBy("anchor_id", "puuid").agg(*_names())


def most_seen(co_rows: DataFrame, n: int = 50, all_names: bool = False) -> DataFrame:
    """Per anchor, the top ``n`` co-players by games (ties by puuid), as report cells.

    ``n = 0`` keeps every co-player.  The rank filter directly follows the
    window, which lets Spark cut each partition to the top ``n`` per anchor
    before the shuffle, so a hot anchor never moves more than ``n`` rows per
    partition.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    # Counts and names come from one aggregate, so the matches are read once.
    seen = co_rows.groupBy("anchor_id", "puuid").agg(*_counts(), *_names())
    ranked = seen.withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("games"), F.asc("puuid")))
    )
    if n:
        ranked = ranked.where(F.col("rank") <= n)
    summoner = F.col("all_names") if all_names else F.col("first_name")
    return ranked.select(
        "anchor_id",
        F.col("rank").cast("int").alias("rank"),
        "puuid",
        summoner.alias("summoner"),
        F.col("games").alias("games_played"),
        rate_cell(F.col("wins_with"), F.col("games_with")).alias("wins_with"),
        rate_cell(F.col("wins_against"), F.col("games") - F.col("games_with")).alias("wins_against"),
    )
