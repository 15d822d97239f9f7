"""Head-to-head pairs of participants and the matchup measures built on them.

Pairs are generated inside each match row (explode, then explode the filtered
opponents), so pair generation needs no join and no shuffle; the only shuffle
is the final partial-then-final aggregate on the champion pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIR_LEAVES = {
    "champion_id": "championId",
    "side": "side",
    "win": "stats.win",
}


def indexed_participants(matches: DataFrame, leaves: dict[str, str]) -> F.Column:
    """The participant array narrowed to ``leaves``, each element carrying its 0-based ``slot``."""
    zipped = F.arrays_zip(*[F.col(f"participants.{path}").alias(name) for name, path in leaves.items()])
    return F.transform(zipped, lambda x, i: F.struct(i.alias("slot"), *[x[n].alias(n) for n in leaves]))


def _pairs(matches: DataFrame, extra_match_columns=()) -> DataFrame:
    arr = indexed_participants(matches, _PAIR_LEAVES)
    me = matches.select("seq", *extra_match_columns, F.explode(arr.alias("_a")).alias("me"), arr.alias("_all"))
    me = me.where(F.col("me.side").isNotNull())
    opponents = F.filter("_all", lambda o: o["side"].isNotNull() & (o["side"] != F.col("me.side")))
    return me.select("seq", *extra_match_columns, "me", F.explode(opponents).alias("opp"))


def opponent_pairs(matches: DataFrame) -> DataFrame:
    """Every ordered pair of participants on different non-null sides of one stored row."""
    return _pairs(matches).select(
        "seq",
        F.col("me.slot").alias("slot"),
        F.col("opp.slot").alias("opponent_slot"),
        F.col("me.champion_id").alias("champion_id"),
        F.col("opp.champion_id").alias("opponent_champion_id"),
        F.col("me.win").alias("win"),
    )


def matchup_win_rates(matches: DataFrame) -> DataFrame:
    """Per (champion, opposing champion): pairs, wins of the first, and its rate.

    A mirror pairing counts twice, once from each side.
    """
    pairs = opponent_pairs(matches)
    agg = pairs.groupBy("champion_id", "opponent_champion_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")
    )
    return agg.select(
        "champion_id", "opponent_champion_id", "games", "wins",
        (F.col("wins").cast("double") / F.col("games").cast("double")).alias("win_rate"),
    )


def player_matchup_win_rates(matches: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per tracked player: per own champion and opposing champion, pairs and wins.

    The roster is joined on the first participant's puuid before the opponents
    are generated, so only the roster's rows are expanded into pairs.
    """
    arr = indexed_participants(matches, {**_PAIR_LEAVES, "puuid": "puuid"})
    me = matches.select("seq", F.explode(arr).alias("me"), arr.alias("_all")).where(F.col("me.side").isNotNull())
    roster = tracked.select(F.col("id").alias("tracked_id"), F.col("puuid").alias("_puuid"))
    mine = me.join(roster, F.col("me.puuid") == F.col("_puuid"))
    opponents = F.filter("_all", lambda o: o["side"].isNotNull() & (o["side"] != F.col("me.side")))
    pairs = mine.select("tracked_id", "me", F.explode(opponents).alias("opp"))
    agg = pairs.groupBy(
        "tracked_id", F.col("me.champion_id").alias("champion_id"), F.col("opp.champion_id").alias("opponent_champion_id")
    ).agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("me.win")).alias("wins"))
    return agg.select(
        "tracked_id", "champion_id", "opponent_champion_id", "games", "wins",
        (F.col("wins").cast("double") / F.col("games").cast("double")).alias("win_rate"),
    )
