"""How results change over time: champions by month, players by streak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.predicates import is_bot_flag
from matchlens.operators.facts import explode_participants
from matchlens.operators.stats import player_rows, win_measures

DAY = 86_400
# Games of a player are put in order within such spans of time.
STREAK_SPAN = 30 * DAY


def champion_monthly_trend(matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Per UTC month of the start time and champion: games, wins, rate, share of all picks and change of the rate.

    Matches without a start time are left out.  ``win_rate_change`` is null if the champion had no games in the
    calendar month before.  Participants without a champion count only towards the month's picks.
    """
    parts = explode_participants(matches.where(F.col("start").isNotNull()), ["champion_id", "win"], match_columns=("start",))
    day = F.date_from_unix_date(F.floor(F.col("start") / DAY).cast("int"))
    months = parts.groupBy(F.trunc(day, "month").alias("month"), "champion_id").agg(*win_measures())
    # The windows see one row per month and champion.
    picks = F.sum("games").over(Window.partitionBy("month"))
    rate = F.col("wins").cast("double") / F.col("games").cast("double")
    months = months.withColumns({"pick_share": F.col("games") / picks, "win_rate": rate}).where(F.col("champion_id").isNotNull())
    earlier = Window.partitionBy("champion_id").orderBy("month")
    adjacent = F.lag("month").over(earlier) == F.add_months("month", -1)
    months = months.withColumn("win_rate_change", F.when(adjacent, F.col("win_rate") - F.lag("win_rate").over(earlier)))
    names = champions.select("champion_id", F.col("name").alias("champion"))
    return months.join(names, "champion_id", "left").select(
        "month", "champion_id", "champion", "games", "wins", "win_rate", "pick_share", "win_rate_change"
    )


def player_streaks(matches: DataFrame) -> DataFrame:
    """Per player: games, longest winning and losing streak, and the current one (negative while losing).

    Games are ordered by start time, then id; one stored twice counts once, and one without a start time or a result
    not at all.  Runs of equal results are found within spans of time first.  Only the first and last run of a span
    can go on in another, so a player with very many games needs no window over all of them.
    """
    rows = player_rows(matches, ["is_bot", "win"], match_columns=("seq", "id", "start"))
    rows = rows.where(~is_bot_flag(F.col("is_bot")) & F.col("start").isNotNull() & F.col("win").isNotNull())
    games = rows.groupBy("puuid", "id").agg(F.min(F.struct("seq", "slot", "start", "win")).alias("game"))
    games = games.select("puuid", "id", "game.start", "game.win", F.floor(F.col("game.start") / STREAK_SPAN).alias("span"))

    in_span = Window.partitionBy("puuid", "span").orderBy("start", "id")
    turns = games.withColumn("turn", (F.lag("win").over(in_span) != F.col("win")).cast("int"))
    runs = turns.withColumn("run", F.coalesce(F.sum("turn").over(in_span), F.lit(0)))
    runs = runs.groupBy("puuid", "span", "run").agg(F.first("win").alias("win"), F.count(F.lit(1)).alias("length"))
    run = F.struct("run", "win", "length")
    spans = runs.groupBy("puuid", "span").agg(
        F.sum("length").alias("games"),
        F.max(F.when(F.col("win"), F.col("length"))).alias("wins"),
        F.max(F.when(~F.col("win"), F.col("length"))).alias("losses"),
        F.array_distinct(F.array(F.min(run), F.max(run))).alias("edges"),
    )

    edges = spans.select("puuid", "span", "games", "wins", "losses", F.explode("edges").alias("edge")).select("*", "edge.*")
    over_spans = Window.partitionBy("puuid").orderBy("span", "run")
    # Two runs of one span are always two streaks.
    breaks = (F.lag("win").over(over_spans) != F.col("win")) | (F.lag("span").over(over_spans) == F.col("span"))
    edges = edges.withColumn("breaks", breaks.cast("int"))
    edges = edges.withColumn("streak", F.coalesce(F.sum("breaks").over(over_spans), F.lit(0)))
    streaks = edges.groupBy("puuid", "streak").agg(
        F.first("win").alias("win"), F.sum("length").alias("length"), F.max("wins").alias("wins"), F.max("losses").alias("losses"),
        F.sum(F.when(F.col("run") == 0, F.col("games"))).alias("games"),
    )
    won, lost = F.when(F.col("win"), F.col("length")), F.when(~F.col("win"), F.col("length"))
    return streaks.groupBy("puuid").agg(
        F.sum("games").alias("games"),
        F.coalesce(F.max(F.greatest("wins", won)), F.lit(0)).alias("longest_wins"),
        F.coalesce(F.max(F.greatest("losses", lost)), F.lit(0)).alias("longest_losses"),
        F.max(F.struct("streak", F.coalesce(won, -F.col("length")).alias("signed")))["signed"].alias("current_streak"),
    )
