"""Report cells of a two-match example worked out by hand."""

from pyspark.sql import functions as F

from builders import worked_example
from matchlens.operators import coplayers, stats


def _tracked(spark, puuids):
    rows = [(i + 1, p, f"N{p}", "T", "R", None, None, None) for i, p in enumerate(puuids)]
    return spark.createDataFrame(
        rows,
        "id long, puuid string, name string, tagline string, region string, account_id string, summoner_id string, "
        "last_updated_match_id string",
    )


def _global(table):
    return {r["champion"]: r["global_avg"] for r in table.collect()}


def test_most_seen_for_a(spark):
    matches, _ = worked_example(spark)
    rows = coplayers.co_participants(matches, _tracked(spark, ["A"]))
    seen = {r["puuid"]: r for r in coplayers.most_seen(rows).collect()}
    assert (seen["A"]["games_played"], seen["A"]["wins_with"], seen["A"]["wins_against"]) == (2, "1 / 2 (50.000)", "-")
    assert (seen["B"]["games_played"], seen["B"]["wins_with"], seen["B"]["wins_against"]) == (2, "1 / 1 (100.000)", "0 / 1 (0.000)")
    assert (seen["C"]["wins_with"], seen["C"]["wins_against"]) == ("0 / 1 (0.000)", "1 / 1 (100.000)")
    assert (seen["D"]["games_played"], seen["D"]["wins_with"], seen["D"]["wins_against"]) == (1, "-", "1 / 1 (100.000)")
    assert "0" not in seen
    assert [r["rank"] for r in coplayers.most_seen(rows).orderBy("rank").collect()] == [1, 2, 3, 4]


def test_uncatalogued_champion_kept_in_win_rates(spark):
    matches, champions = worked_example(spark)
    rates = {r["champion_id"]: r for r in stats.champion_win_rates(matches, champions).collect()}
    assert (rates[900]["wins"], rates[900]["games"]) == (1, 1)


def test_matchup_symmetry(spark):
    matches, _ = worked_example(spark)
    from matchlens.operators.matchups import matchup_win_rates

    rates = {(r["champion_id"], r["opponent_champion_id"]): r for r in matchup_win_rates(matches).collect()}
    for (a, b), r in rates.items():
        back = rates[(b, a)]
        assert r["games"] == back["games"] == r["wins"] + back["wins"]


def test_player_totals_within_global(spark):
    matches, _ = worked_example(spark)
    out = stats.all_players_champion_stats(matches)
    glob = {r["champion_id"]: r for r in out.where(F.col("scope") == "*").collect()}
    for r in out.where(F.col("scope") != "*").collect():
        assert r["games"] <= glob[r["champion_id"]]["games"] and r["wins"] <= glob[r["champion_id"]]["wins"]
