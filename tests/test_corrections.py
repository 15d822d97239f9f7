"""Figures that are corrected with the store equal a full recount, on made-up matches and on the given tables."""

import pytest
from builders import match, matches_df, participant

from matchlens.operators.corrections import champion_counts, matchup_counts
from matchlens.plans import repair


def found(df):
    return {tuple(r) for r in df.where("games > 0").collect()}


def check_recount(spark, folder):
    store = spark.read.parquet(f"{folder}/matches")
    assert found(spark.read.parquet(f"{folder}/champions")) == found(champion_counts(store))
    assert found(spark.read.parquet(f"{folder}/matchups")) == found(matchup_counts(store))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    two = lambda a, b, won, bots=False: [participant("p", a, 100, won, is_bot=bots), participant("q", b, 200, not won, is_bot=bots)]
    store = [
        match(1, two(1, 2, True)), match(2, two(1, 3, True), 9), match(3, two(4, None, True), 9, platform="X2"),
        match(4, two(5, 5, True, bots=True)), match(5, []), match(6, two(1, 2, None), 9),
    ]
    bodies = [match(0, two(2, 3, False), 9), match(0, two(2, 3, False), 9), match(0, two(7, 1, True), 1, platform="X2"), match(0, two(8, 8, True, bots=True), 50)]
    matches_df(spark, store).write.parquet(f"{folder}/matches.parquet")
    matches_df(spark, bodies).drop("seq").write.parquet(f"{folder}/payloads.parquet")
    return folder


def test_bodies_replace_and_add_and_bots_leave(spark, base, tmp_path):
    rows = {r.champion_id: tuple(r)[1:] for r in repair.corrected_champion_stats(spark, base, out=str(tmp_path / "new")).collect()}
    # Rows 2 and 6 get the body of id 9, a match of id 1 on X2 is new, and the bots' matches go.
    assert rows == {
        1: (3, 2, 2, 1, 0.5), 2: (2, 1, 3, 0, 0.0), 3: (1, 0, 2, 2, 1.0), 4: (1, 1, 1, 1, 1.0), 5: (2, 1, 0, 0, None),
        7: (0, 0, 1, 1, 1.0), None: (1, 0, 1, 0, 0.0),
    }
    check_recount(spark, str(tmp_path / "new"))
    assert {r.seq for r in spark.read.parquet(str(tmp_path / "new/matches")).collect()} == {1, 2, 3, 6, 7}


def test_a_second_run_goes_on_from_the_first(spark, base, tmp_path):
    first = str(tmp_path / "first")
    repair.corrected_champion_stats(spark, base, out=first)
    spark.read.parquet(f"{first}/matches").write.parquet(f"{first}/tables/matches.parquet")
    spark.read.parquet(f"{base}/payloads.parquet").write.parquet(f"{first}/tables/payloads.parquet")
    second = repair.corrected_champion_stats(spark, f"{first}/tables", figures=first, out=str(tmp_path / "second"))
    assert all(r.games == r.games_before and r.wins == r.wins_before for r in second.collect())
    check_recount(spark, str(tmp_path / "second"))


def test_figures_of_the_odd_tables(spark, data_root, tmp_path):
    repair.corrected_champion_stats(spark, f"{data_root}/odd", out=str(tmp_path / "odd"))
    check_recount(spark, str(tmp_path / "odd"))
