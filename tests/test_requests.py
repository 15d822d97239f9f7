"""Requests with filters, reports for any players, grids of live games and the update, worked out by hand."""

from builders import match, matches_df, participant
from matchlens.operators import ingest
from matchlens.plans import ingest as updates

PLAYERS = "puuid string, name string, tagline string, region string"
LINEUPS = "game_id long, side long, summoner_name string, champion_id long"
ROSTER = (
    "id long, puuid string, name string, tagline string, region string, account_id string, summoner_id string, "
    "last_updated_match_id string"
)


def _documents(table):
    return {r.scope: {name: tuple(f) for name, f in r.per_champ.items()} for r in table.collect()}


def test_second_update_adds_nothing(spark, tmp_path):
    store, roster = str(tmp_path / "store"), str(tmp_path / "roster")
    payloads = matches_df(spark, [match(0, [participant("P", 1, 100, True)], match_id=i) for i in (10, 11, 11, 12)]).drop("seq")
    matches_df(spark, [match(5, [], match_id=10)]).write.parquet(store)
    spark.createDataFrame([(1, "P", "p", None, "R", None, None, None)], ROSTER).write.parquet(roster)
    history = spark.createDataFrame(
        [(1, "P", place, "X1", i) for place, i in enumerate((13, 12, 11, 10))],
        "snapshot long, puuid string, position int, platform string, match_id long",
    )
    first = updates.run_update(spark, store, roster, history, payloads, str(tmp_path / "next"))
    assert first["added"] == 2
    assert [tuple(r) for r in first["summary"].collect()] == [(1, 4, 1, 2)]
    assert [tuple(r) for r in first["unavailable"].collect()] == [(1, 13)]
    stored = {r.id: (r.seq, len(r.participants)) for r in spark.read.parquet(store).collect()}
    assert stored == {10: (5, 0), 12: (6, 1), 11: (7, 1)}
    # From the old roster, as after a crash before the new one was written.
    assert updates.run_update(spark, store, roster, history, payloads, str(tmp_path / "again"))["added"] == 0
    last = updates.run_update(spark, store, str(tmp_path / "next"), history, payloads, str(tmp_path / "last"))
    assert last["added"] == 0 and last["summary"].count() == 0


def test_numbers_follow_the_order_over_partitions(spark):
    rows = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS at")
    numbered = ingest.number_rows(rows, ["at"], 100)
    assert numbered.where("seq = at + 100").count() == 5000
