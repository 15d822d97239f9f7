"""Moving roster and store to new ids, in one run or in two, on a small made-up store."""

import pytest
from builders import match, matches_df, participant
from pyspark.sql import functions as F

from matchlens.operators.repair import rekey_matches, rekey_summary
from matchlens.operators.roster import rekey_tracked
from matchlens.plans import repair
from matchlens.tables import read_table

DIRECTORY = "puuid string, account_id string, summoner_id string, name string, tagline string, region string"
TRACKED = (
    "id long, puuid string, name string, tagline string, region string, account_id string, summoner_id string, "
    "last_updated_match_id string"
)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Platform X1 serves the regions R1 and R2; Ann is in one of them, Bob in both, Cy in another platform's."""
    old = lambda name: participant(f"old-{name}", 1, 100, True, name=name, account="old")
    matches = matches_df(spark, [
        match(1, [old("Ann"), old("Bob"), old("Dan")], 10),
        match(2, [old("Ann")], 20),
        match(3, [old("Cy"), old("Ann")], 10, platform="X2"),
        match(4, [], 40),
        match(5, [old("Dan")], 50, platform=None),
    ]).withColumn("continent", F.when(F.col("platform") == "X2", "FAR").otherwise("NEAR"))
    fresh = matches_df(spark, [match(0, [participant("new", 7, 200, False)], 20)]).drop("seq")
    fresh = fresh.withColumn("participants", F.transform("participants", lambda p: p.withField("matchHistoryUri", F.lit("a link"))))
    directory = [
        ("n1", "a1", "s1", "Ann", "t", "R2"), ("n2", "a2", "s2", "Bob", "t", "R1"), ("n3", "a3", "s3", "Bob", "t", "R2"),
        ("n4", "a4", None, "Cy", "t", "R3"),
    ]
    tracked = [
        (1, "o1", "Ann", "t", "R2", None, None, "77"), (2, "o2", "Ann", "u", "R2", None, None, None),
        (3, "o3", "Dan", "t", "R1", "a", "s", None), (4, "o4", "Cy", "t", "R3", None, None, "5"),
    ]
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "matches": matches,
        "payloads": fresh.unionByName(fresh),
        "directory": spark.createDataFrame(directory, DIRECTORY),
        "platforms": spark.createDataFrame([("R1", "X1", "NEAR"), ("R2", "X1", "NEAR"), ("R3", "X2", "FAR")], "region string, platform string, continent string"),
        "tracked": spark.createDataFrame(tracked, TRACKED),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


WHOLE = {(1, 10, "remapped", 1, 2), (2, 20, "renewed", 0, 0), (3, 10, "remapped", 1, 1), (4, 40, "remapped", 0, 0), (5, 50, "remapped", 0, 1)}


def rows(df):
    return sorted((repr(r) for r in df.select(*sorted(df.columns)).collect()))


def test_outcomes_and_new_ids(spark, base, tmp_path):
    assert {tuple(r) for r in repair.rekey_matches(spark, base, str(tmp_path / "store")).collect()} == WHOLE
    store = {r["seq"]: r for r in spark.read.parquet(str(tmp_path / "store")).collect()}
    ids = lambda seq: [(p["accountId"], p["summonerId"], p["puuid"]) for p in store[seq]["participants"]]
    assert ids(1) == [("a1", "s1", "old-Ann"), ("old", None, "old-Bob"), ("old", None, "old-Dan")]
    assert ids(2) == [(None, None, "new")] and "matchHistoryUri" not in store[2]["participants"][0]
    assert ids(3)[0] == ("a4", None, "old-Cy")
    assert {seq: r["partial_migration"] for seq, r in store.items()} == {1: True, 2: False, 3: True, 4: True, 5: True}


def test_roster_keeps_cursors_and_one_row_per_player(spark, base):
    found = {r["id"]: (r["puuid"], r["account_id"], r["last_updated_match_id"]) for r in repair.rekey_tracked(spark, base).collect()}
    assert found == {1: ("n1", "a1", "77"), 3: ("o3", "a", None), 4: ("n4", "a4", "5")}


def test_counters(spark, base):
    assert tuple(repair.update_api_key(spark, base).first()) == (0, 1, 2, 4)


def test_a_broken_run_and_its_resumption_equal_one_run(spark, base, tmp_path):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    assert {tuple(r) for r in repair.resume_api_key_update(spark, base, whole).collect()} == WHOLE

    table = lambda name: read_table(spark, base, name)
    near = table("matches").where("seq in (2, 4)")
    rekey_matches(near, table("payloads"), table("directory"), table("platforms"))[0].write.parquet(f"{parts}/matches")
    rekey_tracked(table("tracked").where("id = 1"), table("directory")).write.parquet(f"{parts}/tracked")
    resumed = repair.resume_api_key_update(spark, base, parts)
    assert {r["seq"] for r in resumed.collect() if r["outcome"] == "staged"} == {2, 4}
    assert tuple(rekey_summary(resumed).first()) == (2, 0, 2, 4)
    for name in ("matches", "tracked"):
        assert rows(spark.read.parquet(f"{parts}/{name}")) == rows(spark.read.parquet(f"{whole}/{name}"))


def test_rows_with_a_staged_id_are_skipped_on_every_platform(spark, base, tmp_path):
    table = lambda name: read_table(spark, base, name)
    first = table("matches").where("seq = 1")
    _, outcomes = rekey_matches(table("matches"), table("payloads"), table("directory"), table("platforms"), first)
    assert {r["seq"]: r["outcome"] for r in outcomes.collect()} == {1: "staged", 2: "renewed", 3: "staged", 4: "remapped", 5: "remapped"}
