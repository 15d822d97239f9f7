"""Edge cases of filters, cursors, ingestion, roster changes and relative damage."""

import json

from pyspark.sql import functions as F

from builders import match, matches_df, participant
from matchlens.operators import filters, ingest, roster, stats

ROSTER = (
    "id long, puuid string, name string, tagline string, region string, account_id string, summoner_id string, "
    "last_updated_match_id string"
)
HISTORY = "snapshot long, puuid string, position int, platform string, match_id long"


def test_start_range_is_inclusive_and_creation_dates_strict(spark):
    midnight = filters.midnight_epoch("2024-03-01")
    rows = [match(1, [], start=midnight, creation=midnight), match(2, [], start=midnight + 1, creation=midnight + 1)]
    df = matches_df(spark, rows)
    assert {r.seq for r in filters.filter_start_range(df, after=midnight).collect()} == {1, 2}
    assert {r.seq for r in filters.filter_creation_dates(df, after="2024-03-01").collect()} == {2}
    assert filters.filter_creation_dates(df).count() == 2


def test_unknown_queue_alias_fails(spark):
    queues = spark.createDataFrame([(450, "aram"), (420, "ranked")], "queue_id long, queue_group string")
    df = matches_df(spark, [match(1, [], queue=450), match(2, [], queue=420), match(3, [], queue=None)])
    assert {r.seq for r in filters.filter_queue_groups(df, queues, "ARAM").collect()} == {1}
    assert filters.filter_queue_groups(df, queues, "").count() == 3
    try:
        filters.filter_queue_groups(df, queues, "aram, ranked")
        raise AssertionError("an alias with a space must be refused")
    except filters.UnknownQueueGroupError:
        pass


def _roster(spark, cursors):
    return spark.createDataFrame(
        [(i + 1, f"P{i}", f"N{i}", None, "R", None, None, c) for i, c in enumerate(cursors)], ROSTER
    )


def test_cursor_stops_on_equality(spark):
    cursors = ["8", "9", None, "5"]
    tracked = _roster(spark, cursors)
    history = spark.createDataFrame(
        [(1, f"P{i}", pos, "X1", mid) for i in range(4) for pos, mid in enumerate([9, 8, 7])], HISTORY
    )
    pending = ingest.pending_history(tracked, history)
    got = {}
    for r in pending.collect():
        got.setdefault(r.tracked_id, set()).add(r.match_id)
    assert got == {1: {9}, 3: {9, 8, 7}, 4: {9, 8, 7}}
    moved = {r.id: r.last_updated_match_id for r in ingest.advance_cursors(tracked, pending).collect()}
    assert moved == {1: "9", 2: "9", 3: "9", 4: "9"}
    again = ingest.advance_cursors(ingest.advance_cursors(tracked, pending), ingest.pending_history(
        ingest.advance_cursors(tracked, pending), history))
    assert {r.id: r.last_updated_match_id for r in again.collect()} == moved


def test_replay_equals_one_by_one(spark):
    tracked = _roster(spark, ["5"])
    history = spark.createDataFrame(
        [(1, "P0", 0, "X1", 7), (1, "P0", 1, "X1", 5), (2, "P0", 0, "X1", 9), (2, "P0", 1, "X1", 7), (2, "P0", 2, "X1", 5)],
        HISTORY,
    )
    pending = {(r.snapshot, r.match_id) for r in ingest.replay_pending(tracked, history).collect()}
    assert pending == {(1, 7), (2, 9)}
    assert ingest.replay_cursors(tracked, history).first().last_updated_match_id == "9"


def test_shared_new_match_credited_to_lower_id_and_unavailable_reported(spark):
    tracked = spark.createDataFrame(
        [(2, "Q", "q", None, "R", None, None, None), (1, "P", "p", None, "R", None, None, None)], ROSTER
    )
    history = spark.createDataFrame(
        [(1, "P", 0, "X1", 11), (1, "P", 1, "X1", 10), (1, "Q", 0, "X1", 10), (1, "Q", 0, "X1", 10)], HISTORY
    )
    store = matches_df(spark, [match(1, [], match_id=3)])
    payloads = matches_df(spark, [match(0, [], match_id=10), match(0, [], match_id=10)]).drop("seq")
    pending = ingest.pending_history(tracked, history)
    new, unavailable = ingest.new_stored_keys(pending, payloads, store)
    assert [(r.id, r.tracked_id) for r in new.collect()] == [(10, 1)]
    assert [(r.tracked_id, r.match_id) for r in unavailable.collect()] == [(1, 11)]
    summary = {r.tracked_id: (r.pending, r.unavailable, r.inserted) for r in ingest.ingest_summary(pending, unavailable, new).collect()}
    assert summary == {1: (2, 1, 1), 2: (1, 0, 0)}
    cursor = {r.id: r.last_updated_match_id for r in ingest.advance_cursors(tracked, pending).collect()}
    assert cursor == {1: "11", 2: "10"}
    stored_twice = store.unionByName(ingest.new_rows_for_store(new, payloads, 2).select(*store.columns))
    new_again, _ = ingest.new_stored_keys(pending, payloads, stored_twice)
    assert new_again.count() == 0


def test_same_key_twice_keeps_lower_seq(spark):
    incoming = matches_df(spark, [match(5, [], match_id=7), match(4, [], match_id=7)])
    store = matches_df(spark, [match(1, [], match_id=3)])
    kept = ingest.append_unique_matches(store, incoming)
    assert [r.seq for r in kept.collect()] == [4]


def test_untrack_by_puuid_and_by_name_take_turns(spark):
    rows = [(1, "P", "one"), (2, "P", "two"), (3, "Q", "two"), (4, "P", "three"), (5, "R", "four")]
    tracked = spark.createDataFrame([(i, p, n, None, "X", None, None, None) for i, p, n in rows], ROSTER)
    directory = spark.createDataFrame(
        [("P", "now", None), ("gone", "left", None)], "puuid string, name string, tagline string"
    ).selectExpr("*", "'X' AS region", "'' AS account_id", "'' AS summoner_id")
    names = ["now", "two", "now", "two", "now", "left"]
    requests = spark.createDataFrame(
        [(i, "untrack", n, None, "X") for i, n in enumerate(names)], "seq long, action string, name string, tagline string, region string"
    )
    left, statuses = roster.untrack_players(tracked, requests, directory)
    # A puuid tracked three times loses a row per request, and a name passes over rows that went before.
    assert {r.seq: r.removed_id for r in statuses.collect()} == {0: 1, 1: 2, 2: 4, 3: 3, 4: None, 5: None}
    assert [r.id for r in left.collect()] == [5]


def test_refreshed_roster_and_missing_players(spark):
    tracked = spark.createDataFrame([(1, "A", "old", None, "Y", None, None, "5"), (2, "Z", "z", None, "Y", None, None, None)], ROSTER)
    directory = spark.createDataFrame([("A", "new", "t", "X", "a", "s")], "puuid string, name string, tagline string, region string, account_id string, summoner_id string")
    roster_, missing = roster.refresh_tracked(tracked, directory)
    assert {tuple(r) for r in roster_.collect()} == {(1, "A", "new", "t", "X", "a", "s", "5"), (2, "Z", "z", None, "Y", None, None, None)}
    assert [r.id for r in missing.collect()] == [2]


def test_untrack_by_name_takes_lowest_id_then_next(spark):
    tracked = spark.createDataFrame(
        [(1, "P1", "same", None, "R", None, None, None), (2, "P2", "same", None, "R", None, None, None),
         (3, "P3", "other", None, "R", None, None, None)],
        ROSTER,
    )
    directory = spark.createDataFrame([("P3", None, None, "other", "T", "R")],
                                      "puuid string, account_id string, summoner_id string, name string, tagline string, region string")
    requests = spark.createDataFrame(
        [(1, "untrack", "same", None, "R"), (2, "untrack", "other", None, "R"), (3, "untrack", "other", None, "R"),
         (4, "untrack", "same", None, "R"), (5, "untrack", "same", None, "R")],
        "seq long, action string, name string, tagline string, region string",
    )
    left, statuses = roster.untrack_players(tracked, requests, directory)
    assert left.count() == 0
    st = {r.seq: (r.removed_id, r.status) for r in statuses.collect()}
    assert st == {1: (1, "removed"), 2: (3, "removed"), 3: (None, "not_tracked"), 4: (2, "removed"), 5: (None, "not_tracked")}


def test_track_assigns_ids_after_largest(spark):
    tracked = _roster(spark, [None])
    directory = spark.createDataFrame(
        [("N1", "a", "s", "new", "T", "R"), ("P0", "a0", "s0", "N0", None, "R"), ("X", None, None, "twin", "T", "R"),
         ("Y", None, None, "twin", "T", "R")],
        "puuid string, account_id string, summoner_id string, name string, tagline string, region string",
    )
    requests = spark.createDataFrame(
        [(1, "track", "new", None, "R"), (2, "track", "new", "T", "R"), (3, "track", "N0", None, "R"),
         (4, "track", "twin", None, "R"), (5, "track", "", None, "R"), (6, "track", "ghost", None, "R")],
        "seq long, action string, name string, tagline string, region string",
    )
    nxt, statuses = roster.track_players(tracked, requests, directory)
    assert {r.seq: r.status for r in statuses.collect()} == {
        1: "added", 2: "already_tracked", 3: "already_tracked", 4: "ambiguous", 5: "empty", 6: "not_found"
    }
    assert {(r.id, r.puuid) for r in nxt.collect()} == {(1, "P0"), (2, "N1")}


def test_zero_damage_match_ties_everyone(spark):
    df = matches_df(spark, [match(1, [participant("A", 1, 100, True, damage=0), participant("B", 2, 200, False, damage=0),
                                      participant("C", 3, 200, False, damage=None)])])
    rows = {r.slot: r for r in stats.match_relative_damage(df).collect()}
    assert [rows[i].ratio for i in range(3)] == [None, None, None]
    assert [rows[i].is_top for i in range(3)] == [True, True, False]


def test_export_round_trip(spark, data_root):
    from matchlens.sources.export import export_documents
    from matchlens.sources.matches import MATCHES, scan_matches

    stored = scan_matches(spark, f"{data_root}/odd/matches.parquet")
    docs = export_documents(stored)
    body = MATCHES.fields[1:]
    from pyspark.sql import types as T

    back = docs.select("seq", F.from_json("doc", T.StructType(body)).alias("b")).select("seq", "b.*")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    sample = json.loads(docs.first().doc)
    assert "seq" not in sample and "participants" in sample
