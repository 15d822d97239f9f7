"""Player identities, careers and forecasts against plain Python, on made-up rows and on the odd tables."""

import math

import pytest
from builders import match, matches_df, participant

from matchlens.operators.forecast import champion_weights, win_chances
from matchlens.operators.identities import player_careers, player_identities
from matchlens.plans import players
from matchlens.tables import read_table

PLAYER = "puuid string, account_id string, summoner_id string"


def grouped(rows):
    """Union-find over rows of (puuid, account id, summoner id)."""
    root = {}

    def find(node):
        root.setdefault(node, node)
        while root[node] != node:
            node = root[node]
        return node

    for row in rows:
        nodes = [(kind, value) for kind, value in zip(("puuid", "account", "summoner"), row, strict=True) if value not in (None, "", "0", "A_BOT")]
        for node in nodes:
            a, b = sorted((find(nodes[0]), find(node)), key=":".join)
            root[b] = a
    people = {node: find(node) for node in root}
    sizes = list(people.values())
    return sorted((*node, ":".join(person), sizes.count(person)) for node, person in people.items())


def with_ids(player, account, summoner, champion=1, win=True, **stats):
    return participant(player, champion, 100, win, account=account, **stats) | {"summonerId": summoner}


def people(spark):
    matches = matches_df(spark, [
        match(1, [with_ids("p1", "a1", None, kills=3, deaths=1), with_ids("0", "0", "A_BOT"), with_ids(None, "a2", "s2", win=None, damage=7)]),
        match(2, [with_ids(None, "a1", "s1", kills=1, deaths=1, damage=9), with_ids("A_BOT", "0", "0"), with_ids("", None, "")]),
        match(3, [with_ids("p2", None, "s1", kills=2), with_ids("x", "x", "x", champion=None)]),
    ])
    directory = spark.createDataFrame([("p3", None, "s2"), ("p4", "", None)], PLAYER)
    return matches, directory, spark.createDataFrame([("p2", "a9", None), ("p2", "a9", None)], PLAYER)


def test_ids_join_over_any_number_of_steps(spark):
    found = sorted(tuple(r) for r in player_identities(*people(spark)).collect())
    assert ("puuid", "p1", "account:a1", 5) in found and ("account", "a9", "account:a1", 5) in found
    assert ("summoner", "s2", "account:a2", 3) in found and ("puuid", "p4", "puuid:p4", 1) in found
    assert not any(id_ in ("0", "A_BOT", "") for _, id_, _, _ in found)
    assert len(found) == 5 + 3 + 1 + 3


def test_identities_equal_union_find(spark, data_root):
    base = f"{data_root}/odd"
    rows = [
        (p["puuid"], p["accountId"], p["summonerId"])
        for r in read_table(spark, base, "matches").select("participants").collect()
        for p in r["participants"] or ()
    ]
    for table in ("directory", "tracked"):
        rows += [tuple(r) for r in read_table(spark, base, table).select("puuid", "account_id", "summoner_id").collect()]
    assert sorted(tuple(r) for r in players.player_identities(spark, base).collect()) == grouped(rows)


def test_careers_include_games_under_old_ids(spark):
    matches, directory, tracked = people(spark)
    rows = player_careers(matches, player_identities(matches, directory, tracked), tracked).collect()
    # Matches 1 and 2 know the player of p2 only by other ids.
    assert [tuple(r) for r in rows] == [("p2", 1, 3, 3, 3.0, 9, 2)]


@pytest.fixture(scope="module")
def history(spark):
    sides = [((1, 2), (3, 3), True), ((1, 4), (2, 3), True), ((3, 2), (1, None), False), ((4, 4), (1, 3), False), ((2,), (4,), None)]
    rows = []
    for seq, (first, second, won) in enumerate(sides):
        row = match(seq, [participant("p", c, 100, won) for c in first] + [participant("q", c, 200, won) for c in second])
        row["teams"] = [{"side": 200, "win": None}, {"side": 100, "win": won}]
        rows.append(row)
    return matches_df(spark, rows), [s for s in sides if s[2] is not None]


def chance(weights, first, second):
    return 1 / (1 + math.exp(sum(weights.get(c, 0) for c in second) - sum(weights.get(c, 0) for c in first)))


def test_weights_are_where_the_gradient_is_zero(spark, history):
    matches, sides = history
    weights = {r.champion_id: r.weight for r in champion_weights(matches).collect()}
    assert set(weights) == {1, 2, 3, 4}
    for champion, weight in weights.items():
        lead = lambda first, second: first.count(champion) - second.count(champion)
        slope = sum(lead(a, b) * (chance(weights, a, b) - won) for a, b, won in sides)
        assert abs(slope + weight) < 1e-9


def test_forecast_of_swapped_sides(spark, history):
    weights = champion_weights(history[0])
    known = {r.champion_id: r.weight for r in weights.collect()}
    # Game 2 is game 1 with its sides swapped; a row is repeated, and champion 99 never played.
    rows = [(1, 100, "a", 1), (1, 100, "a", 1), (1, 200, "b", 3), (1, 200, "c", 99), (2, 200, "a", 1), (2, 100, "b", 3), (2, 100, "c", 99)]
    lineups = spark.createDataFrame(rows, "game_id long, side long, summoner_name string, champion_id long")
    found = dict(tuple(r) for r in win_chances(lineups, weights).collect())
    assert found[1] == pytest.approx(chance(known, (1,), (3,)), abs=1e-12)
    assert found[1] + found[2] == pytest.approx(1, abs=1e-12)


def test_forecast_without_history(spark):
    lineups = spark.createDataFrame([(1, 100, "a", 1)], "game_id long, side long, summoner_name string, champion_id long")
    assert win_chances(lineups, champion_weights(matches_df(spark, []))).first()["side_100_win"] == 0.5
