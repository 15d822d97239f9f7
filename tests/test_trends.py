"""Streaks and monthly trends against plain Python over the same rows, and by hand."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from builders import match, matches_df, participant
from matchlens.operators import trends
from matchlens.plans import statistics

DAY = 86_400


def _participants(spark, base):
    for m in spark.read.parquet(f"{base}/matches.parquet").select("seq", "id", "start", "participants").collect():
        for slot, p in enumerate(m.participants or []):
            yield m, slot, p


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_streaks_equal_plain_python(spark, data_root, table):
    base = f"{data_root}/{table}"
    first = {}
    for m, slot, p in _participants(spark, base):
        if p.isBot or p.puuid in (None, "0", "A_BOT") or m.start is None or p.stats is None or p.stats.win is None:
            continue
        key = (p.puuid, m.id)
        first[key] = min(first.get(key, (m.seq, slot, m.start, p.stats.win)), (m.seq, slot, m.start, p.stats.win))
    games = defaultdict(list)
    for (puuid, match_id), (_, _, start, win) in first.items():
        games[puuid].append((start, match_id, win))
    expected = {}
    for puuid, rows in games.items():
        runs = [(win, len(list(run))) for win, run in groupby(r[2] for r in sorted(rows))]
        longest = [max((n for win, n in runs if win == kind), default=0) for kind in (True, False)]
        expected[puuid] = (len(rows), *longest, runs[-1][1] if runs[-1][0] else -runs[-1][1])
    got = {r.puuid: tuple(r)[1:] for r in statistics.player_streaks(spark, base).collect()}
    assert got == expected and got


def test_streak_goes_on_over_spans_and_breaks_within_one(spark):
    # Wins on days 1, 2, a loss on day 3, wins on days 4, 40, 80, 81; day 80's match is stored twice.
    days = [(1, True), (2, True), (3, False), (4, True), (40, True), (80, True), (81, True)]
    rows = [match(i, [participant("A", 1, 100, win)], start=float(day * DAY)) for i, (day, win) in enumerate(days)]
    rows.append(match(99, [participant("A", 1, 100, False)], match_id=5, start=80.0 * DAY))
    assert [tuple(r) for r in trends.player_streaks(matches_df(spark, rows)).collect()] == [("A", 7, 4, 1, 4)]


def test_no_matches_no_streaks(spark):
    assert trends.player_streaks(matches_df(spark, [])).count() == 0


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_monthly_trend_equals_plain_python(spark, data_root, table):
    base = f"{data_root}/{table}"
    games, wins, picks = Counter(), Counter(), Counter()
    for m, _, p in _participants(spark, base):
        if m.start is None:
            continue
        month = dt.datetime.fromtimestamp(m.start, dt.UTC).date().replace(day=1)
        picks[month] += 1
        if p.championId is not None:
            games[month, p.championId] += 1
            wins[month, p.championId] += bool(p.stats and p.stats.win)
    expected = {}
    for (month, champion), n in games.items():
        before = ((month - dt.timedelta(days=1)).replace(day=1), champion)
        rate = wins[month, champion] / n
        change = rate - wins[before] / games[before] if before in games else None
        expected[month, champion] = (n, wins[month, champion], rate, n / picks[month], change)
    rows = statistics.champion_monthly_trend(spark, base).collect()
    got = {(r.month, r.champion_id): (r.games, r.wins, r.win_rate, r.pick_share, r.win_rate_change) for r in rows}
    assert got == expected and len(rows) == len(expected)
