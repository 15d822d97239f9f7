"""Import into the store that keeps every field, on made-up documents."""

import json

import pytest

from matchlens.operators.documents import read_rejecting


def stored(id_, bots=(False,), **fields):
    people = [{"isBot": bot, "championId": 1, "perks": {"primary": 1}, "stats": {"win": True, "kills": 1}} for bot in bots]
    return {"id": id_, "matchId": id_, "platform": "X1", "continent": "FAR", "duration": 10, "participants": people} | fields


def old(id_, **fields):
    person = {
        "id": 4, "accountId": "a", "platformId": "r1", "championId": 1, "runes": [{"rank": 1}], "stat_runes": [1, 2, 3],
        "stats": {"win": True, "playerScore3": 9, "magicalDamageTaken": 5, "turretKills": None, "kills": 2.5},
    }
    return {"_id": 1, "season": 3, "region": "R1", "id": id_, "creation": {"$date": "2020-01-01T00:00:00.5Z"}, "duration": 7, "participants": [person]} | fields


def joins_by_field(table, capsys):
    """The joins for which all values of a field, or all objects of a level, are brought together."""
    capsys.readouterr()
    table.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Join [level" in line and "Broadcast" not in line]


def test_a_task_gets_no_more_text_of_a_larger_export(spark, monkeypatch):
    monkeypatch.setattr("matchlens.operators.documents.TASK_BYTES", 1000)
    line = json.dumps({"id": 1, "name": "x" * 80})
    for count in (100, 400):
        export = spark.createDataFrame([(i, line) for i in range(count)], "seq long, doc string").coalesce(1)
        lines = read_rejecting(export).select("seq", "reason").rdd.glom().map(len).collect()
        assert sum(lines) == count and max(lines) * len(line) <= 2000
