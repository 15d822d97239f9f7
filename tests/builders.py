"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from matchlens.sources.matches import MATCHES

STAT_FIELDS = (
    "win", "kills", "deaths", "assists", "totalDamageDealtToChampions", "turretKills", "inhibitorKills", "nexusKills",
    "turretTakedowns", "inhibitorTakedowns", "nexusTakedowns", "magicDamageTaken", "totalTimeCCDealt",
)


def participant(puuid, champion, side, win, kills=0, deaths=0, assists=0, damage=0, is_bot=False, name=None, account=None):
    stats = dict.fromkeys(STAT_FIELDS)
    stats.update(win=win, kills=kills, deaths=deaths, assists=assists, totalDamageDealtToChampions=damage)
    return {
        "participantId": None, "puuid": puuid, "accountId": account, "summonerId": None,
        "summonerName": name if name is not None else puuid, "riotIdGameName": None, "platformId": "X1",
        "championId": champion, "championName": None, "side": side, "isBot": is_bot, "stats": stats,
    }


def match(seq, participants, match_id=None, platform="X1", queue=450, start=1000.0, creation=1000.0, region=None):
    row = dict.fromkeys(MATCHES.fieldNames())
    row.update(
        seq=seq, id=match_id if match_id is not None else seq, matchId=match_id if match_id is not None else seq,
        platform=platform, queue=queue, start=start, creation=creation, region=region,
        teams=[{"side": 100, "win": None}, {"side": 200, "win": None}], participants=participants,
    )
    return row


def matches_df(spark, rows):
    return spark.createDataFrame(rows, MATCHES)


def worked_example(spark):
    """Two 2v2 matches; champion 900 is outside the catalogue and player 0 is a bot."""
    rows = [
        match(1, [
            participant("A", 1, 100, True, 5, 0, 3, 1000),
            participant("B", 2, 100, True, 1, 2, 4, 500),
            participant("C", 3, 200, False, 2, 3, 0, 1000),
            participant("D", 1, 200, False, 0, 3, 1, 250),
        ]),
        match(2, [
            participant("A", 1, 100, False, 1, 0, 1, 400),
            participant("C", 2, 100, False, 0, 4, 1, 200),
            participant("B", 3, 200, True, 4, 1, 0, 800),
            participant("0", 900, 200, True, 0, 0, 2, 100, is_bot=True),
        ]),
    ]
    champions = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three"), (4, "Four")], "champion_id long, name string")
    return matches_df(spark, rows), champions
