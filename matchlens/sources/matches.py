"""Reading stored match documents with their declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STATS = T.StructType(
    [T.StructField("win", T.BooleanType())]
    + [
        T.StructField(name, T.LongType())
        for name in (
            "kills", "deaths", "assists", "totalDamageDealtToChampions", "turretKills", "inhibitorKills",
            "nexusKills", "turretTakedowns", "inhibitorTakedowns", "nexusTakedowns", "magicDamageTaken",
            "totalTimeCCDealt",
        )
    ]
)

PARTICIPANT = T.StructType(
    [
        T.StructField("participantId", T.LongType()),
        T.StructField("puuid", T.StringType()),
        T.StructField("accountId", T.StringType()),
        T.StructField("summonerId", T.StringType()),
        T.StructField("summonerName", T.StringType()),
        T.StructField("riotIdGameName", T.StringType()),
        T.StructField("platformId", T.StringType()),
        T.StructField("championId", T.LongType()),
        T.StructField("championName", T.StringType()),
        T.StructField("side", T.LongType()),
        T.StructField("isBot", T.BooleanType()),
        T.StructField("stats", _STATS),
    ]
)

TEAM = T.StructType([T.StructField("side", T.LongType()), T.StructField("win", T.BooleanType())])

MATCH_BODY_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("matchId", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("queue", T.LongType()),
    T.StructField("creation", T.DoubleType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.LongType()),
    T.StructField("gameDuration", T.LongType()),
    T.StructField("gameStartTimestamp", T.LongType()),
    T.StructField("gameEndTimestamp", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tournamentCode", T.StringType()),
    T.StructField("endOfGameResult", T.StringType()),
    T.StructField("privateGame", T.BooleanType()),
    T.StructField("teams", T.ArrayType(TEAM)),
    T.StructField("participants", T.ArrayType(PARTICIPANT)),
]

# The stored match table: an arrival number and the typed, nested body.
MATCHES = T.StructType([T.StructField("seq", T.LongType()), *MATCH_BODY_FIELDS])

# Columns of the store's unique key; nulls compare equal.
STORE_KEY = ("region", "continent", "platform", "matchId", "id")


def scan_matches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads stored matches as typed nested rows under the declared schema.

    Parquet files whose column types differ from the declaration fail the scan
    instead of being coerced; JSON Lines is read in FAILFAST mode, and a
    ``match_data`` text column is parsed with the same schema.
    """
    reader = spark.read.schema(MATCHES)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "text":
        raw = spark.read.parquet(path)
        parsed = raw.select("seq", F.from_json("match_data", MATCHES, {"mode": "FAILFAST"}).alias("m"))
        return parsed.select("seq", *[f"m.{f.name}" for f in MATCH_BODY_FIELDS])
    raise ValueError(f"unsupported format {fmt!r}")
