"""Flattening stored matches into participant rows.

Only the participant leaves a job asks for are zipped before the explode, so the
Parquet scan reads just those leaves instead of the whole participant struct.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output name -> path inside one participant element.
PARTICIPANT_LEAVES: dict[str, str] = {
    "participant_id": "participantId",
    "puuid": "puuid",
    "account_id": "accountId",
    "summoner_id": "summonerId",
    "summoner_name": "summonerName",
    "platform_id": "platformId",
    "champion_id": "championId",
    "champion_name": "championName",
    "side": "side",
    "is_bot": "isBot",
    "win": "stats.win",
    "kills": "stats.kills",
    "deaths": "stats.deaths",
    "assists": "stats.assists",
    "damage": "stats.totalDamageDealtToChampions",
}


def explode_participants(
    matches: DataFrame,
    leaves: Iterable[str] | Mapping[str, str],
    match_columns: Iterable[str] = ("seq",),
) -> DataFrame:
    """One row per participant element: the match columns, ``slot`` (0-based) and the leaves.

    ``leaves`` names entries of :data:`PARTICIPANT_LEAVES` or maps output names to
    paths.  Null or empty participant arrays give no rows.
    """
    mapping = dict(leaves) if isinstance(leaves, Mapping) else {n: PARTICIPANT_LEAVES[n] for n in leaves}
    zipped = F.arrays_zip(*[F.col(f"participants.{path}").alias(name) for name, path in mapping.items()])
    match_columns = list(match_columns)
    return matches.select(*match_columns, F.posexplode(zipped).alias("slot", "_p")).select(
        *match_columns, "slot", *[F.col(f"_p.{name}").alias(name) for name in mapping]
    )


def participant_facts(matches: DataFrame) -> DataFrame:
    """The flat fact table: one row per participant with match context and stats."""
    rows = explode_participants(
        matches,
        {
            "puuid": "puuid",
            "accountId": "accountId",
            "summonerName": "summonerName",
            "championId": "championId",
            "championName": "championName",
            "side": "side",
            "isBot": "isBot",
            "win": "stats.win",
            "kills": "stats.kills",
            "deaths": "stats.deaths",
            "assists": "stats.assists",
            "damage": "stats.totalDamageDealtToChampions",
        },
        match_columns=("seq", "id", "platform", "queue", "creation", "start"),
    )
    return rows.select(
        "seq", "slot", "id", "platform", "queue", "creation", "start", "puuid", "accountId", "summonerName",
        "championId", "championName", "side", "isBot", "win", "kills", "deaths", "assists", "damage",
    )


def write_participant_facts(facts: DataFrame, path: str) -> None:
    """Writes the fact table partitioned by platform and queue, so that filters on either prune files."""
    facts.write.mode("errorifexists").partitionBy("platform", "queue").parquet(path)
