"""Who is who: player ids of different generations that belong to one person, and careers over all of them.

Old matches know a player by account or summoner id, newer ones by puuid.  Wherever two ids stand on one row, they
belong to one person, and so do ids that are connected through others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.predicates import BOT_PUUIDS
from matchlens.operators.components import connected_components
from matchlens.operators.facts import explode_participants
from matchlens.session import materialize

# Kind of id -> column that holds it.
ID_KINDS = {"puuid": "puuid", "account": "account_id", "summoner": "summoner_id"}


def _nodes() -> Column:
    """The ids of a row as texts ``kind:id``; placeholders of bots and empty texts are no ids."""
    found = [
        F.when((F.col(column) != "") & ~F.col(column).isin(*BOT_PUUIDS), F.concat(F.lit(f"{kind}:"), F.col(column)))
        for kind, column in ID_KINDS.items()
    ]
    return F.array_compact(F.array(*found))


def player_identities(matches: DataFrame, directory: DataFrame, tracked: DataFrame) -> DataFrame:
    """``kind``, ``id``, ``person`` and ``ids`` for every player id in any of the tables.

    ``person`` is the smallest ``kind:id`` among the ids that belong together, and ``ids`` their number.  Rows that
    carry the same ids are merged before the graph is built, so a player's many matches cost one row.
    """
    columns = list(ID_KINDS.values())
    rows = explode_participants(matches, columns).select(*columns)
    rows = rows.unionByName(directory.select(*columns)).unionByName(tracked.select(*columns)).distinct()
    sets = materialize(rows.select(_nodes().alias("nodes")).where(F.size("nodes") > 0).distinct(), "player-ids")
    each = sets.select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("least"))
    people = connected_components(each, "node", "least")
    named = each.select("node").distinct().join(people, "node", "left").select(
        "node", F.coalesce("component", "node").alias("person")
    )
    sizes = named.groupBy("person").agg(F.count("*").alias("ids"))
    return named.join(sizes, "person").select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id"),
        "person",
        "ids",
    )


def player_careers(matches: DataFrame, identities: DataFrame, tracked: DataFrame) -> DataFrame:
    """Champion figures of every tracked puuid over all matches of its person, whichever id they know.

    ``recovered`` counts the games that a report by puuid misses.  All ids of a participant belong to one person, so
    the first one finds it.  Games are added up per id before they are matched with people.
    """
    identities = materialize(identities, "identities")
    of_puuid = identities.where("kind = 'puuid'").select(F.col("id").alias("puuid"), "person")
    wanted = tracked.select("puuid").distinct().join(of_puuid, "puuid")
    ids = identities.join(wanted, "person").select(F.concat_ws(":", "kind", "id").alias("node"), F.col("puuid").alias("of"))

    leaves = [*ID_KINDS.values(), "champion_id", "win", "kills", "deaths", "assists", "damage"]
    games = explode_participants(matches, leaves).withColumn("node", F.get(_nodes(), 0)).where("node is not null")
    sums = games.groupBy("node", "puuid", "champion_id").agg(
        F.count("*").alias("games"),
        F.count_if("win").alias("wins"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("kills", "deaths", "assists")],
        F.max("damage").alias("damage"),
    )
    found = sums.join(ids, "node").groupBy(F.col("of").alias("puuid"), "champion_id").agg(
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")],
        F.max("damage").alias("best_damage"),
        F.coalesce(F.sum(F.when(~F.col("puuid").eqNullSafe(F.col("of")), F.col("games"))), F.lit(0)).alias("recovered"),
    )
    kda = (F.col("kills") + F.col("assists")) / F.when(F.col("deaths") > 0, F.col("deaths")).otherwise(1)
    return found.select("puuid", "champion_id", "games", "wins", kda.alias("kda"), "best_damage", "recovered")
