"""Figures that follow a store whose rows are added, replaced and purged, without counting the whole store again.

A change of the store is two sets of match rows: those whose content is taken back and those whose content comes in.
Counts are sums, so what the first set adds up to is subtracted from the old figures and the second is added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.facts import explode_participants
from matchlens.operators.filters import prune_matches
from matchlens.operators.ingest import number_rows
from matchlens.operators.matchups import opponent_pairs
from matchlens.operators.repair import purge_all_bot_matches, purged_rows
from matchlens.session import materialize


@dataclass
class StoreChange:
    """Rows that leave the store (``taken``) and rows that enter it (``added``); a replaced row is in both."""

    taken: DataFrame
    added: DataFrame

    def apply(self, matches: DataFrame) -> DataFrame:
        """The next store."""
        return matches.join(self.taken.select("seq"), "seq", "left_anti").unionByName(self.added)


def renewed_store(matches: DataFrame, payloads: DataFrame) -> StoreChange:
    """What fetched bodies change, and the purge of all-bot matches after them.

    A body replaces the content of every stored row with its id and platform, or is added with the next arrival number
    if there is none.  The same payloads a second time replace rows by their equals.
    """
    content = [c for c in matches.columns if c != "seq"]
    bodies = materialize(prune_matches(payloads.dropDuplicates(["id", "platform"])).select(*content), "fetched-bodies")
    keys = bodies.select(F.col("id").alias("_id"), F.col("platform").alias("_platform"))
    same = (F.col("id") == F.col("_id")) & (F.col("platform") == F.col("_platform"))
    held = materialize(matches.select("seq", "id", "platform").join(keys, same).select("seq", "id", "platform"), "held-keys")

    new = bodies.join(held, ["id", "platform"], "left_anti")
    last = matches.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last")).first()["last"]
    numbers = number_rows(new.select("id", "platform"), ["id", "platform"], last + 1)
    incoming = new.join(numbers, ["id", "platform"]).unionByName(bodies.join(held, ["id", "platform"])).select(*matches.columns)

    replaced = matches.join(held.select("seq"), "seq", "left_semi")
    emptied = purged_rows(matches).join(held.select("seq"), "seq", "left_anti")
    return StoreChange(taken=replaced.unionByName(emptied), added=purge_all_bot_matches(incoming))


def champion_counts(matches: DataFrame) -> DataFrame:
    """``games`` and ``wins`` per ``champion_id``; participants without one are counted under null."""
    rows = explode_participants(matches, ["champion_id", "win"])
    return rows.groupBy("champion_id").agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))


def matchup_counts(matches: DataFrame) -> DataFrame:
    """``games`` and ``wins`` per champion and opposing champion."""
    return opponent_pairs(matches).groupBy("champion_id", "opponent_champion_id").agg(
        F.count("*").alias("games"), F.count_if("win").alias("wins")
    )


def corrected(figures: DataFrame, change: StoreChange, count) -> DataFrame:
    """The figures that ``count`` would give for the next store, from those of the old one and the changed rows.

    Keys that no row has any more stay with zeros.
    """
    keys = [c for c in figures.columns if c not in ("games", "wins")]
    back = count(change.taken).withColumns({"games": -F.col("games"), "wins": -F.col("wins")})
    parts = figures.unionByName(back).unionByName(count(change.added))
    return parts.groupBy(*keys).agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
