"""Jobs about people: their ids, their careers, and the champions they are about to play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import forecast, identities
from matchlens.plans.statistics import _matches, aram_matches
from matchlens.sources.sinks import write_snapshot
from matchlens.tables import read_table


def player_identities(spark: SparkSession, base: str) -> DataFrame:
    """Every player id with the person it belongs to."""
    return identities.player_identities(
        _matches(spark, base), read_table(spark, base, "directory"), read_table(spark, base, "tracked")
    )


def player_careers(spark: SparkSession, base: str) -> DataFrame:
    """Champion figures of the tracked players over their whole careers, old ids included."""
    return identities.player_careers(_matches(spark, base), player_identities(spark, base), read_table(spark, base, "tracked"))


def lineup_win_forecast(spark: SparkSession, base: str, weights_out: str | None = None) -> DataFrame:
    """The chance of side 100 in every upcoming game; with ``weights_out`` the champions' weights are written there."""
    weights = forecast.champion_weights(aram_matches(spark, base))
    if weights_out:
        write_snapshot(weights, weights_out)
    return forecast.win_chances(read_table(spark, base, "lineups"), weights)
