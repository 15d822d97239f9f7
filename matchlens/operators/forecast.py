"""Which side will win, judged by the champions on both sides.

Every champion has a weight.  The chance of a side follows from the difference of the summed weights through the
logistic function, and the weights are those under which the stored results are most likely, with a penalty on large
ones.  They are found by Newton's method: each round is one pass over the history that adds up the gradient and the
curvature, and one small equation system with as many unknowns as there are champions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import materialize

# The first side of a match; its result is the one that is forecast.
FIRST_SIDE, SECOND_SIDE = 100, 200
CLOSE_ENOUGH = 1e-10


def played_sides(matches: DataFrame) -> DataFrame:
    """``won`` (1.0 or 0.0 for side 100) and the champions of both sides, for every match with a known result."""
    won = F.filter("teams", lambda t: t["side"] == FIRST_SIDE)
    champions = lambda side: F.transform(
        F.filter(
            F.coalesce(F.arrays_zip(F.col("participants.side").alias("side"), F.col("participants.championId").alias("id")), F.array()),
            lambda p: (p["side"] == side) & p["id"].isNotNull(),
        ),
        lambda p: p["id"],
    )
    return matches.select(
        F.get(won, 0)["win"].cast("double").alias("won"),
        champions(FIRST_SIDE).alias("first"),
        champions(SECOND_SIDE).alias("second"),
    ).where("won is not null")


def _side_counts(column: pa.Array, champions: np.ndarray) -> np.ndarray:
    """How often each champion stands in each list."""
    counts = np.zeros((len(column), len(champions)))
    row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    np.add.at(counts, (row, np.searchsorted(champions, column.flatten().to_numpy())), 1.0)
    return counts


def _pass(history: DataFrame, champions: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature of all results at ``weights``, without the penalty."""
    size = len(champions)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, len(batch), 4096)):
                lead = _side_counts(part.column("first"), champions) - _side_counts(part.column("second"), champions)
                score, won = lead @ weights, part.column("won").to_numpy()
                chance = 1 / (1 + np.exp(-score))
                total[:size, :size] += lead.T @ (lead * (chance * (1 - chance))[:, None])
                total[:size, size] += lead.T @ (chance - won)
                total[size, size] += (np.logaddexp(0, score) - won * score).sum()
        yield pa.record_batch({"row": np.arange(size + 1), "sums": pa.array(total.tolist(), pa.list_(pa.float64()))})

    parts = history.mapInArrow(add, "row long, sums array<double>")
    sums = parts.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1, size + 1))
    for row in sums.collect():  # one value per pair of champions
        total[row["row"], row["column"]] = row["value"]
    return total[size, size], total[:size, size], total[:size, :size]


def champion_weights(matches: DataFrame, penalty: float = 1.0, most_rounds: int = 50) -> DataFrame:
    """``champion_id`` and ``weight`` of every champion in ``matches``.

    The weights minimise the negative log-likelihood of all results plus half of ``penalty`` times the sum of their
    squares.  Bots count as players.  Champions are a fixed catalogue; the driver holds one number per pair of them.
    """
    spark = matches.sparkSession
    history = materialize(played_sides(matches), "played-sides")
    rows = history.select(F.explode(F.concat("first", "second")).alias("id")).distinct().collect()
    champions = np.array(sorted(row["id"] for row in rows), np.int64)
    weights = np.zeros(len(champions))
    last, step = np.inf, np.zeros(len(champions))
    for _ in range(most_rounds if len(champions) else 0):
        loss, gradient, curvature = _pass(history, champions, weights)
        loss += penalty / 2 * weights @ weights
        if loss > last + 1e-9 * abs(last):  # too far: go back half of the way
            step = step / 2
            weights = weights - step
            continue
        gradient += penalty * weights
        step = -np.linalg.solve(curvature + penalty * np.eye(len(champions)), gradient)
        last, weights = loss, weights + step
        if np.abs(step).max() < CLOSE_ENOUGH:
            break
    return spark.createDataFrame(list(zip(champions.tolist(), weights.tolist(), strict=True)), "champion_id long, weight double")


def win_chances(lineups: DataFrame, weights: DataFrame) -> DataFrame:
    """``game_id`` and ``side_100_win`` for every game; repeated lineup rows count once, unknown champions weigh 0."""
    sign = F.when(F.col("side") == FIRST_SIDE, 1.0).when(F.col("side") == SECOND_SIDE, -1.0).otherwise(0.0)
    scores = lineups.distinct().join(weights, "champion_id", "left").groupBy("game_id").agg(
        F.sum(sign * F.coalesce("weight", F.lit(0.0))).alias("score")
    )
    return scores.select("game_id", (1 / (1 + F.exp(-F.col("score")))).alias("side_100_win"))
