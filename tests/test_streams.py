"""Streams equal their batch counterparts, also when stopped and restarted between batches."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.plans import ingest, statistics
from matchlens.session import scratch_path
from matchlens.streaming import updates, win_rates
from matchlens.tables import read_if_written


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_win_rate_stream_equals_batch(spark, data_root):
    base = f"{data_root}/sf0.01"
    streamed = win_rates.champion_win_rates_stream(spark, base)
    assert _same(streamed, statistics.champion_win_rates(spark, base).drop("platform"))


def test_win_rate_stream_reads_a_table_folder(spark, data_root, tmp_path):
    for name in ("matches", "champions"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    streamed = win_rates.champion_win_rates_stream(spark, str(tmp_path))
    assert _same(streamed, statistics.champion_win_rates(spark, str(tmp_path)).drop("platform"))


def test_unreadable_state_is_not_empty_state(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType())])
    assert read_if_written(spark, f"{tmp_path}/none", schema).count() == 0
    (tmp_path / "part.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part.parquet"):
        read_if_written(spark, str(tmp_path), schema).count()


def test_update_stream_resumes_after_restart(spark, data_root):
    base = f"{data_root}/odd"
    history = spark.read.parquet(f"{base}/history.parquet")
    cut = history.agg(F.percentile_approx("snapshot", 0.5)).first()[0]
    run = scratch_path(spark, f"restart-{uuid.uuid4().hex[:6]}")
    state = updates.UpdateState(spark, f"{base}/matches.parquet", f"{base}/tracked.parquet", f"{base}/payloads.parquet", f"{run}/out")
    updates.stage_history_feed(history.where(F.col("snapshot") <= cut), f"{run}/feed")
    first = updates.start_update_stream(spark, f"{run}/feed", state, f"{run}/ckpt", {"availableNow": True})
    first.awaitTermination()
    history.where(F.col("snapshot") > cut).repartition("snapshot").write.mode("append").parquet(f"{run}/feed")
    # A replayed snapshot file adds nothing.
    history.where(F.col("snapshot") == cut).write.mode("append").parquet(f"{run}/feed")
    second = updates.start_update_stream(spark, f"{run}/feed", state, f"{run}/ckpt", {"availableNow": True})
    second.awaitTermination()
    assert _same(updates.new_keys(spark, f"{run}/out"), ingest.update_matches_stream(spark, base))
