"""What jobs leave on the disks between their steps."""

import time

from matchlens.session import materialize


def shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_written_steps_leave_no_shuffled_data(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    value, before = spark.conf.get(setting), shuffle_files(spark)
    found = materialize(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count(), "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(setting) == value
    assert {(r.k, r["count"]) for r in found.collect()} == {(k, 100) for k in range(10)}
