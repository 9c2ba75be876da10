"""How the table store writes."""

from __future__ import annotations

import threading
from functools import partial

from pyspark.sql import functions as F

from starmart.sources.store import at_once, session_conf, staged


def test_staged_rows_are_written_in_small_tasks(spark):
    numbers = spark.range(6_000_000).select(F.xxhash64("id").alias("n"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}):
        written = staged(numbers.repartition("n"), "test-small-tasks")
    assert len(written.inputFiles()) > 4
    assert written.count() == 6_000_000
    assert spark.conf.get(name) == before


def test_tasks_stay_small_if_the_session_shuffles_into_few_partitions(spark):
    numbers = spark.range(100_000).groupBy(F.xxhash64("id").alias("n")).count()
    few = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
           "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true"}
    with session_conf(spark, few):
        written = staged(numbers, "test-few-partitions")
    assert len(written.inputFiles()) > 1
    assert written.count() == 100_000


def test_independent_steps_run_at_the_same_time(spark):
    name, both = "spark.sql.adaptive.advisoryPartitionSizeInBytes", threading.Barrier(2, timeout=60)
    before = spark.conf.get(name)

    def step(rows: int) -> int:
        both.wait()
        return staged(spark.range(rows), "test-at-once").count()

    assert at_once(spark, [partial(step, 3), partial(step, 5)]) == [3, 5]
    assert spark.conf.get(name) == before
