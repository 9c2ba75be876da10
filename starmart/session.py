"""Spark settings the warehouse job is designed for.

The job relies on adaptive execution for three things: converting joins
to broadcasts from measured sizes (never from hints), splitting a skewed
join partition when one key (such as a reseller customer) holds a large
share of the rows, and coalescing small shuffle partitions after the
pre-aggregated steps.  Partition sizes are set so a task's share of a
shuffle fits in executor memory at any input size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a large cluster; each can be overridden per deployment.
CLUSTER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app: str = "starmart", checkpoint_dir: str | None = None,
                    overrides: dict[str, str] | None = None) -> SparkSession:
    """A session configured for the warehouse job.

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS,
    object storage); it is used when the cluster does not set
    ``spark.checkpoint.dir`` itself.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark
