"""Continuous consolidation of the four order systems.

The order tables arrive as file streams; the catalogue, craftsman and
customer lookups are read as they stand (stream-static joins).  Each
micro-batch is compared over all 19 columns with the rows already written,
and only new ones are appended, so every distinct feed row is emitted once,
whatever the micro-batch split.  A batch repeated after a stop finds its own
rows written and adds only what is missing.

The rows written are the only state: executors keep none between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.sources.systems import system_feeds, union_feeds


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, a file or a glob).

    File streams list a folder; a single-file table is addressed through a
    one-file glob so that it can be streamed too.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def joined_stream(orders: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    """Feed rows of the order streams joined to the static lookups, repeated rows kept."""
    feeds = system_feeds({**lookups, **orders})
    return union_feeds(list(feeds.values())).select(*schemas.FEED_COLUMNS)


def unseen(rows: DataFrame, written: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``written`` lacks, null equal to null."""
    both = rows.withColumn("_written", F.lit(0)).unionByName(written.withColumn("_written", F.lit(1)))
    return both.groupBy(*rows.columns).agg(F.max("_written").alias("_written")).where("_written = 0").drop("_written")


def run_consolidation(spark: SparkSession, order_paths: dict[str, str], lookups: dict[str, DataFrame],
                      output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Consolidate everything available into Parquet at ``output`` and stop.

    Rerunning with the same ``checkpoint`` resumes where the last run stopped.
    """
    orders = {name: file_stream(spark, path, schemas.SOURCES[name], files_per_batch)
              for name, path in order_paths.items()}
    spark.createDataFrame([], schemas.FEED).write.mode("ignore").parquet(output)

    def append(batch: DataFrame, _: int) -> None:
        written = batch.sparkSession.read.schema(schemas.FEED).parquet(output)
        unseen(batch, written).write.mode("append").parquet(output)

    query = (
        joined_stream(orders, lookups).writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas.FEED).parquet(output)
