"""Streaming jobs over the fact table and staged facts.

Each job reads a folder (or single-file table) of Parquet files as a
stream, processes everything available (``availableNow``) and stops;
calling it again with the same checkpoint continues after the last
committed micro-batch.  Results live in a ``Warehouse`` table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.report import PERIOD_KEY, status_counts
from starmart.operators.star import order_lines
from starmart.sources.store import Warehouse
from starmart.streaming import merge
from starmart.streaming.consolidate import file_stream

STATUS_TABLE = "status_counts"
REPORT_TABLE = "customer_report"
SEEN_TABLE = "seen_facts"


def _run_foreach(df: DataFrame, handler, checkpoint: str) -> None:
    query = (
        df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def status_counts_stream(spark: SparkSession, warehouse: Warehouse, facts_path: str,
                         star: dict[str, DataFrame], checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running status counts per customer and month over streamed facts.

    Each micro-batch is counted on its own and added to what the stream counted before,
    which a table keeps; executors hold no state between batches.
    """
    facts = file_stream(spark, facts_path, schemas.F_ORDER, files_per_batch)
    lines = order_lines(facts, star["d_craftsman"], star["d_customer"], star["d_product"],
                        customer_attributes=False, load_times=False)
    if not warehouse.exists(STATUS_TABLE):
        warehouse.write(STATUS_TABLE, spark.createDataFrame([], status_counts(lines).schema))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.add_counts(warehouse, STATUS_TABLE, status_counts(batch), PERIOD_KEY,
                         merge.batch_tag(merge.stream_name("status", checkpoint), batch_id))

    _run_foreach(lines, handle, checkpoint)
    return warehouse.read(STATUS_TABLE)


def report_stream(spark: SparkSession, warehouse: Warehouse, facts_path: str, star: dict[str, DataFrame],
                  checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """The monthly customer report kept current as facts arrive."""
    if not warehouse.exists(REPORT_TABLE):
        warehouse.write(REPORT_TABLE, spark.createDataFrame([], schemas.REPORT))
    facts = file_stream(spark, facts_path, schemas.F_ORDER, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.refresh_report_for(warehouse, batch, star, SEEN_TABLE, REPORT_TABLE,
                                 merge.batch_tag(merge.stream_name("report", checkpoint), batch_id))

    _run_foreach(facts, handle, checkpoint)
    return warehouse.read(REPORT_TABLE).select(*schemas.REPORT_COLUMNS)


def fact_merge_stream(spark: SparkSession, warehouse: Warehouse, landing: str, run_ts: dt.datetime,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge staged facts arriving in ``landing`` into ``f_order`` micro-batch by micro-batch."""
    schema = spark.createDataFrame([], schemas.F_ORDER).select(*schemas.STAGED_FACT_COLUMNS).schema
    stream = file_stream(spark, landing, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.merge_staged_facts(warehouse, batch, run_ts, merge.batch_tag(merge.stream_name("facts", checkpoint), batch_id))

    _run_foreach(stream, handle, checkpoint)
    return warehouse.read("f_order")
