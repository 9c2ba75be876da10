"""Streaming variants of the loads and reports.

Each entry point streams the given order or fact table through a
Structured Streaming query with a checkpoint in its run folder, runs it
until all available input is processed (``availableNow``) and returns the
resulting table.  Running the same query again on the same checkpoint
resumes; nothing is processed or written twice.  What has arrived is taken
as one micro-batch: each batch rewrites the table that it merges into, so a
batch per file would cost the square of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.star import load_dimension, resolve_keys
from starmart.plans import warehouse as job
from starmart.queries import common
from starmart.sources.store import Warehouse, new_run_folder
from starmart.sources.tables import read_sources, table_path
from starmart.streaming import jobs
from starmart.streaming.consolidate import run_consolidation


def stream_consolidate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct feed rows, produced by a streaming consolidation of the four systems."""
    root = new_run_folder(spark, "stream-consolidate")
    srcs = read_sources(spark, folder)
    lookups = {n: srcs[n] for n in schemas.SOURCES if n not in schemas.ORDER_TABLES}
    paths = {n: table_path(folder, n) for n in schemas.ORDER_TABLES}
    return run_consolidation(spark, paths, lookups, f"{root}/feed", f"{root}/_checkpoint")


def stream_order_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """f_order after merging the batch's staged facts micro-batch by micro-batch."""
    wh = common.warehouse(spark, folder, "stream-facts")
    feed = job.stage_feed(wh, common.feed(spark, folder))
    dims = {}
    for spec in schemas.DIMENSIONS:
        dims[spec.name] = wh.stage(spec.name, load_dimension(wh.read(spec.name, spec.schema), feed, spec,
                                                              common.RUN_TS))
    wh.commit()
    landing = f"{wh.root}/_landing/staged_facts"
    resolve_keys(feed, dims["d_craftsman"], dims["d_customer"], dims["d_product"]).write.parquet(landing)
    return jobs.fact_merge_stream(spark, wh, landing, common.RUN_TS, f"{wh.root}/_checkpoint/facts")


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running status counts per customer and month over a stream of facts."""
    wh = Warehouse(spark, new_run_folder(spark, "stream-status"))
    return jobs.status_counts_stream(spark, wh, table_path(folder, "f_order"), common.star(spark, folder),
                                     f"{wh.root}/_checkpoint/status")


def stream_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly customer report kept current while facts stream in."""
    wh = Warehouse(spark, new_run_folder(spark, "stream-report"))
    return jobs.report_stream(spark, wh, table_path(folder, "f_order"), common.star(spark, folder),
                              f"{wh.root}/_checkpoint/report")
