"""Shared inputs of the query entry points.

Every entry point takes a Spark session and the folder holding the source
and warehouse tables (one ``<name>.parquet`` per table), reads them with
their declared types, and returns a DataFrame.  Entry points that write
tables do so in a fresh warehouse folder under the session's shared
``spark.checkpoint.dir``; the given tables are attached in place and
never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.star import order_lines
from starmart.plans.warehouse import attach_star, read_star
from starmart.sources.store import Warehouse, ensure_checkpoint_dir, new_run_folder
from starmart.sources.systems import consolidate_sources
from starmart.sources.tables import read_sources, table_path
from starmart.sources.tables import read_star as read_star_tables

UTC = dt.timezone.utc
# Run time of the daily load that consumes the batch held by the source tables.
RUN_TS = dt.datetime(2025, 1, 2, 2, 0, 0, tzinfo=UTC)
# Watermark of the last mart refresh before that load.
MARK = dt.datetime(2024, 12, 1, 0, 0, 0, tzinfo=UTC)


def sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    ensure_checkpoint_dir(spark)
    return read_sources(spark, folder)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated order feed of the batch in ``folder``."""
    return consolidate_sources(sources(spark, folder))


def warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A new warehouse run folder whose star starts as the tables in ``folder``."""
    wh = Warehouse(spark, new_run_folder(spark, label))
    attach_star(wh, {name: table_path(folder, name) for name in schemas.WAREHOUSE})
    return wh


def star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    ensure_checkpoint_dir(spark)
    return read_star_tables(spark, folder)


def lines(spark: SparkSession, folder: str, customer_attributes: bool = True,
          load_times: bool = True) -> DataFrame:
    """Star order lines of the warehouse tables in ``folder``."""
    s = star(spark, folder)
    return order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                       customer_attributes=customer_attributes, load_times=load_times)


__all__ = ["RUN_TS", "MARK", "sources", "feed", "warehouse", "star", "lines", "read_star"]
