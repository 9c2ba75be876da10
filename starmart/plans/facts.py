"""The order fact kept by creation day, of which a load rewrites only the days it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.upsert import max_id, upsert_counted
from starmart.sources.parts import PartedTable
from starmart.sources.store import Warehouse

FACTS_BY_DAY = "f_order_by_day"
LOADED_DAYS = "f_order_loaded_days"


def facts_by_day(warehouse: Warehouse) -> PartedTable:
    return PartedTable(warehouse, FACTS_BY_DAY, "order_created_date", schemas.F_ORDER)


def store_by_day(table: PartedTable, facts: DataFrame) -> None:
    """Start the table with ``facts``."""
    table.stage(facts, max_id(facts, schemas.ORDER_FACT.id))
    table.warehouse.commit()


def merge_by_day(table: PartedTable, staged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge staged facts into the days they were created on, and say what happened to each day.

    The fact key holds the creation day, so a day's facts can only match staged facts of
    that day; orders without a date make a day of their own.  The rows are those of an
    upsert over the whole table.  Returns one row for each day of the new table, which is
    published together with it; a rerun with the same ``run_ts`` returns it again and
    merges nothing.
    """
    warehouse, load = table.warehouse, f"{table.name}-{run_ts.timestamp():.6f}"
    if not warehouse.has_batch(load, 0):
        staged = staged.checkpoint()
        touched = {row[0] for row in staged.select(F.col("order_created_date").cast("string")).distinct().collect()}
        last_id = table.last_id()
        old = table.read(touched)
        start = max_id(table.read(), schemas.ORDER_FACT.id) if last_id is None else last_id
        merged, last = upsert_counted(old, staged, schemas.ORDER_FACT, run_ts, last_id=start)
        written = table.stage(merged, last)
        is_new = F.col("order_id") > start
        loads = written.groupBy("order_created_date").agg(
            F.count_if(is_new).alias("inserted"),
            F.count_if(~is_new & (F.col("load_dttm") == F.lit(run_ts).cast("timestamp"))).alias("updated"))
        days = [(part, count) for part, (_, count) in table.staged_parts().items()]
        listed = warehouse.spark.createDataFrame(days, "day string, facts long").select(F.col("day").cast("date").alias("day"), "facts")
        joined = listed.join(loads, F.col("day").eqNullSafe(F.col("order_created_date")), "left")
        inserted, updated = (F.coalesce(name, F.lit(0)).cast("long") for name in ("inserted", "updated"))
        warehouse.stage(LOADED_DAYS, joined.select(
            F.col("day").alias("order_created_date"), "facts", inserted.alias("inserted"), updated.alias("updated"),
            (inserted + updated > 0).alias("rewritten")))
        warehouse.commit(f"{load}:0")
    table.remove_superseded()
    return warehouse.read(LOADED_DAYS)
