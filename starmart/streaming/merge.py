"""Micro-batch merges into warehouse tables.

Each streaming query here writes through ``foreachBatch`` into a
``Warehouse`` table and tags the commit with the query name and batch id.
A batch at or below the query's last committed batch is skipped, so a
restart that replays the last batch (the sink committed, the checkpoint
had not) writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.columns import all_present, any_null
from starmart.operators.incremental import ROW_KEY
from starmart.operators.report import customer_report, join_on
from starmart.operators.star import order_lines
from starmart.operators.upsert import collapse, upsert_counted
from starmart.sources.parts import PartedTable
from starmart.sources.store import Warehouse

# Streamed facts with the number of the batch that brought them.
SEEN_FACTS = T.StructType([*schemas.F_ORDER.fields, T.StructField("batch", T.LongType())])


def batch_tag(query: str, batch_id: int) -> str:
    return f"{query}:{batch_id}"


def stream_name(kind: str, checkpoint: str) -> str:
    """A stream's name in the commit log.

    Batch ids count from 0 in each checkpoint, so the name depends on it: two
    streams into one warehouse are never taken for replays of each other.
    """
    return f"{kind}-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"


def _done(warehouse: Warehouse, tag: str) -> bool:
    query, batch = tag.rsplit(":", 1)
    return warehouse.has_batch(query, int(batch))


def merge_staged_facts(warehouse: Warehouse, batch: DataFrame, run_ts: dt.datetime, tag: str) -> None:
    """Merge one micro-batch of staged facts into ``f_order``.

    Facts already stamped ``run_ts`` were touched by earlier batches of the
    same load, so they keep the greater of their state and the batch's;
    other matched facts take the batch's state, as a one-shot load would.
    ``run_ts`` must be later than every earlier load time.
    """
    if _done(warehouse, tag):
        return
    spec = schemas.ORDER_FACT
    key, update = list(spec.key), list(spec.update)
    fact = warehouse.read("f_order", schemas.F_ORDER)
    incoming = collapse(batch.where(all_present(key)), key, update)
    touched = fact.where(F.col("load_dttm") == F.lit(run_ts).cast("timestamp")).select(*key, *update)
    effective = collapse(incoming.unionByName(touched.join(incoming.select(*key), key, "left_semi")), key, update)
    staged = effective.unionByName(batch.where(any_null(key)).select(*key, *update))
    table, last = upsert_counted(fact, staged, spec, run_ts, last_id=warehouse.last_id("f_order"))
    warehouse.write("f_order", table, tag=tag, last_id=last)


def replace_rows(warehouse: Warehouse, table: str, rows: DataFrame, key: list[str], tag: str) -> None:
    """Replace the rows of ``table`` whose ``key`` (null-safe) appears in ``rows``."""
    if _done(warehouse, tag):
        return
    current = warehouse.read(table)
    keys = rows.select(*key).distinct().withColumn("_hit", F.lit(True))
    kept = join_on(current, keys, key, "left").where(F.col("_hit").isNull()).drop("_hit")
    warehouse.write(table, kept.unionByName(rows.select(*current.columns)), tag=tag)


def add_counts(warehouse: Warehouse, table: str, counts: DataFrame, key: list[str], tag: str) -> None:
    """Add a micro-batch's ``counts`` per ``key`` to its stream's totals, and replace their rows in ``table``.

    The totals have a table for each stream, published in the same commit.
    """
    if _done(warehouse, tag):
        return
    own = f"{table}_{tag.rsplit(':', 1)[0]}"
    if warehouse.exists(own):
        sums = [F.sum(c).alias(c) for c in counts.columns if c not in key]
        counts = warehouse.read(own).unionByName(counts).groupBy(*key).agg(*sums)
    replace_rows(warehouse, table, warehouse.stage(own, counts), key, tag)


def refresh_report_for(warehouse: Warehouse, facts_batch: DataFrame, dims: dict[str, DataFrame],
                       seen_table: str, report_table: str, tag: str) -> None:
    """Add a micro-batch of facts and restate the report of the customers it touches.

    The facts seen so far are kept in ``seen_table``, to which each batch adds
    files; the touched customers' months are recomputed from them and replace
    those customers' rows, so after each batch the report covers every fact seen.
    """
    if _done(warehouse, tag):
        return
    table = PartedTable(warehouse, seen_table, "batch", SEEN_FACTS)
    earlier = table.read()
    arrived = table.stage(facts_batch.withColumn("batch", F.lit(len(table.parts())).cast("bigint")), one_part=True)
    customers = arrived.select("customer_id").distinct()
    history = earlier.join(customers, "customer_id", "left_semi").unionByName(arrived).drop("batch")
    lines = order_lines(history, dims["d_craftsman"], dims["d_customer"], dims["d_product"],
                        customer_attributes=False, load_times=False)
    fresh = customer_report(lines, dims["d_customer"])
    current = warehouse.read(report_table)
    kept = current.join(customers, "customer_id", "left_anti")
    warehouse.stage(report_table, kept.unionByName(fresh.select(*current.columns)))
    warehouse.commit(tag)


__all__ = ["batch_tag", "stream_name", "merge_staged_facts", "replace_rows", "add_counts", "refresh_report_for", "ROW_KEY"]
