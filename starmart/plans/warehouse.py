"""The warehouse job: sources to star to mart.

``load_star`` consolidates the four systems, upserts the three dimensions,
looks up surrogate keys in the freshly loaded dimensions and upserts the
fact table, all stamped with one ``run_ts`` and published in one commit.
``refresh_mart`` brings the monthly customer report up to date with the
star and appends the new watermark to the load log after the mart write.
``run_warehouse`` chains both; ``replay_by_day`` feeds a batch through the
same steps one creation day at a time.

Every table write goes through ``Warehouse``, which writes a new folder and
then publishes it, so a stop at any point leaves the previous state, and a
rerun on the same inputs gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import any_null, greatest_of, names_where
from starmart.operators import incremental as inc
from starmart.operators.identity import identify, move_facts
from starmart.operators.quality import violations
from starmart.operators.report import customer_report
from starmart.operators.star import LOAD_TIMES, load_dimension_counted, resolve_keys
from starmart.operators.upsert import upsert_counted
from starmart.sources.parts import PartedTable
from starmart.sources.store import Warehouse, at_once, staged

FEED_TABLE = "order_feed"
QUARANTINE_TABLE = "order_feed_quarantine"
REJECTED_TABLE = "customer_report_rejected"
ROW_IDS_TABLE = "customer_report_ids"
IDENTITIES_TABLE = "customer_identities"
HISTORY_TABLE = "load_history"


def quarantine(feed: DataFrame, key_columns: list[str] = schemas.FEED_KEY_COLUMNS) -> DataFrame:
    """Feed rows with a null business-key part, with the null columns named in ``reason``."""
    reason = names_where({c: F.col(c).isNull() for c in key_columns})
    return feed.where(any_null(key_columns)).select(*feed.columns, reason.alias("reason"))


def without_null_keys(feed: DataFrame, key_columns: list[str] = schemas.FEED_KEY_COLUMNS) -> DataFrame:
    return feed.where(~any_null(key_columns))


def attach_star(warehouse: Warehouse, paths: dict[str, str]) -> None:
    """Register existing dimension and fact tables (read in place, never modified)."""
    warehouse.attach({name: paths[name] for name in schemas.WAREHOUSE})


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.read(name, schema) for name, schema in schemas.WAREHOUSE.items()}


def row_ids(warehouse: Warehouse) -> PartedTable:
    """The register of report row ids; each refresh appends those it gives."""
    return PartedTable(warehouse, ROW_IDS_TABLE, "refresh", schemas.ROW_IDS)


def load_history(warehouse: Warehouse) -> PartedTable:
    """What each logged refresh found changed; a refresh adds a file and leaves the earlier ones."""
    return PartedTable(warehouse, HISTORY_TABLE, "id", schemas.LOAD_HISTORY)


def init_tables(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the star, the mart and its load log empty where missing; ``reset`` empties mart and log.

    All of it is one commit: a mart emptied without its log would never be refilled.
    """
    report = {schemas.MART_TABLE: schemas.MART, schemas.LOG_TABLE: schemas.LOAD_LOG}
    for name, schema in {**schemas.WAREHOUSE, **report}.items():
        if not warehouse.exists(name) or (reset and name in report):
            warehouse.stage(name, warehouse.spark.createDataFrame([], schema))
    if reset:
        warehouse.stage(REJECTED_TABLE, warehouse.spark.createDataFrame([], schemas.MART))
        row_ids(warehouse).clear()
        load_history(warehouse).clear()
        if warehouse.exists(schemas.CRAFTSMAN_MART_TABLE):
            start_craftsman_mart(warehouse)
    warehouse.commit()


def start_craftsman_mart(warehouse: Warehouse) -> None:
    """Stage an empty craftsman mart; once it is committed, every refresh keeps it current.

    Start it together with an empty load log: the first refresh then fills it from all lines.
    """
    warehouse.stage(schemas.CRAFTSMAN_MART_TABLE, warehouse.spark.createDataFrame([], schemas.CRAFTSMAN_MART), 0)


def table_summary(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """One row per table: name, column count and row count (one job for all)."""
    parts = []
    for name in names:
        df = warehouse.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Store the consolidated feed once; the four loads read it back from disk."""
    return warehouse.write(FEED_TABLE, feed)


@dataclass
class StarLoad:
    craftsmen: DataFrame
    products: DataFrame
    customers: DataFrame
    facts: DataFrame
    staged_facts: DataFrame


def load_star(warehouse: Warehouse, feed: DataFrame, run_ts: dt.datetime, touch: str = "always",
              tag: str | None = None, touch_dimensions: str | None = None) -> StarLoad:
    """Upsert the three dimensions and the fact table from ``feed`` in one commit.

    ``touch`` says which matched rows get ``run_ts``: all, or only changed ones;
    ``touch_dimensions`` says so for the dimensions, if they differ.
    """
    old = read_star(warehouse)

    def load(spec: schemas.TableSpec) -> DataFrame:
        table, last = load_dimension_counted(old[spec.name], feed, spec, run_ts, touch_dimensions or touch, warehouse.last_id(spec.name))
        return warehouse.stage(spec.name, table, last)

    loaded = at_once(warehouse.spark, [partial(load, spec) for spec in schemas.DIMENSIONS])
    new = {spec.name: table for spec, table in zip(schemas.DIMENSIONS, loaded, strict=True)}
    facts_in = staged(resolve_keys(feed, new["d_craftsman"], new["d_customer"], new["d_product"]), "staged-facts")
    table, last = upsert_counted(old["f_order"], facts_in, schemas.ORDER_FACT, run_ts, touch,
                                 last_id=warehouse.last_id("f_order"))
    facts = warehouse.stage("f_order", table, last)
    warehouse.commit(tag)
    return StarLoad(new["d_craftsman"], new["d_product"], new["d_customer"], facts, facts_in)


@dataclass
class RefreshPlan:
    """A computed refresh: the next mart, all rows withheld for nulls, the ids it gives, and the log row to append."""

    mart: DataFrame
    rejected: DataFrame
    new_ids: DataFrame
    last_id: int
    mark: dt.datetime
    next_mark: dt.datetime | None
    log_id: int
    changed_lines: int = 0
    affected_customers: int = 0


def plan_refresh(warehouse: Warehouse) -> RefreshPlan:
    """Compute the next mart from the stored star, mart, withheld rows, row ids and load log.

    A mart without a register of row ids starts one with its own.
    """
    star, mart, log = read_star(warehouse), warehouse.read(schemas.MART_TABLE), warehouse.read(schemas.LOG_TABLE)
    withheld = warehouse.read(REJECTED_TABLE) if warehouse.exists(REJECTED_TABLE) else None
    register = row_ids(warehouse)
    known, new_ids = register.read(), mart.select("id", *inc.ROW_KEY).limit(0)
    if not register.parts():
        known = new_ids = mart.select("id", *inc.ROW_KEY)
    last_id = register.last_id() or inc.max_id(known, "id")
    mark = inc.watermark_value(log)
    delta = inc.delta_lines(star["f_order"], star["d_craftsman"], star["d_customer"], star["d_product"], mark)
    affected = staged(
        delta.groupBy("customer_id")
        .agg(F.max(greatest_of(LOAD_TIMES)).alias("_latest"), F.count(F.lit(1)).alias("_lines")),
        "affected-customers",
    )
    latest, lines, customers = affected.agg(F.max(F.unix_micros("_latest")), F.sum("_lines"), F.count(F.lit(1))).first()
    log_id = inc.max_id(log, "id") + 1
    if latest is None:
        return RefreshPlan(mart, mart.limit(0) if withheld is None else withheld, new_ids, last_id, mark, None, log_id)
    next_mark = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(latest))
    history = inc.history_lines(star["f_order"], star["d_craftsman"], star["d_customer"], star["d_product"],
                                affected)
    rows, given, last_id = inc.lasting_ids(customer_report(history, star["d_customer"]), known, last_id)
    complete, rejected = inc.split_complete(rows, schemas.REPORT_COLUMNS)
    if withheld is not None:
        rejected = inc.replace_customers(withheld, rejected, affected)
    return RefreshPlan(inc.replace_customers(mart, complete, affected), rejected, new_ids.unionByName(given), last_id,
                       mark, next_mark, log_id, lines, customers)


class ConstraintViolation(ValueError):
    """A table about to be published breaks a not-null or uniqueness rule."""


MART_UNIQUE = [["id"], ["customer_id", "report_period"]]


def write_mart(warehouse: Warehouse, plan: RefreshPlan) -> DataFrame:
    """Publish the next mart (and its rejected rows) in one commit.

    The staged mart is checked against the mart's rules (every column
    non-null, ``id`` and (customer, month) unique) before it is published.
    """
    if plan.next_mark is None:
        return warehouse.read(schemas.MART_TABLE)
    mart = warehouse.stage(schemas.MART_TABLE, plan.mart)
    register = row_ids(warehouse)
    new_ids = plan.new_ids.withColumn("refresh", F.lit(len(register.parts()) + 1).cast("long"))
    broken, _, _ = at_once(warehouse.spark, [
        violations(mart, schemas.MART_COLUMNS, MART_UNIQUE).collect,
        partial(warehouse.stage, REJECTED_TABLE, plan.rejected),
        partial(register.stage, new_ids, plan.last_id),
    ])
    if broken:
        warehouse.abort()
        raise ConstraintViolation(f"mart rules broken: {[tuple(r) for r in broken]}")
    warehouse.commit()
    return mart


def append_log(warehouse: Warehouse, plan: RefreshPlan) -> DataFrame:
    """Append the refresh's watermark to the load log and its figures to the history, in one commit.

    Nothing is appended when no line changed.
    """
    log = warehouse.read(schemas.LOG_TABLE)
    if plan.next_mark is None:
        return log
    spark = warehouse.spark
    row = spark.createDataFrame([(plan.log_id, plan.next_mark)], schemas.LOAD_LOG)
    figures = [(plan.log_id, plan.next_mark, plan.changed_lines, plan.affected_customers)]
    load_history(warehouse).stage(spark.createDataFrame(figures, schemas.LOAD_HISTORY))
    return warehouse.write(schemas.LOG_TABLE, log.select("id", "load_dttm").unionByName(row))


def write_craftsman_mart(warehouse: Warehouse, mark: dt.datetime) -> DataFrame:
    """Bring the stored craftsman mart up to date with all lines that changed after ``mark``."""
    name = schemas.CRAFTSMAN_MART_TABLE
    mart, last_id = warehouse.read(name), warehouse.last_id(name)
    last_id = inc.max_id(mart, "id") if last_id is None else last_id
    rows, last_id = inc.refresh_craftsmen(read_star(warehouse), mart, last_id, mark)
    return warehouse.write(name, rows, last_id=last_id)


def refresh_mart(warehouse: Warehouse) -> RefreshPlan:
    """Refresh the mart from the current star, then log the new watermark.

    If the warehouse has a craftsman mart, that is refreshed first, so the watermark that both
    share only advances once both hold the changes.
    """
    plan = plan_refresh(warehouse)
    if plan.next_mark is not None and warehouse.exists(schemas.CRAFTSMAN_MART_TABLE):
        write_craftsman_mart(warehouse, plan.mark)
    write_mart(warehouse, plan)
    append_log(warehouse, plan)
    return plan


def unify_customers(warehouse: Warehouse) -> DataFrame:
    """Keep one row per person in d_customer and move all orders to it, in one commit.

    Returns the stored mapping from every earlier customer_id, with its spelling, to the one
    that survives.  Running it again changes nothing.
    """
    identities = warehouse.stage(IDENTITIES_TABLE, identify(warehouse.read("d_customer", schemas.D_CUSTOMER)))
    survivors = identities.where("customer_id = person_id").select(*schemas.D_CUSTOMER.fieldNames())
    warehouse.stage("d_customer", survivors, warehouse.last_id("d_customer"))
    warehouse.stage("f_order", move_facts(warehouse.read("f_order", schemas.F_ORDER), identities), warehouse.last_id("f_order"))
    warehouse.commit()
    return identities


def run_warehouse(warehouse: Warehouse, sources: dict[str, DataFrame], run_ts: dt.datetime,
                  full_refresh: bool = False, touch_dimensions: str = "changed") -> DataFrame:
    """Whole job: consolidate, quarantine null keys, load the star, refresh the mart.

    Returns the mart.  ``full_refresh`` empties the mart and the log first.  A rerun
    with the same ``run_ts`` doesn't load the star again if that load was committed.
    Dimension rows that are sent again unchanged keep their load time, so they don't
    make the refresh recompute all their customers.
    """
    from starmart.sources.systems import consolidate_sources

    init_tables(warehouse, reset=full_refresh)
    mark = inc.watermark_value(warehouse.read(schemas.LOG_TABLE))
    if run_ts <= mark:
        raise ValueError(f"run_ts {run_ts} must be later than the stored watermark {mark}")
    load = f"star-{run_ts.timestamp():.6f}"
    if not warehouse.has_batch(load, 0):
        feed = stage_feed(warehouse, consolidate_sources(sources))
        warehouse.write(QUARANTINE_TABLE, quarantine(feed))
        load_star(warehouse, without_null_keys(feed), run_ts, tag=f"{load}:0", touch_dimensions=touch_dimensions)
    refresh_mart(warehouse)
    return warehouse.read(schemas.MART_TABLE)


def replay_by_day(warehouse: Warehouse, feed: DataFrame, first_day: dt.date, days: int,
                  run_ts: dt.datetime, touch_dimensions: str = "changed") -> DataFrame:
    """Load ``feed`` in creation-day batches, refreshing the mart after each.

    Batch 0 holds rows created before ``first_day`` (or with no date);
    batch k holds rows created on ``first_day + k - 1``.  Batch k is loaded
    with ``run_ts + k days``.  Returns the final mart.
    """
    init_tables(warehouse)
    feed = stage_feed(warehouse, feed)
    created = F.col("order_created_date")
    for k in range(days + 1):
        if k == 0:
            batch = feed.where(created.isNull() | (created < F.lit(first_day)))
        else:
            batch = feed.where(created == F.lit(first_day + dt.timedelta(days=k - 1)))
        load_star(warehouse, batch, run_ts + dt.timedelta(days=k), touch_dimensions=touch_dimensions)
        refresh_mart(warehouse)
    return warehouse.read(schemas.MART_TABLE)
