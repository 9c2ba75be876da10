"""Queries that load or inspect the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import all_present
from starmart.operators import quality
from starmart.operators.star import (
    candidates,
    collapse_staged,
    load_dimension,
    resolve_keys,
    star_view,
)
from starmart.operators.upsert import assign_ids, max_id
from starmart.plans import facts as fact_days
from starmart.plans import warehouse as job
from starmart.queries import common


def _load_one(spark: SparkSession, folder: str, spec: schemas.TableSpec, touch: str = "always") -> DataFrame:
    wh = common.warehouse(spark, folder, f"load-{spec.name}")
    old = wh.read(spec.name, spec.schema)
    return wh.write(spec.name, load_dimension(old, common.feed(spark, folder), spec, common.RUN_TS, touch))


def load_craftsman_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Next d_craftsman after merging the batch on name and e-mail."""
    return _load_one(spark, folder, schemas.CRAFTSMAN_DIM)


def load_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Next d_customer after merging the batch on name and e-mail."""
    return _load_one(spark, folder, schemas.CUSTOMER_DIM)


def load_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Next d_product after merging the batch on name, description and price."""
    return _load_one(spark, folder, schemas.PRODUCT_DIM)


def upsert_touch_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Customer load that moves load_dttm only on rows whose attributes change."""
    return _load_one(spark, folder, schemas.CUSTOMER_DIM, touch="changed")


def _new_dimensions(spark: SparkSession, folder: str, wh=None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The staged feed and the three dimensions after loading it (written to ``wh``)."""
    wh = wh or common.warehouse(spark, folder, "dimensions")
    feed = job.stage_feed(wh, common.feed(spark, folder))
    dims = {}
    for spec in schemas.DIMENSIONS:
        dims[spec.name] = wh.stage(spec.name, load_dimension(wh.read(spec.name, spec.schema), feed, spec,
                                                              common.RUN_TS))
    wh.commit()
    return feed, dims


def stage_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with business keys swapped for the new dimensions' surrogate ids."""
    feed, dims = _new_dimensions(spark, folder)
    return resolve_keys(feed, dims["d_craftsman"], dims["d_customer"], dims["d_product"])


def load_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Next f_order after merging the staged facts on the four-part key."""
    wh = common.warehouse(spark, folder, "load-f_order")
    return job.load_star(wh, job.stage_feed(wh, common.feed(spark, folder)), common.RUN_TS).facts


def merge_facts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """What the batch does to each creation day of a fact table that is stored by day."""
    wh = common.warehouse(spark, folder, "facts-by-day")
    table = fact_days.facts_by_day(wh)
    fact_days.store_by_day(table, wh.read("f_order", schemas.F_ORDER))
    feed, dims = _new_dimensions(spark, folder, wh)
    staged = resolve_keys(feed, dims["d_craftsman"], dims["d_customer"], dims["d_product"])
    return fact_days.merge_by_day(table, staged, common.RUN_TS)


def _star_after(wh) -> DataFrame:
    s = job.read_star(wh)
    return star_view(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"])


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with their dimension attributes after loading the whole batch."""
    wh = common.warehouse(spark, folder, "load-star")
    job.load_star(wh, job.stage_feed(wh, common.feed(spark, folder)), common.RUN_TS)
    return _star_after(wh)


def reload_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The star after loading the same batch twice, a day apart."""
    wh = common.warehouse(spark, folder, "reload")
    feed = job.stage_feed(wh, common.feed(spark, folder))
    job.load_star(wh, feed, common.RUN_TS)
    job.load_star(wh, feed, common.RUN_TS + dt.timedelta(days=1))
    return _star_after(wh)


def unmatched_fact_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that find no dimension row at key lookup after the dimension loads."""
    feed, dims = _new_dimensions(spark, folder)
    return quality.unmatched_lookups(feed, dims["d_craftsman"], dims["d_customer"], dims["d_product"])


def changed_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse customers whose address or birthday the batch changes."""
    dim = common.star(spark, folder)["d_customer"]
    changed = quality.changed_attributes(dim, common.feed(spark, folder), schemas.CUSTOMER_DIM)
    return changed.select(
        "customer_id", "customer_name", "customer_email",
        F.col("customer_address").alias("old_address"), F.col("_new_customer_address").alias("new_address"),
        F.col("customer_birthday").alias("old_birthday"), F.col("_new_customer_birthday").alias("new_birthday"),
    )


def fact_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Existing facts whose status or completion date the batch changes."""
    wh = common.warehouse(spark, folder, "fact-changes")
    old_fact = wh.read("f_order", schemas.F_ORDER)
    feed, dims = _new_dimensions(spark, folder, wh)
    staged = resolve_keys(feed, dims["d_craftsman"], dims["d_customer"], dims["d_product"])
    return quality.fact_state_changes(old_fact, collapse_staged(staged))


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh customer ids for the batch's new (name, e-mail) keys, above the largest existing id."""
    spec = schemas.CUSTOMER_DIM
    dim = common.star(spark, folder)["d_customer"]
    keys = list(spec.key)
    new_keys = (
        candidates(common.feed(spark, folder), spec).select(*keys).where(all_present(keys)).distinct()
        .join(dim.select(*keys), keys, "left_anti")
    )
    return assign_ids(new_keys, spec.id, max_id(dim, spec.id), keys).select(spec.id, *keys)


def star_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Facts joined to their dimensions with completion days, month and the four load times."""
    return common.lines(spark, folder)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose product, craftsman or customer id has no dimension row."""
    s = common.star(spark, folder)
    return quality.orphan_facts(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"])


def product_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Products kept at several prices in the product dimension."""
    return quality.product_price_versions(common.star(spark, folder)["d_product"])


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys held by several rows of a dimension."""
    return quality.duplicate_dimension_keys(common.star(spark, folder))


def negative_completion_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines completed before they were created."""
    return common.lines(spark, folder, load_times=False).where(F.col("diff_order_date") < 0).select(
        "order_id", "customer_id", "report_period", "order_status", "diff_order_date")

