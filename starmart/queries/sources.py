"""Queries over the four order systems and the consolidated feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators import quality
from starmart.plans.warehouse import QUARANTINE_TABLE, quarantine, stage_feed
from starmart.queries import common
from starmart.sources import systems
from starmart.sources.store import Warehouse, new_run_folder


def consolidate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated 19-column order feed, staged for the star load."""
    wh = Warehouse(spark, new_run_folder(spark, "consolidate"))
    return stage_feed(wh, common.feed(spark, folder))


def read_wide_source(spark: SparkSession, folder: str) -> DataFrame:
    """System 1's denormalised orders in feed layout, repeats kept."""
    return systems.from_wide(common.sources(spark, folder)["src1_market_wide"])


def read_catalogue_source(spark: SparkSession, folder: str) -> DataFrame:
    """System 2's orders joined to its craftsman-product catalogue, in feed layout."""
    s = common.sources(spark, folder)
    return systems.from_catalogue(s["src2_masters_products"], s["src2_orders_customers"])


def read_normalised_source(spark: SparkSession, folder: str) -> DataFrame:
    """System 3's orders joined to its craftsmen and customers, in feed layout."""
    s = common.sources(spark, folder)
    return systems.from_normalised(s["src3_orders"], s["src3_craftsmen"], s["src3_customers"])


def read_external_source(spark: SparkSession, folder: str) -> DataFrame:
    """The external system's orders joined to its customers, in feed layout."""
    s = common.sources(spark, folder)
    return systems.from_external(s["ext_products_orders"], s["ext_customers"])


def orphan_source_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Source order rows the consolidation drops, per system and missing reference."""
    return quality.orphan_source_orders(common.sources(spark, folder))


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows occurring more than once across or within the systems."""
    return quality.cross_source_duplicates(systems.system_feeds(common.sources(spark, folder)))


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and distinct values of every source column."""
    return quality.null_profile(common.sources(spark, folder))


def craftsman_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct craftsman attribute rows of the feed."""
    return common.feed(spark, folder).select(*schemas.CRAFTSMAN_DIM.attributes).distinct()


def customer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer attribute rows of the feed."""
    return common.feed(spark, folder).select(*schemas.CUSTOMER_DIM.attributes).distinct()


def product_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product attribute rows of the feed."""
    return common.feed(spark, folder).select(*schemas.PRODUCT_DIM.attributes).distinct()


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys the batch gives several attribute versions."""
    return quality.dimension_key_conflicts(common.feed(spark, folder))


def fact_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch orders collapsing onto one fact key."""
    return quality.fact_key_conflicts(common.feed(spark, folder))


def quarantine_null_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a null business-key part, written apart from the feed."""
    wh = Warehouse(spark, new_run_folder(spark, "quarantine"))
    feed = stage_feed(wh, common.feed(spark, folder))
    return wh.write(QUARANTINE_TABLE, quarantine(feed))
