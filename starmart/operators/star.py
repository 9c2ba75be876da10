"""Loading the star: dimension upserts, surrogate-key lookup and the fact upsert.

Identity across systems is the exact business key: name and e-mail for
people, name, description and price for products (a new price is a new
product).  Source ids never reach the warehouse; they only serve the joins
inside one system.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import day_diff, report_period
from starmart.operators.upsert import collapse, upsert, upsert_counted
from starmart.schemas import (
    CRAFTSMAN_DIM,
    CUSTOMER_DIM,
    ORDER_FACT,
    PRODUCT_DIM,
    STAGED_FACT_COLUMNS,
    TableSpec,
)


def candidates(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct attribute rows of the feed for one dimension, null equal to null."""
    return feed.select(*spec.attributes).distinct()


def load_dimension(
    dimension: DataFrame, feed: DataFrame, spec: TableSpec, run_ts: dt.datetime, touch: str = "always"
) -> DataFrame:
    """Next state of a dimension after merging the feed's candidates on the business key."""
    return upsert(dimension, candidates(feed, spec), spec, run_ts, touch)


def load_dimension_counted(dimension: DataFrame, feed: DataFrame, spec: TableSpec, run_ts: dt.datetime,
                           touch: str = "always", last_id: int | None = None) -> tuple[DataFrame, int]:
    """``load_dimension`` starting from a known last id, also returning the new last id."""
    return upsert_counted(dimension, candidates(feed, spec), spec, run_ts, touch, last_id=last_id)


def load_craftsmen(dim: DataFrame, feed: DataFrame, run_ts: dt.datetime, touch: str = "always") -> DataFrame:
    return load_dimension(dim, feed, CRAFTSMAN_DIM, run_ts, touch)


def load_products(dim: DataFrame, feed: DataFrame, run_ts: dt.datetime, touch: str = "always") -> DataFrame:
    return load_dimension(dim, feed, PRODUCT_DIM, run_ts, touch)


def load_customers(dim: DataFrame, feed: DataFrame, run_ts: dt.datetime, touch: str = "always") -> DataFrame:
    return load_dimension(dim, feed, CUSTOMER_DIM, run_ts, touch)


def resolve_keys(
    feed: DataFrame, craftsmen: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Swap each feed row's business keys for the dimensions' surrogate ids.

    Inner joins with plain equality: a null key part never matches, so the
    row drops out, and a key held by several dimension rows repeats it.
    Only the key and id columns of each dimension are read.  Products come
    before customers, so that their long descriptions are shuffled only once.
    """
    rows = feed.drop("order_id", "craftsman_id", "customer_id", "product_id")
    rows = rows.join(craftsmen.select(CRAFTSMAN_DIM.id, *CRAFTSMAN_DIM.key), list(CRAFTSMAN_DIM.key))
    rows = rows.join(products.select(PRODUCT_DIM.id, *PRODUCT_DIM.key), list(PRODUCT_DIM.key))
    rows = rows.join(customers.select(CUSTOMER_DIM.id, *CUSTOMER_DIM.key), list(CUSTOMER_DIM.key))
    return rows.select(*STAGED_FACT_COLUMNS)


def load_facts(fact: DataFrame, staged: DataFrame, run_ts: dt.datetime, touch: str = "always") -> DataFrame:
    """Next state of the fact table after merging staged rows on the four-part fact key."""
    return upsert(fact, staged, ORDER_FACT, run_ts, touch)


def collapse_staged(staged: DataFrame) -> DataFrame:
    """Staged facts reduced to one row per fact key, as the fact load merges them."""
    return collapse(
        staged.where(F.col("order_created_date").isNotNull()), list(ORDER_FACT.key), list(ORDER_FACT.update)
    )


LOAD_TIMES = ["fact_load_dttm", "craftsman_load_dttm", "customer_load_dttm", "product_load_dttm"]


def order_lines(
    fact: DataFrame,
    craftsmen: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_attributes: bool = True,
    load_times: bool = True,
) -> DataFrame:
    """Facts joined to their three dimensions by id: one row per matched fact.

    Adds the days from creation to completion and the creation month.  The
    report reads the narrow form (no customer text, which it attaches after
    aggregating); change detection reads the four load times.
    """
    f = fact.select(
        "order_id", "customer_id", "craftsman_id", "product_id", "order_status",
        day_diff().alias("diff_order_date"), report_period().alias("report_period"),
        F.col("load_dttm").alias("fact_load_dttm"),
    )
    c_cols = ["customer_id"] + (
        ["customer_name", "customer_address", "customer_birthday", "customer_email"] if customer_attributes else []
    )
    m = craftsmen.select("craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm"))
    c = customers.select(*c_cols, F.col("load_dttm").alias("customer_load_dttm"))
    p = products.select(
        "product_id", "product_price", "product_type", F.col("load_dttm").alias("product_load_dttm")
    )
    lines = f.join(m, "craftsman_id").join(c, "customer_id").join(p, "product_id")
    columns = ["order_id", *c_cols, "craftsman_id", "product_id", "product_price", "product_type",
               "order_status", "diff_order_date", "report_period"]
    if load_times:
        columns += LOAD_TIMES
    return lines.select(*columns)


def star_view(fact: DataFrame, craftsmen: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with the attributes of their dimensions, for inspecting a load.

    Products, which have the longest text, are joined last: each join shuffles what the
    earlier ones added.
    """
    f = fact.select(
        "order_id", "craftsman_id", "customer_id", "product_id", "order_created_date",
        "order_completion_date", "order_status", F.col("load_dttm").alias("fact_load_dttm"),
    )
    m = craftsmen.select("craftsman_id", "craftsman_name", "craftsman_email", "craftsman_address")
    p = products.select("product_id", "product_name", "product_description", "product_price", "product_type")
    c = customers.select("customer_id", "customer_name", "customer_email", "customer_address", "customer_birthday")
    return f.join(c, "customer_id").join(m, "craftsman_id").join(p, "product_id").select(
        "order_id", "order_created_date", "order_completion_date", "order_status", "fact_load_dttm",
        "craftsman_name", "craftsman_email", "craftsman_address", "product_name", "product_description",
        "product_price", "product_type", "customer_name", "customer_email", "customer_address",
        "customer_birthday",
    )
