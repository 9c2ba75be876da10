"""The four order systems, conformed to the 19-column order feed.

Each system normalises its data differently; every reader joins its order
table to the system's own lookups with inner, plain-equality joins (an
order whose reference is missing or null drops out, and a reference listed
twice repeats the order) and returns the feed columns in feed order.
Values are passed through unchanged: no trimming, case folding or Unicode
normalisation, because the warehouse keys on exact text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import FEED_COLUMNS

_ORDER = ["order_id", "order_created_date", "order_completion_date", "order_status"]
_CRAFTSMAN = ["craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]
_PRODUCT = ["product_id", "product_name", "product_description", "product_type", "product_price"]
_CUSTOMER = ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"]

# Short system names used in lineage columns.
SYSTEMS = ("src1", "src2", "src3", "ext")


def _take(alias: str, columns: list[str]) -> list:
    return [F.col(f"{alias}.{c}").alias(c) for c in columns]


def from_wide(wide: DataFrame) -> DataFrame:
    """System 1 stores every order fully denormalised: project the feed columns."""
    return wide.select(*FEED_COLUMNS)


def from_catalogue(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """System 2: orders with their customer, joined to the craftsman-product catalogue.

    Craftsman and product columns come from the catalogue row matched on
    ``product_id`` and ``craftsman_id``.
    """
    o, c = orders.alias("o"), catalogue.alias("c")
    cond = (F.col("o.product_id") == F.col("c.product_id")) & (
        F.col("o.craftsman_id") == F.col("c.craftsman_id")
    )
    return o.join(c, cond, "inner").select(
        *_take("o", _ORDER), *_take("c", _CRAFTSMAN), *_take("c", _PRODUCT), *_take("o", _CUSTOMER)
    )


def from_normalised(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """System 3: orders carrying their product, joined to craftsmen and customers by id."""
    o, m, c = orders.alias("o"), craftsmen.alias("m"), customers.alias("c")
    return (
        o.join(m, F.col("o.craftsman_id") == F.col("m.craftsman_id"), "inner")
        .join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner")
        .select(*_take("o", _ORDER), *_take("m", _CRAFTSMAN), *_take("o", _PRODUCT), *_take("c", _CUSTOMER))
    )


def from_external(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External system: orders with product and craftsman, joined to its customers by id."""
    o, c = orders.alias("o"), customers.alias("c")
    return o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner").select(
        *_take("o", _ORDER), *_take("o", _CRAFTSMAN), *_take("o", _PRODUCT), *_take("c", _CUSTOMER)
    )


def system_feeds(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four systems' feeds, keyed by short system name."""
    return {
        "src1": from_wide(sources["src1_market_wide"]),
        "src2": from_catalogue(sources["src2_masters_products"], sources["src2_orders_customers"]),
        "src3": from_normalised(sources["src3_orders"], sources["src3_craftsmen"], sources["src3_customers"]),
        "ext": from_external(sources["ext_products_orders"], sources["ext_customers"]),
    }


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """All rows of the feeds, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def consolidate(*feeds: DataFrame) -> DataFrame:
    """Distinct rows of the union of the feeds, comparing all columns, null equal to null.

    One aggregation over the union: the map-side partial step collapses
    repeated rows (including a hot group of copies) before the shuffle.
    """
    return union_feeds(list(feeds)).distinct()


def consolidate_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """The de-duplicated order feed of all four systems."""
    return consolidate(*system_feeds(sources).values())
