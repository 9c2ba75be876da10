"""Checks that guard the loads: constraints, profiles, conflicts and orphans.

Each check is one or a few aggregations whose output is bounded by the
number of problems found (or by the number of columns), never by the
table size, so they can run before every load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import all_present, differs, names_where
from starmart.operators.upsert import collapse
from starmart.schemas import CRAFTSMAN_DIM, CUSTOMER_DIM, DIMENSIONS, ORDER_FACT, PRODUCT_DIM, TableSpec
from starmart.sources.systems import union_feeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def violations(df: DataFrame, not_null: list[str], unique: list[list[str]]) -> DataFrame:
    """Rows breaking not-null and uniqueness rules.

    One row per rule and column with violations: ``not_null`` counts the
    rows holding a null in the column; ``unique`` counts the rows whose
    key value (nulls being values) occurs more than once.
    """
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    stacked = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violating_rows"))
        for c in not_null
    ])).alias("v")).select(F.lit("not_null").alias("rule"), "v.column_name", "v.violating_rows")
    parts = [stacked]
    for key in unique:
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(dup.agg(F.sum("_n").cast("bigint").alias("violating_rows")).select(
            F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("column_name"), "violating_rows"))
    out = _union(parts)
    return out.where(F.col("violating_rows") > 0)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls and exact distinct non-null values."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
            *[F.count_distinct(F.col(c)).alias(f"_dist_{i}") for i, c in enumerate(cols)],
        )
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").cast("bigint").alias("null_count"),
                     F.col(f"_dist_{i}").cast("bigint").alias("distinct_count"))
            for i, c in enumerate(cols)
        ]))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                rows.alias("p")).select(
            "table_name", "p.column_name", "row_count", "p.null_count", "p.distinct_count"))
    return _union(parts)


_KEY_LAYOUT = ["dimension", "key_name", "key_email", "key_description", "key_price"]


def _key_columns(spec: TableSpec) -> list:
    """A dimension's business key in the common (name, email, description, price) layout."""
    if spec is PRODUCT_DIM:
        return [F.col("product_name").alias("key_name"), F.lit(None).cast("string").alias("key_email"),
                F.col("product_description").alias("key_description"), F.col("product_price").alias("key_price")]
    prefix = spec.key[0].split("_")[0]
    return [F.col(f"{prefix}_name").alias("key_name"), F.col(f"{prefix}_email").alias("key_email"),
            F.lit(None).cast("string").alias("key_description"), F.lit(None).cast("decimal(15,2)").alias("key_price")]


def _label(spec: TableSpec) -> str:
    return spec.name[2:]


def dimension_key_conflicts(feed: DataFrame) -> DataFrame:
    """Business keys to which the batch gives several attribute versions (null keys skipped)."""
    parts = []
    for spec in DIMENSIONS:
        cands = feed.select(*spec.attributes).distinct().where(all_present(list(spec.key)))
        keyed = cands.select(F.lit(_label(spec)).alias("dimension"), *_key_columns(spec))
        parts.append(keyed.groupBy(*_KEY_LAYOUT).agg(F.count(F.lit(1)).alias("versions"))
                     .where(F.col("versions") >= 2))
    return _union(parts)


def duplicate_dimension_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Business keys held by several rows of a dimension, null equal to null."""
    parts = []
    for spec in DIMENSIONS:
        keyed = dims[spec.name].select(F.lit(_label(spec)).alias("dimension"), *_key_columns(spec),
                                       F.col(spec.id).alias("_id"))
        parts.append(keyed.groupBy(*_KEY_LAYOUT).agg(
            F.count(F.lit(1)).alias("rows"), F.min("_id").alias("min_id"), F.max("_id").alias("max_id"))
            .where(F.col("rows") >= 2))
    return _union(parts)


FACT_BUSINESS_KEY = ["craftsman_name", "craftsman_email", "customer_name", "customer_email",
                     "product_name", "product_description", "product_price", "order_created_date"]


def fact_key_conflicts(feed: DataFrame) -> DataFrame:
    """Fact keys (in business terms) held by several feed rows, with their state versions."""
    return (
        feed.where(all_present(FACT_BUSINESS_KEY))
        .groupBy(*FACT_BUSINESS_KEY)
        .agg(F.count(F.lit(1)).alias("feed_rows"),
             F.count_distinct(F.struct("order_completion_date", "order_status")).alias("versions"))
        .where(F.col("feed_rows") >= 2)
    )


def product_price_versions(products: DataFrame) -> DataFrame:
    """Products (name and description) kept at several prices in the product dimension."""
    return (
        products.where(all_present(["product_name", "product_description"]))
        .groupBy("product_name", "product_description")
        .agg(F.count_distinct("product_price").alias("versions"), F.min("product_price").alias("min_price"),
             F.max("product_price").alias("max_price"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("versions") >= 2)
    )


def orphan_facts(fact: DataFrame, craftsmen: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts whose product, craftsman or customer id has no dimension row."""
    def present(dim: DataFrame, id_col: str, flag: str) -> DataFrame:
        return dim.select(id_col).distinct().withColumn(flag, F.lit(True))

    joined = (
        fact.select("order_id", "product_id", "craftsman_id", "customer_id")
        .join(present(products, "product_id", "_p"), "product_id", "left")
        .join(present(craftsmen, "craftsman_id", "_m"), "craftsman_id", "left")
        .join(present(customers, "customer_id", "_c"), "customer_id", "left")
    )
    missing = names_where({"product": F.col("_p").isNull(), "craftsman": F.col("_m").isNull(),
                           "customer": F.col("_c").isNull()})
    return joined.where(F.col("_p").isNull() | F.col("_m").isNull() | F.col("_c").isNull()).select(
        "order_id", missing.alias("missing"))


def unmatched_lookups(feed: DataFrame, craftsmen: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Feed rows that would find no dimension row at key lookup, with the failed lookups named."""
    def keys(dim: DataFrame, spec: TableSpec, flag: str) -> DataFrame:
        return dim.select(*spec.key).where(all_present(list(spec.key))).distinct().withColumn(flag, F.lit(True))

    joined = (
        feed.join(keys(craftsmen, CRAFTSMAN_DIM, "_m"), list(CRAFTSMAN_DIM.key), "left")
        .join(keys(customers, CUSTOMER_DIM, "_c"), list(CUSTOMER_DIM.key), "left")
        .join(keys(products, PRODUCT_DIM, "_p"), list(PRODUCT_DIM.key), "left")
    )
    missing = names_where({"craftsman": F.col("_m").isNull(), "customer": F.col("_c").isNull(),
                           "product": F.col("_p").isNull()})
    return joined.where(F.col("_m").isNull() | F.col("_c").isNull() | F.col("_p").isNull()).select(
        "order_id", "order_created_date", "customer_name", "customer_email", missing.alias("missing"))


def changed_attributes(dim: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Dimension rows whose update columns the batch changes (null-safe), old beside new."""
    key, update = list(spec.key), list(spec.update)
    cands = collapse(feed.select(*spec.attributes).distinct().where(all_present(key)), key, update)
    new = cands.select(*key, *[F.col(c).alias(f"_new_{c}") for c in update])
    joined = dim.join(new, key)
    change = reduce(lambda a, b: a | b, [differs(c, f"_new_{c}") for c in update])
    return joined.where(change)


def fact_state_changes(fact: DataFrame, staged_collapsed: DataFrame) -> DataFrame:
    """Existing facts whose completion date or status the batch changes, old beside new."""
    key = list(ORDER_FACT.key)
    new = staged_collapsed.select(*key, F.col("order_completion_date").alias("new_completion_date"),
                                  F.col("order_status").alias("new_status"))
    joined = fact.join(new, key)
    change = differs("order_status", "new_status") | differs("order_completion_date", "new_completion_date")
    return joined.where(change).select(
        "order_id", F.col("order_status").alias("old_status"), "new_status",
        F.col("order_completion_date").alias("old_completion_date"), "new_completion_date")


def orphan_source_orders(sources: dict[str, DataFrame]) -> DataFrame:
    """Source order rows the consolidation's inner joins drop, per system and missing reference."""
    def orphans(orders: DataFrame, lookup: DataFrame, keys: list[str], system: str, reason: str) -> DataFrame:
        ref = lookup.select(*keys).where(all_present(keys)).distinct()
        lost = orders.join(ref, keys, "left_anti")
        return lost.agg(F.count(F.lit(1)).alias("orphan_rows"),
                        F.count_distinct("order_id").alias("orphan_orders")).select(
            F.lit(system).alias("system"), F.lit(reason).alias("reason"), "orphan_rows", "orphan_orders")

    return _union([
        orphans(sources["src2_orders_customers"], sources["src2_masters_products"],
                ["product_id", "craftsman_id"], "src2", "catalogue"),
        orphans(sources["src3_orders"], sources["src3_craftsmen"], ["craftsman_id"], "src3", "craftsman"),
        orphans(sources["src3_orders"], sources["src3_customers"], ["customer_id"], "src3", "customer"),
        orphans(sources["ext_products_orders"], sources["ext_customers"], ["customer_id"], "ext", "customer"),
    ])


def cross_source_duplicates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed rows occurring more than once before de-duplication, with the systems holding them.

    The per-row system list holds at most four names, so collecting it is bounded.
    """
    tagged = union_feeds([df.withColumn("_system", F.lit(name)) for name, df in feeds.items()])
    columns = [c for c in tagged.columns if c != "_system"]
    return (
        tagged.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("_system")).alias("systems"))
        .where(F.col("occurrences") >= 2)
    )
