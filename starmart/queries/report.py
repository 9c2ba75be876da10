"""Queries computing the monthly customer report and its parts over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import approx
from starmart.operators import incremental as inc
from starmart.operators import report as rep
from starmart.operators.cohorts import retention
from starmart.queries import common


def _narrow(spark: SparkSession, folder: str) -> DataFrame:
    return common.lines(spark, folder, customer_attributes=False, load_times=False)


def build_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly customer report over the whole star."""
    return rep.customer_report(_narrow(spark, folder), common.star(spark, folder)["d_customer"])


def customer_report_monthly_tops(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report with favourites taken within each month."""
    return rep.customer_report(_narrow(spark, folder), common.star(spark, folder)["d_customer"], top_scope="month")


def customer_report_all_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report with one row per tied favourite category."""
    return rep.customer_report(_narrow(spark, folder), common.star(spark, folder)["d_customer"], ties="all")


def craftsman_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly craftsman report over the whole star."""
    return rep.craftsman_report(_narrow(spark, folder), common.star(spark, folder)["d_craftsman"])


def legacy_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The original job's first-load report rows, with how many times each was repeated."""
    return rep.legacy_report(_narrow(spark, folder), common.star(spark, folder)["d_customer"])


def monthly_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Money, commission, order count and mean price per customer and month."""
    return rep.spend(_narrow(spark, folder))


def median_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median completion days per customer and month."""
    return rep.completion_median(_narrow(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by status per customer and month."""
    return rep.status_counts(_narrow(spark, folder))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer and category over all months."""
    return rep.frequencies(_narrow(spark, folder), ["customer_id"], "product_type")


def craftsman_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer and craftsman over all months."""
    return rep.frequencies(_narrow(spark, folder), ["customer_id"], "craftsman_id")


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's favourite category and its order count."""
    freq = rep.frequencies(_narrow(spark, folder), ["customer_id"], "product_type")
    return rep.top_value(freq, ["customer_id"], "product_type", "orders", "top_product_category", "category_orders")


def top_category_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every category tied at each customer's maximum."""
    freq = rep.frequencies(_narrow(spark, folder), ["customer_id"], "product_type")
    return rep.top_ties(freq, ["customer_id"], "product_type", "orders").withColumnRenamed("orders", "category_orders")


def top_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's favourite craftsman and its order count."""
    freq = rep.frequencies(_narrow(spark, folder), ["customer_id"], "craftsman_id")
    return rep.top_value(freq, ["customer_id"], "craftsman_id", "orders", "top_craftsman_id", "craftsman_orders")


def platform_revenue_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Commission, spend, orders and buying customers per month, from the report."""
    return rep.revenue_by_period(build_customer_report(spark, folder))


def recompute_customers_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report restated for customers whose row changed after the last refresh."""
    s = common.star(spark, folder)
    chosen = s["d_customer"].where(F.col("load_dttm") > F.lit(common.MARK)).select("customer_id")
    history = inc.history_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"], chosen)
    return rep.customer_report(history, s["d_customer"])


def _delta(spark: SparkSession, folder: str) -> DataFrame:
    s = common.star(spark, folder)
    return inc.delta_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"], common.MARK)


def changed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose fact or dimension rows were loaded after the last refresh."""
    return _delta(spark, folder).select(*inc.DELTA_COLUMNS)


def next_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest load time among lines changed since the last refresh."""
    return inc.next_watermark(_delta(spark, folder))


def late_order_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation month, the share of facts loaded more than ten days after creation."""
    return inc.late_loads(common.star(spark, folder)["f_order"], days=10)


def approx_median_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median completion days per customer and month."""
    return approx.approx_median_days(_narrow(spark, folder))


def approx_distinct_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return approx.approx_distinct_customers(_narrow(spark, folder))


def approx_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter categories per month with their order counts."""
    return approx.heavy_categories(_narrow(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-order month of customers, how many order again in each later month, and what they spend."""
    return retention(common.lines(spark, folder, customer_attributes=False, load_times=False))
