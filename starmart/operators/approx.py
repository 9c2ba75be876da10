"""Approximate monthly measures for dashboards over very large stars.

Each uses a fixed-size sketch per group (a quantile summary or a
HyperLogLog register set), so the partial aggregates shuffled are bounded
no matter how many lines a customer or month holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
MEDIAN_ACCURACY = 10_000
# HyperLogLog relative standard deviation for distinct customers.
DISTINCT_RSD = 0.01


def approx_median_days(lines: DataFrame, keys: list[str] = ("customer_id", "report_period")) -> DataFrame:
    """Per group, a median of completion days within a rank error of 1/10,000; 0 when none."""
    return lines.groupBy(*keys).agg(
        F.coalesce(F.percentile_approx("diff_order_date", 0.5, MEDIAN_ACCURACY).cast("double"),
                   F.lit(0.0)).alias("approx_median")
    )


def approx_distinct_customers(lines: DataFrame) -> DataFrame:
    """Per month, the number of distinct buying customers (HyperLogLog, 1% standard error)."""
    return lines.groupBy("report_period").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("approx_customers")
    )


def heavy_categories(lines: DataFrame, support: float = 0.05, slack: float = 0.01) -> DataFrame:
    """Per month, the categories holding at least ``support`` of the month's lines.

    Category counts per month are few and pre-aggregated map-side, so they
    are counted exactly; a category is reported when its count reaches
    ``support - slack/2`` of the month (so every category at ``support``
    appears and none below ``support - slack``).
    """
    counts = lines.groupBy("report_period", "product_type").agg(F.count(F.lit(1)).alias("approx_orders"))
    totals = lines.groupBy("report_period").agg(F.count(F.lit(1)).alias("_lines"))
    threshold = F.lit(support - slack / 2) * F.col("_lines")
    joined = counts.join(totals, counts.report_period.eqNullSafe(totals.report_period)).drop(totals.report_period)
    return joined.where(F.col("approx_orders") >= threshold).select("report_period", "product_type", "approx_orders")
