"""Customers followed from the month of their first order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import MONEY


def _month_number(period: str) -> Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def retention(lines: DataFrame) -> DataFrame:
    """Per first month and months since then: who ordered again, and for how much.

    Lines are added up per customer and month first, so that a customer with very many lines
    weighs no more than another in what follows.  Lines without a month don't count.
    """
    months = lines.where("report_period is not null").groupBy("customer_id", "report_period").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_price").alias("money"))
    first = months.groupBy("customer_id").agg(F.min("report_period").alias("cohort_period"))
    sizes = first.groupBy("cohort_period").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (_month_number("report_period") - _month_number("cohort_period")).alias("months_since")
    followed = months.join(first, "customer_id").groupBy("cohort_period", since).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("count_order"), F.sum("money").cast(MONEY).alias("customer_money"))
    return followed.join(sizes, "cohort_period").select(
        "cohort_period", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retained_share"),
        "count_order", "customer_money")
