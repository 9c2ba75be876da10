"""The monthly customer report.

One row per customer and creation month: spend, platform commission,
order count, mean price, median completion days, counts by status, and
the customer's favourite category and craftsman.

Everything is an aggregation with a map-side partial step, never a
window over a customer's lines: a reseller holding a large share of all
orders is reduced to a handful of partial rows per task before any
shuffle.  Favourites are chosen with ``min`` over ``(-count, value)`` on
the per-value counts, which also reduces partially.  Customer text is
attached after aggregating, so it never travels with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import (
    STATUS_CREATED,
    STATUS_DELIVERY,
    STATUS_DONE,
    STATUS_IN_PROGRESS,
    commission,
    mean_price,
    median_days,
    money_total,
    not_done_count,
    status_count,
)
from starmart.operators.upsert import assign_ids
from starmart.schemas import AVG_MONEY, CRAFTSMAN_REPORT_COLUMNS, MEDIAN_DAYS, MONEY, REPORT_COLUMNS
from starmart.sources.store import staged

PERIOD_KEY = ["customer_id", "report_period"]
CUSTOMER_ATTRIBUTES = ["customer_name", "customer_address", "customer_birthday", "customer_email"]
CRAFTSMAN_PERIOD_KEY = ["craftsman_id", "report_period"]
CRAFTSMAN_ATTRIBUTES = ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a null month is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def spend(lines: DataFrame, keys: list[str] = PERIOD_KEY) -> DataFrame:
    """Money, commission, order count and mean price per group."""
    return lines.groupBy(*keys).agg(
        money_total().alias("customer_money"),
        commission(F.sum("product_price")).alias("platform_money"),
        F.count(F.lit(1)).alias("count_order"),
        mean_price().alias("avg_price_order"),
    )


def completion_median(lines: DataFrame, keys: list[str] = PERIOD_KEY) -> DataFrame:
    """Exact median completion days per group; 0 when no line has both dates."""
    return lines.groupBy(*keys).agg(median_days().alias("median_time_order_completed"))


def status_counts(lines: DataFrame, keys: list[str] = PERIOD_KEY) -> DataFrame:
    """Lines per group and lines in each named status; open = non-null and not done."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count_order"),
        status_count(STATUS_CREATED).alias("count_order_created"),
        status_count(STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        status_count(STATUS_DELIVERY).alias("count_order_delivery"),
        status_count(STATUS_DONE).alias("count_order_done"),
        not_done_count().alias("count_order_not_done"),
    )


def period_metrics(lines: DataFrame, keys: list[str] = PERIOD_KEY) -> DataFrame:
    """All per-group measures of the report in one aggregation."""
    return lines.groupBy(*keys).agg(
        money_total().alias("customer_money"),
        commission(F.sum("product_price")).alias("platform_money"),
        F.count(F.lit(1)).alias("count_order"),
        mean_price().alias("avg_price_order"),
        median_days().alias("median_time_order_completed"),
        status_count(STATUS_CREATED).alias("count_order_created"),
        status_count(STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        status_count(STATUS_DELIVERY).alias("count_order_delivery"),
        status_count(STATUS_DONE).alias("count_order_done"),
        not_done_count().alias("count_order_not_done"),
    )


def frequencies(lines: DataFrame, keys: list[str], value: str, name: str = "orders") -> DataFrame:
    """Lines per group and value (a null value counts as a value of its own)."""
    return lines.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(name))


def top_value(freq: DataFrame, keys: list[str], value: str, count: str,
              out_value: str | None = None, out_count: str | None = None) -> DataFrame:
    """Per group, one value with the greatest count; ties go to the smallest value, and to null only if nothing else ties."""
    best = F.min(F.struct((-F.col(count)).alias("_neg"), F.col(value).isNull().alias("_null"), F.col(value).alias("_v")))
    return freq.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col("_best._v").alias(out_value or value),
        (-F.col("_best._neg")).alias(out_count or count),
    )


def top_ties(freq: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Per group, every value whose count equals the group's greatest (rank 1 with ties)."""
    peak = freq.groupBy(*keys).agg(F.max(count).alias("_peak"))
    return join_on(freq, peak, keys).where(F.col(count) == F.col("_peak")).drop("_peak")


def favourites(lines: DataFrame, scope: list[str], ties: str = "first") -> DataFrame:
    """Favourite category and craftsman per ``scope``; ``ties="all"`` keeps tied categories."""
    cats = frequencies(lines, scope, "product_type", "_n")
    if ties == "all":
        top_cat = top_ties(cats, scope, "product_type", "_n").select(
            *scope, F.col("product_type").alias("top_product_category"))
    elif ties == "first":
        top_cat = top_value(cats, scope, "product_type", "_n", "top_product_category").drop("_n")
    else:
        raise ValueError("ties must be 'first' or 'all'")
    crafts = frequencies(lines, scope, "craftsman_id", "_n")
    top_craft = top_value(crafts, scope, "craftsman_id", "_n", "top_craftsman_id").drop("_n")
    return join_on(top_cat, top_craft, scope)


SUMMARY_KEY = ["customer_id", "report_period", "product_type", "craftsman_id", "order_status", "diff_order_date"]


def line_summary(lines: DataFrame) -> DataFrame:
    """What every report measure can be derived from: customer, month, category, craftsman, status, days and price.

    It is written to the shared folder, so the star is scanned and joined once
    per report (not once per measure) and a lost executor does not send the
    totals and favourites back to the fact scan.  Lines are not grouped here:
    few share all these values, so grouping would hold nearly every line of a
    task in memory and shuffle it once more.  ``lines`` counts rows; the price
    sum and count keep the mean exact.
    """
    return staged(lines.select(
        *SUMMARY_KEY,
        F.lit(1).cast("bigint").alias("lines"),
        F.col("product_price").alias("price_sum"),
        F.col("product_price").isNotNull().cast("bigint").alias("price_count"),
    ), "report-lines")


def _status_lines(status: str) -> Column:
    return F.sum(F.when(F.col("order_status") == F.lit(status), F.col("lines")).otherwise(F.lit(0)))


def summary_metrics(summary: DataFrame, keys: list[str] = PERIOD_KEY) -> DataFrame:
    """The report's per-month measures from ``line_summary`` rows."""
    total = F.sum("price_sum")
    return summary.groupBy(*keys).agg(
        total.cast(MONEY).alias("customer_money"),
        commission(total).alias("platform_money"),
        F.sum("lines").alias("count_order"),
        (total.cast("decimal(25,2)") / F.sum("price_count").cast("decimal(20,0)")).cast(AVG_MONEY)
        .alias("avg_price_order"),
        F.coalesce(F.percentile("diff_order_date", F.lit(0.5), F.col("lines")), F.lit(0.0)).cast(MEDIAN_DAYS)
        .alias("median_time_order_completed"),
        _status_lines(STATUS_CREATED).alias("count_order_created"),
        _status_lines(STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        _status_lines(STATUS_DELIVERY).alias("count_order_delivery"),
        _status_lines(STATUS_DONE).alias("count_order_done"),
        F.sum(F.when(F.col("order_status") != F.lit(STATUS_DONE), F.col("lines")).otherwise(F.lit(0)))
        .alias("count_order_not_done"),
    )


def summary_favourites(summary: DataFrame, scope: list[str], ties: str = "first") -> DataFrame:
    """Favourite category and craftsman per ``scope`` from ``line_summary`` rows."""
    cats = summary.groupBy(*scope, "product_type").agg(F.sum("lines").alias("_n"))
    if ties == "all":
        top_cat = top_ties(cats, scope, "product_type", "_n").select(
            *scope, F.col("product_type").alias("top_product_category"))
    elif ties == "first":
        top_cat = top_value(cats, scope, "product_type", "_n", "top_product_category").drop("_n")
    else:
        raise ValueError("ties must be 'first' or 'all'")
    crafts = summary.groupBy(*scope, "craftsman_id").agg(F.sum("lines").alias("_n"))
    top_craft = top_value(crafts, scope, "craftsman_id", "_n", "top_craftsman_id").drop("_n")
    return join_on(top_cat, top_craft, scope)


def customer_report(
    lines: DataFrame,
    customers: DataFrame,
    top_scope: str = "customer",
    ties: str = "first",
) -> DataFrame:
    """The monthly customer report over ``lines`` (narrow star lines).

    ``top_scope="customer"`` picks favourites over all of a customer's
    months; ``"month"`` within each month.  Customer attributes come from
    ``customers`` by id, after aggregation.
    """
    if top_scope == "customer":
        scope = ["customer_id"]
    elif top_scope == "month":
        scope = list(PERIOD_KEY)
    else:
        raise ValueError("top_scope must be 'customer' or 'month'")
    summary = line_summary(lines)
    report = join_on(summary_metrics(summary), summary_favourites(summary, scope, ties), scope)
    attrs = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return staged(report.join(attrs, "customer_id").select(*REPORT_COLUMNS), "customer-report")


def craftsman_report(lines: DataFrame, craftsmen: DataFrame, top_scope: str = "craftsman") -> DataFrame:
    """The monthly craftsman report over ``lines`` (narrow star lines).

    One row per craftsman and creation month with the customer report's
    measures over the orders the craftsman received: their total price
    (``craftsman_money``, commission included), the platform's commission,
    order count, mean price, median completion days, orders by status and
    the craftsman's favourite category (over all months with
    ``top_scope="craftsman"``, within the month with ``"month"``; ties go
    to the smallest category).  It regroups the same stored line
    summary as the customer report, whose key already holds the craftsman,
    so the star is read once and no line is shuffled by craftsman.
    """
    if top_scope == "craftsman":
        scope = ["craftsman_id"]
    elif top_scope == "month":
        scope = list(CRAFTSMAN_PERIOD_KEY)
    else:
        raise ValueError("top_scope must be 'craftsman' or 'month'")
    summary = line_summary(lines)
    metrics = summary_metrics(summary, CRAFTSMAN_PERIOD_KEY).withColumnRenamed("customer_money", "craftsman_money")
    cats = summary.groupBy(*scope, "product_type").agg(F.sum("lines").alias("_n"))
    top_cat = top_value(cats, scope, "product_type", "_n", "top_product_category").drop("_n")
    attrs = craftsmen.select("craftsman_id", *CRAFTSMAN_ATTRIBUTES)
    report = join_on(metrics, top_cat, scope).join(attrs, "craftsman_id")
    return staged(report.select(*CRAFTSMAN_REPORT_COLUMNS), "craftsman-report")


def legacy_report(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The report rows the original SQL job produced on a first load.

    That job joined the monthly totals to every rank-1 category (ties all
    kept) and to one row per craftsman the customer used, so each row was
    repeated once per craftsman.  Instead of materialising the repeats,
    ``legacy_copies`` says how many identical rows the job emitted; the
    mean price is the job's decimal ``avg`` (rounded to six places, then
    to cents).
    """
    summary = line_summary(lines)
    six_places = (F.sum("price_sum").cast("decimal(25,2)") / F.sum("price_count").cast("decimal(20,0)")).cast(
        "decimal(19,6)")
    legacy_avg = summary.groupBy(*PERIOD_KEY).agg(six_places.cast(AVG_MONEY).alias("avg_price_order"))
    metrics = join_on(summary_metrics(summary).drop("avg_price_order"), legacy_avg, PERIOD_KEY)
    cats = summary.groupBy("customer_id", "product_type").agg(F.sum("lines").alias("_n"))
    tied = top_ties(cats, ["customer_id"], "product_type", "_n").select(
        "customer_id", F.col("product_type").alias("top_product_category"))
    crafts = summary.groupBy("customer_id", "craftsman_id").agg(F.sum("lines").alias("_n"))
    top_craft = top_value(crafts, ["customer_id"], "craftsman_id", "_n", "top_craftsman_id").drop("_n")
    used = crafts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("legacy_copies"))
    attrs = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return (
        metrics.join(tied, "customer_id")
        .join(top_craft, "customer_id")
        .join(used, "customer_id")
        .join(attrs, "customer_id")
        .select(*REPORT_COLUMNS, "legacy_copies")
    )


def in_reading_order(report: DataFrame) -> DataFrame:
    """The report with each row's ``position`` by month (none last), then customer.

    Its partitions follow each other in that order, and so do the files written from it.
    """
    keyed = report.withColumn("_undated", F.col("report_period").isNull())
    placed = assign_ids(keyed, "position", 0, ["_undated", "report_period", "customer_id"])
    return placed.select("position", *report.columns).orderBy("position")


def revenue_by_period(report: DataFrame) -> DataFrame:
    """Per month: report rows, orders, customer spend and platform commission."""
    return report.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("count_order").alias("count_order"),
        F.sum("customer_money").cast("decimal(15,2)").alias("customer_money"),
        F.sum("platform_money").cast("decimal(15,2)").alias("platform_money"),
    )
