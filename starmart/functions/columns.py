"""Column expressions shared by the report, the loads and the checks.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and aggregate with a map-side partial step.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import AVG_MONEY, MEDIAN_DAYS, MONEY

# Share of a customer's spend that the platform keeps.
COMMISSION_RATE = Decimal("0.1")

# Order states the report counts one by one (compared exactly).
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_period(created: str | Column = "order_created_date") -> Column:
    """Year and month of creation as ``YYYY-MM``; null for a null date."""
    return F.date_format(col(created), "yyyy-MM")


def day_diff(end: str | Column = "order_completion_date",
             start: str | Column = "order_created_date") -> Column:
    """Whole days from ``start`` to ``end``; negative allowed, null if either is null."""
    return F.datediff(col(end), col(start))


def money_total(price: str | Column = "product_price") -> Column:
    """Sum of prices as ``decimal(15,2)``; null when every price is null."""
    return F.sum(col(price)).cast(MONEY)


def commission(total: Column, rate: Decimal = COMMISSION_RATE) -> Column:
    """Platform share of ``total``, rounded once to cents (half away from zero)."""
    return (total * F.lit(rate)).cast(MONEY)


def mean_price(price: str | Column = "product_price") -> Column:
    """Exact mean of the non-null prices, rounded once to cents.

    ``avg`` on decimals keeps six places and the cast rounds again, which
    turns 1.0049997 into 1.01.  Dividing the exact sum by the count keeps
    fifteen places, enough to round correctly for any group below 10^12 rows.
    """
    c = col(price)
    return (F.sum(c).cast("decimal(25,2)") / F.count(c).cast("decimal(20,0)")).cast(AVG_MONEY)


def median_days(days: str | Column = "diff_order_date") -> Column:
    """Exact median (two middle values averaged) of non-null days; 0 when none.

    ``percentile`` keeps a value-to-count map per group, so a hot customer
    with millions of lines still holds only its few distinct day counts.
    """
    return F.coalesce(F.percentile(col(days), F.lit(0.5)), F.lit(0.0)).cast(MEDIAN_DAYS)


def status_count(status: str, column: str | Column = "order_status") -> Column:
    """Lines whose status equals ``status`` exactly (a null status never counts)."""
    return F.count_if(col(column) == F.lit(status))


def not_done_count(column: str | Column = "order_status") -> Column:
    """Lines with a non-null status other than ``done``."""
    return F.count_if(col(column) != F.lit(STATUS_DONE))


def greatest_of(columns: list[str]) -> Column:
    """Largest of several columns, skipping nulls."""
    return F.greatest(*[F.col(c) for c in columns])


def any_null(columns: list[str]) -> Column:
    """True when at least one of ``columns`` is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def all_present(columns: list[str]) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def names_where(flags: dict[str, Column]) -> Column:
    """Comma-joined names whose flag is true, in the given order (empty if none)."""
    return F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags.items()])


def differs(a: str | Column, b: str | Column) -> Column:
    """Null-safe inequality: null equals null."""
    return ~col(a).eqNullSafe(col(b))
