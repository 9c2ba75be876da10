"""Incremental refresh of the customer report mart.

The load log holds one watermark per completed refresh.  A refresh finds
the order lines whose fact or any of its three dimension rows was loaded
after the watermark, recomputes every month of each customer owning such
a line from the customer's full history, replaces those customers' mart
rows, and logs the greatest load time it saw.  Late orders therefore
restate old months, and a customer's new month gets its own row.

The affected-customer set is small compared with the star; it is
materialised once and semi-joined to the star, so the
history read carries only affected customers' lines into the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import all_present, any_null, greatest_of
from starmart.operators.report import CRAFTSMAN_PERIOD_KEY, craftsman_report, join_on
from starmart.operators.star import LOAD_TIMES, order_lines
from starmart.operators.upsert import assign_ids, assign_ids_counted, max_id
from starmart.schemas import CRAFTSMAN_MART, MART_COLUMNS, REPORT_COLUMNS
from starmart.sources.store import staged

# Watermark of an empty load log: every load time is after it.
EPOCH = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
ROW_KEY = ["customer_id", "report_period"]
DELTA_COLUMNS = ["order_id", "customer_id", "craftsman_id", "product_id", "report_period", "order_status"]


def watermark(log: DataFrame, default: dt.datetime = EPOCH) -> DataFrame:
    """One row: the greatest load time in the log, or ``default`` when it is empty."""
    return log.agg(F.coalesce(F.max("load_dttm"), F.lit(default).cast("timestamp")).alias("watermark"))


def watermark_value(log: DataFrame, default: dt.datetime = EPOCH) -> dt.datetime:
    """The log's watermark as a timezone-aware UTC datetime (one row reaches the driver)."""
    value = log.agg(F.max(F.unix_micros("load_dttm")).alias("us")).first()[0]
    if value is None:
        return default
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(value))


def changed_lines(lines: DataFrame, mark: dt.datetime) -> DataFrame:
    """Lines whose fact, craftsman, customer or product was loaded strictly after ``mark``."""
    return lines.where(greatest_of(LOAD_TIMES) > F.lit(mark).cast("timestamp"))


def delta_lines(fact: DataFrame, craftsmen: DataFrame, customers: DataFrame, products: DataFrame,
                mark: dt.datetime, customer_attributes: bool = False) -> DataFrame:
    """Changed star lines, without joining every fact to every dimension.

    The dimension rows loaded after ``mark`` are usually a small share of
    each dimension; their ids tag the facts in one scan (left joins that
    adaptive execution broadcasts), and only facts that were loaded after
    ``mark`` or point at a changed dimension row are joined to the
    dimensions.  The load-time filter is applied again to the joined lines,
    so the result equals ``changed_lines`` over the full star.
    """
    bound = F.lit(mark).cast("timestamp")

    def changed_ids(dim: DataFrame, id_col: str, flag: str) -> DataFrame:
        return dim.where(F.col("load_dttm") > bound).select(id_col).distinct().withColumn(flag, F.lit(True))

    tagged = (
        fact.join(changed_ids(craftsmen, "craftsman_id", "_m"), "craftsman_id", "left")
        .join(changed_ids(customers, "customer_id", "_c"), "customer_id", "left")
        .join(changed_ids(products, "product_id", "_p"), "product_id", "left")
    )
    touched = (F.col("load_dttm") > bound) | F.col("_m").isNotNull() | F.col("_c").isNotNull() | F.col("_p").isNotNull()
    candidates = tagged.where(touched).select(*fact.columns)
    lines = order_lines(candidates, craftsmen, customers, products,
                        customer_attributes=customer_attributes, load_times=True)
    return changed_lines(lines, mark)


def mart_customers(mart: DataFrame) -> DataFrame:
    """Distinct customers holding at least one mart row."""
    return mart.select("customer_id").distinct()


def flag_existing(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Each changed line once, marked by whether its customer already has mart rows."""
    known = mart_customers(mart).withColumn("_known", F.lit(True))
    return delta.join(known, "customer_id", "left").select(
        "order_id", "customer_id", F.coalesce("_known", F.lit(False)).alias("exists_in_mart")
    )


def new_customer_lines(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Changed lines of customers the mart does not know yet."""
    return delta.join(mart_customers(mart), "customer_id", "left_anti")


def affected_customers(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Distinct customers of changed lines: whether new to the mart, and their changed lines."""
    known = mart_customers(mart).withColumn("_known", F.lit(True))
    per_customer = delta.groupBy("customer_id").agg(F.count(F.lit(1)).alias("changed_lines"))
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id", F.col("_known").isNull().alias("is_new"), "changed_lines"
    )


def customer_history(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line, of any month, of the given customers, each line once (semi join)."""
    return lines.join(customers.select("customer_id"), "customer_id", "left_semi")


def history_lines(fact: DataFrame, craftsmen: DataFrame, dim_customers: DataFrame, products: DataFrame,
                  chosen: DataFrame, load_times: bool = False) -> DataFrame:
    """Narrow star lines of the ``chosen`` customers only.

    The facts are reduced to the chosen customers (a semi join the chosen
    set's measured size lets Spark broadcast) before any dimension join.
    """
    facts = fact.join(chosen.select("customer_id").distinct(), "customer_id", "left_semi")
    return order_lines(facts, craftsmen, dim_customers, products, customer_attributes=False, load_times=load_times)


def next_watermark(delta: DataFrame) -> DataFrame:
    """The greatest of the four load times over the changed lines; no row when none changed."""
    return delta.agg(F.max(greatest_of(LOAD_TIMES)).alias("watermark")).where(F.col("watermark").isNotNull())


def keep_ids(rows: DataFrame, mart: DataFrame) -> DataFrame:
    """Give recomputed report rows their mart id when the (customer, month) already has one.

    Other rows get fresh ids above the mart's largest, numbered in
    (customer, month) order so a rerun hands out the same ids.
    """
    prior = mart.select("id", *ROW_KEY)
    with_old = join_on(rows, prior, ROW_KEY, "left")
    have = with_old.where(F.col("id").isNotNull())
    fresh = with_old.where(F.col("id").isNull()).drop("id")
    numbered = assign_ids(fresh, "id", max_id(mart, "id"), ROW_KEY)
    return have.select(*MART_COLUMNS).unionByName(numbered.select(*MART_COLUMNS))


def lasting_ids(rows: DataFrame, register: DataFrame, last_id: int) -> tuple[DataFrame, DataFrame, int]:
    """Report rows under the ids that ``register`` keeps for their (customer, month), and what is new to it.

    Rows that will be withheld for a null get ids too, after the others, so that a month keeps
    its id while its customer loses and regains attributes.  Returns the rows with ids, those
    of them that the register doesn't know, and the last id.
    """
    found = staged(join_on(rows, register.select("id", *ROW_KEY), ROW_KEY, "left"), "report-rows")
    fresh = found.where(F.col("id").isNull()).drop("id").withColumn("_withheld", any_null(REPORT_COLUMNS))
    numbered, last_id = assign_ids_counted(fresh, "id", last_id, ["_withheld", *ROW_KEY])
    known = found.where(F.col("id").isNotNull()).select(*MART_COLUMNS)
    return known.unionByName(numbered.select(*MART_COLUMNS)), numbered.select("id", *ROW_KEY), last_id


def refresh_craftsmen(star: dict[str, DataFrame], mart: DataFrame, last_id: int, mark: dt.datetime) -> tuple[DataFrame, int]:
    """The next craftsman mart, and the last id it has given.

    Craftsmen with a line that changed after ``mark`` get all their months anew, under the
    ids these have in ``mart``; new months follow ``last_id`` in key order, so a rerun gives
    the same ids.  Other rows stay as they are.
    """
    dims = star["d_craftsman"], star["d_customer"], star["d_product"]
    affected = staged(delta_lines(star["f_order"], *dims, mark).select("craftsman_id").distinct(), "affected-craftsmen")
    facts = star["f_order"].join(affected, "craftsman_id", "left_semi")
    rows = craftsman_report(order_lines(facts, *dims, customer_attributes=False, load_times=False), star["d_craftsman"])
    found = staged(join_on(rows, mart.select("id", *CRAFTSMAN_PERIOD_KEY), CRAFTSMAN_PERIOD_KEY, "left"), "craftsman-rows")
    fresh = found.where(F.col("id").isNull()).drop("id")
    numbered, last_id = assign_ids_counted(fresh, "id", last_id, CRAFTSMAN_PERIOD_KEY)
    columns = CRAFTSMAN_MART.fieldNames()
    untouched = mart.join(affected, "craftsman_id", "left_anti").select(*columns)
    known = found.where(F.col("id").isNotNull()).select(*columns)
    return untouched.unionByName(known).unionByName(numbered.select(*columns)), last_id


def split_complete(rows: DataFrame, columns: list[str] = MART_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Rows with every column present, and the rows holding a null."""
    complete = all_present(columns)
    return rows.where(complete), rows.where(~complete)


def replace_customers(mart: DataFrame, recomputed: DataFrame, customers: DataFrame) -> DataFrame:
    """Next mart: rows of untouched customers as they are, plus the recomputed rows.

    ``recomputed`` already carries ids (see ``keep_ids``); every prior row
    of a customer in ``customers`` is replaced, including months that no
    longer have lines.
    """
    untouched = mart.join(customers.select("customer_id"), "customer_id", "left_anti")
    return untouched.select(*MART_COLUMNS).unionByName(recomputed.select(*MART_COLUMNS))


def report_rows(report: DataFrame) -> DataFrame:
    """Report columns in stored order (without id)."""
    return report.select(*REPORT_COLUMNS)


# Columns compared when deciding whether a refresh restated a month; the
# favourites may legitimately flip between tied values, so they are left out.
RESTATED_COMPARED = [c for c in MART_COLUMNS if c not in ("id", "top_product_category", "top_craftsman_id")]


def restated_periods(prior: DataFrame, refreshed: DataFrame, as_of_period: str) -> DataFrame:
    """Customer months a refresh adds or changes, with their age in months at ``as_of_period``.

    ``as_of_period`` is a ``YYYY-MM`` month; the lag is null for a null period.
    """
    old = prior.select(*ROW_KEY, *[F.col(c).alias(f"_old_{c}") for c in RESTATED_COMPARED if c not in ROW_KEY],
                       F.lit(True).alias("_was"))
    joined = join_on(refreshed, old, ROW_KEY, "left")
    changed = F.lit(False)
    for c in RESTATED_COMPARED:
        if c not in ROW_KEY:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    year, month = (int(x) for x in as_of_period.split("-"))
    period_index = F.substring("report_period", 1, 4).cast("int") * 12 + F.substring("report_period", 6, 2).cast("int")
    lag = (F.lit(year * 12 + month) - period_index).cast("int")
    return joined.where(F.col("_was").isNull() | changed).select(
        *ROW_KEY,
        F.when(F.col("_was").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        lag.alias("period_lag_months"),
    )


def reconcile(mart: DataFrame, spend: DataFrame) -> DataFrame:
    """Customer months whose order count or money differ between a stored mart and the star.

    ``spend`` holds per (customer, month) ``count_order`` and ``customer_money``
    computed from the star; pairs on one side only are reported too.
    """
    m = mart.select(*ROW_KEY, F.col("count_order").alias("mart_orders"),
                    F.col("customer_money").alias("mart_money"), F.lit(True).alias("_in_mart"))
    s = spend.select(*ROW_KEY, F.col("count_order").alias("star_orders"),
                     F.col("customer_money").alias("star_money"), F.lit(True).alias("_in_star"))
    s = s.select(*[F.col(k).alias(f"_s_{k}") for k in ROW_KEY], "star_orders", "star_money", "_in_star")
    cond = F.col("customer_id").eqNullSafe(F.col("_s_customer_id")) & F.col("report_period").eqNullSafe(
        F.col("_s_report_period"))
    both = m.join(s, cond, "full_outer")
    key = [F.coalesce(F.col(k), F.col(f"_s_{k}")).alias(k) for k in ROW_KEY]
    differ = (
        F.col("_in_mart").isNull() | F.col("_in_star").isNull()
        | ~F.col("mart_orders").eqNullSafe(F.col("star_orders"))
        | ~F.col("mart_money").eqNullSafe(F.col("star_money"))
    )
    return both.where(differ).select(*key, "mart_orders", "star_orders", "mart_money", "star_money")


def late_loads(fact: DataFrame, days: int = 10) -> DataFrame:
    """Per creation month, how many facts were loaded more than ``days`` days after creation.

    Change detection follows load time while the report groups by creation
    month, so every late fact makes a refresh restate an old month.  This
    measures that: facts, late facts, their share and the longest delay,
    one partial aggregate per task before the shuffle.  A fact without a
    load time or creation date is counted but never late.  The load day is the UTC day,
    whatever the session's time zone.
    """
    loaded = F.date_from_unix_date(F.floor(F.unix_micros("load_dttm") / 86_400_000_000).cast("int"))
    delay = F.datediff(loaded, F.col("order_created_date"))
    late = F.count_if(delay > F.lit(days))
    return fact.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("report_period")).agg(
        F.count(F.lit(1)).alias("facts"),
        late.alias("late_facts"),
        (late / F.count(F.lit(1))).alias("late_share"),
        F.max(delay).alias("max_delay_days"),
    )
