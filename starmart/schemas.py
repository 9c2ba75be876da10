"""Declared layouts of the marketplace warehouse.

Every table the job reads or writes has one ``StructType`` here, and the
dimension and fact specs name the surrogate id, the business key and the
attributes a load overwrites.  The operators are written against these
specs rather than against literal column names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
AVG_MONEY = T.DecimalType(10, 2)
MEDIAN_DAYS = T.DecimalType(10, 1)


def _fields(spec: str, nullable: bool = True) -> list[T.StructField]:
    """Parse ``"name type, name type"`` into struct fields."""
    out = []
    for part in re.split(r",(?![^()]*\))", spec):
        name, typ = part.strip().split(" ", 1)
        out.append(T.StructField(name, _TYPES[typ.strip()], nullable))
    return out


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "decimal(15,2)": MONEY,
    "decimal(10,2)": AVG_MONEY,
    "decimal(10,1)": MEDIAN_DAYS,
}

ORDER = "order_id bigint, order_created_date date, order_completion_date date, order_status string"
CRAFTSMAN = (
    "craftsman_id bigint, craftsman_name string, craftsman_address string, "
    "craftsman_birthday date, craftsman_email string"
)
PRODUCT = (
    "product_id bigint, product_name string, product_description string, "
    "product_type string, product_price decimal(15,2)"
)
CUSTOMER = (
    "customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string"
)

# The 19-column order feed every source system is conformed to.
FEED = T.StructType(_fields(f"{ORDER}, {CRAFTSMAN}, {PRODUCT}, {CUSTOMER}"))
FEED_COLUMNS = FEED.fieldNames()

# Source tables, one batch per system, read together.
SOURCES: dict[str, T.StructType] = {
    "src1_market_wide": FEED,
    "src2_masters_products": T.StructType(_fields(f"{CRAFTSMAN}, {PRODUCT}")),
    "src2_orders_customers": T.StructType(
        _fields(f"{ORDER}, craftsman_id bigint, product_id bigint, {CUSTOMER}")
    ),
    "src3_orders": T.StructType(
        _fields(f"{ORDER}, craftsman_id bigint, {PRODUCT}, customer_id bigint")
    ),
    "src3_craftsmen": T.StructType(_fields(CRAFTSMAN)),
    "src3_customers": T.StructType(_fields(CUSTOMER)),
    "ext_products_orders": T.StructType(
        _fields(f"{ORDER}, {CRAFTSMAN}, {PRODUCT}, customer_id bigint")
    ),
    "ext_customers": T.StructType(_fields(CUSTOMER)),
}

# The order tables of the four systems (the rest are lookups).
ORDER_TABLES = ("src1_market_wide", "src2_orders_customers", "src3_orders", "ext_products_orders")

D_CRAFTSMAN = T.StructType(_fields(f"{CRAFTSMAN}, load_dttm timestamp"))
D_PRODUCT = T.StructType(_fields(f"{PRODUCT}, load_dttm timestamp"))
D_CUSTOMER = T.StructType(_fields(f"{CUSTOMER}, load_dttm timestamp"))
F_ORDER = T.StructType(
    _fields(
        "order_id bigint, product_id bigint, craftsman_id bigint, customer_id bigint, "
        "order_created_date date, order_completion_date date, order_status string, "
        "load_dttm timestamp"
    )
)

REPORT_SPEC = (
    "customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string, customer_money decimal(15,2), "
    "platform_money decimal(15,2), count_order bigint, avg_price_order decimal(10,2), "
    "median_time_order_completed decimal(10,1), top_product_category string, "
    "top_craftsman_id bigint, count_order_created bigint, count_order_in_progress bigint, "
    "count_order_delivery bigint, count_order_done bigint, count_order_not_done bigint, "
    "report_period string"
)
# Monthly customer report as computed (nullable) and as stored in the mart (all non-null).
REPORT = T.StructType(_fields(REPORT_SPEC))
REPORT_COLUMNS = REPORT.fieldNames()
MART = T.StructType(_fields(f"id bigint, {REPORT_SPEC}", nullable=False))
MART_COLUMNS = MART.fieldNames()
# Every id ever given to a customer's month, and the refresh that gave it.
ROW_IDS = T.StructType(_fields("id bigint, customer_id bigint, report_period string, refresh bigint"))

CRAFTSMAN_REPORT_SPEC = (
    "craftsman_id bigint, craftsman_name string, craftsman_address string, "
    "craftsman_birthday date, craftsman_email string, craftsman_money decimal(15,2), "
    "platform_money decimal(15,2), count_order bigint, avg_price_order decimal(10,2), "
    "median_time_order_completed decimal(10,1), top_product_category string, "
    "count_order_created bigint, count_order_in_progress bigint, count_order_delivery bigint, "
    "count_order_done bigint, count_order_not_done bigint, report_period string"
)
# Monthly craftsman report: the same measures over the orders each craftsman received.
CRAFTSMAN_REPORT = T.StructType(_fields(CRAFTSMAN_REPORT_SPEC))
CRAFTSMAN_REPORT_COLUMNS = CRAFTSMAN_REPORT.fieldNames()
CRAFTSMAN_MART = T.StructType(_fields(f"id bigint, {CRAFTSMAN_REPORT_SPEC}"))
LOAD_LOG = T.StructType(_fields("id bigint, load_dttm timestamp", nullable=False))
# What each logged refresh found changed.
LOAD_HISTORY = T.StructType(_fields("id bigint, load_dttm timestamp, changed_lines bigint, affected_customers bigint"))

WAREHOUSE: dict[str, T.StructType] = {
    "d_craftsman": D_CRAFTSMAN,
    "d_product": D_PRODUCT,
    "d_customer": D_CUSTOMER,
    "f_order": F_ORDER,
}
MART_TABLE = "customer_report_datamart"
LOG_TABLE = "load_dates_customer_report_datamart"
CRAFTSMAN_MART_TABLE = "craftsman_report_datamart"


@dataclass(frozen=True)
class TableSpec:
    """How a warehouse table is maintained by upsert.

    ``key`` is matched with plain equality (a null part never matches),
    ``update`` columns are overwritten on a match, and ``id`` is the
    surrogate key handed out to inserted rows.
    """

    name: str
    id: str
    key: tuple[str, ...]
    update: tuple[str, ...]
    schema: T.StructType

    @property
    def attributes(self) -> list[str]:
        """Columns other than the id and the load time, in table order."""
        return [c for c in self.schema.fieldNames() if c not in (self.id, "load_dttm")]


CRAFTSMAN_DIM = TableSpec(
    "d_craftsman",
    "craftsman_id",
    ("craftsman_name", "craftsman_email"),
    ("craftsman_address", "craftsman_birthday"),
    D_CRAFTSMAN,
)
PRODUCT_DIM = TableSpec(
    "d_product",
    "product_id",
    ("product_name", "product_description", "product_price"),
    ("product_type",),
    D_PRODUCT,
)
CUSTOMER_DIM = TableSpec(
    "d_customer",
    "customer_id",
    ("customer_name", "customer_email"),
    ("customer_address", "customer_birthday"),
    D_CUSTOMER,
)
ORDER_FACT = TableSpec(
    "f_order",
    "order_id",
    ("product_id", "craftsman_id", "customer_id", "order_created_date"),
    ("order_completion_date", "order_status"),
    F_ORDER,
)
DIMENSIONS = (CRAFTSMAN_DIM, PRODUCT_DIM, CUSTOMER_DIM)

# Columns of a staged fact: the three dimension ids plus the order's state.
STAGED_FACT_COLUMNS = [
    "product_id",
    "craftsman_id",
    "customer_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
]

# Business-key columns of the feed that must be present for a row to reach the star.
FEED_KEY_COLUMNS = [
    "craftsman_name",
    "craftsman_email",
    "customer_name",
    "customer_email",
    "product_name",
    "product_description",
    "product_price",
]
