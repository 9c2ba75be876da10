"""Small hand-built warehouse tables for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)


def d(month: int, day: int, year: int = 2024) -> dt.date:
    return dt.date(year, month, day)


def star_frames(spark, facts, customers=None, craftsmen=None, products=None):
    """DataFrames of a star; facts are (id, customer, craftsman, category, price, created, completed, status[, load])."""
    product_ids = {}
    fact_rows = []
    for row in facts:
        oid, cust, craft, cat, price, created, completed, status = row[:8]
        load = row[8] if len(row) > 8 else T0
        pid = product_ids.setdefault((cat, price), len(product_ids) + 1)
        fact_rows.append((oid, pid, craft, cust, created, completed, status, load))
    products = products or [
        (pid, f"item {cat} {price}", f"{cat} at {price}", cat, Decimal(price), T0)
        for (cat, price), pid in product_ids.items()
    ]
    customers = customers or [
        (c, f"Customer {c}", f"Street {c}", d(1, 1, 1980), f"c{c}@example.test", T0)
        for c in sorted({r[1] for r in facts})
    ]
    craftsmen = craftsmen or [
        (m, f"Maker {m}", f"Lane {m}", d(1, 1, 1970), f"m{m}@example.test", T0)
        for m in sorted({r[2] for r in facts})
    ]
    return {
        "f_order": spark.createDataFrame(fact_rows, schemas.F_ORDER),
        "d_customer": spark.createDataFrame(customers, schemas.D_CUSTOMER),
        "d_craftsman": spark.createDataFrame(craftsmen, schemas.D_CRAFTSMAN),
        "d_product": spark.createDataFrame(products, schemas.D_PRODUCT),
    }


# The hand-computed example: orders of two customers over two months.
GOLDEN_BATCH_1 = [
    (1, 1, 1, "toys", "10.05", d(1, 5), d(1, 8), "done"),
    (2, 1, 1, "toys", "20.00", d(1, 10), d(1, 14), "done"),
    (3, 1, 2, "decor", "5.00", d(1, 20), None, "delivery"),
    (4, 1, 1, "toys", "10.00", d(1, 25), None, "in progress"),
    (5, 1, 2, "decor", "7.50", d(2, 1), None, "created"),
    (6, 2, 1, "toys", "20.00", d(1, 7), d(1, 9), "done"),
    (7, 2, 2, "decor", "5.00", d(1, 15), None, None),
]
