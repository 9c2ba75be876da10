"""Loading a batch day by day ends with the mart a single rebuild of the final star gives."""

from __future__ import annotations

import datetime as dt

from starmart import schemas
from starmart.operators import incremental as inc
from starmart.operators.report import customer_report
from starmart.operators.star import order_lines
from starmart.plans import warehouse as job
from starmart.queries import common
from starmart.sources.store import Warehouse, new_run_folder
from starmart.sources.tables import table_path
from tests.oracle import rows


def test_day_by_day_replay_equals_rebuild(spark, odd):
    wh = Warehouse(spark, new_run_folder(spark, "replay-test"))
    job.attach_star(wh, {n: table_path(odd, n) for n in schemas.WAREHOUSE})
    mart = job.replay_by_day(wh, common.feed(spark, odd), dt.date(2024, 12, 29), 3, common.RUN_TS)
    log = wh.read(schemas.LOG_TABLE).collect()
    assert 1 <= len(log) <= 4
    star = job.read_star(wh)
    lines = order_lines(star["f_order"], star["d_craftsman"], star["d_customer"], star["d_product"],
                        customer_attributes=False, load_times=False)
    complete, _ = inc.split_complete(customer_report(lines, star["d_customer"]), schemas.REPORT_COLUMNS)
    fixed = [c for c in schemas.REPORT_COLUMNS if c not in ("top_product_category", "top_craftsman_id")]
    assert rows(mart.select(*fixed).collect()) == rows(complete.select(*fixed).collect())
    assert mart.select("id").distinct().count() == mart.count()
