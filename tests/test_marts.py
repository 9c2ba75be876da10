"""Two marts on one watermark, and the history of refreshes."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import schemas
from starmart.operators.incremental import EPOCH, changed_lines
from starmart.operators.report import craftsman_report
from starmart.operators.star import order_lines
from starmart.plans import warehouse as job
from starmart.sources.store import Warehouse, new_run_folder
from tests.builders import GOLDEN_BATCH_1, T0, UTC, d, star_frames

T1 = dt.datetime(2024, 3, 5, 2, 0, tzinfo=UTC)
# A late order of a known craftsman, and the first one of another.
LATER = [*GOLDEN_BATCH_1, (8, 2, 2, "decor", "5.00", d(1, 2), None, "created", T1),
         (9, 3, 3, "toys", "20.00", d(3, 2), None, "created", T1)]


def _load(spark, wh, facts):
    for name, df in star_frames(spark, facts).items():
        wh.stage(name, df)
    wh.commit()


def _ids(wh):
    return {(r.craftsman_id, r.report_period): r.id for r in wh.read(schemas.CRAFTSMAN_MART_TABLE).collect()}


def _history(wh):
    return sorted(tuple(r) for r in job.load_history(wh).read().collect())


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, new_run_folder(spark, "marts"))
    _load(spark, wh, GOLDEN_BATCH_1)
    job.init_tables(wh)
    job.start_craftsman_mart(wh)
    wh.commit()
    job.refresh_mart(wh)
    return wh


def test_craftsman_mart_follows_the_shared_watermark(spark, warehouse):
    first = _ids(warehouse)
    assert first == {(1, "2024-01"): 1, (2, "2024-01"): 2, (2, "2024-02"): 3}
    _load(spark, warehouse, LATER)
    # A run that stops after the craftsman mart leaves the watermark, and the next one gives the same ids.
    job.write_craftsman_mart(warehouse, job.plan_refresh(warehouse).mark)
    stopped = _ids(warehouse)
    job.refresh_mart(warehouse)
    assert _ids(warehouse) == stopped == first | {(3, "2024-03"): 4}
    star = job.read_star(warehouse)
    lines = order_lines(star["f_order"], star["d_craftsman"], star["d_customer"], star["d_product"],
                        customer_attributes=False, load_times=False)
    rebuilt = craftsman_report(lines, star["d_craftsman"])
    stored = warehouse.read(schemas.CRAFTSMAN_MART_TABLE).select(*rebuilt.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rebuilt.collect()))


def test_history_gets_one_entry_a_refresh_in_a_file_of_its_own(spark, warehouse):
    first = job.load_history(warehouse).parts()
    _load(spark, warehouse, LATER)
    job.write_mart(warehouse, job.plan_refresh(warehouse))  # a run that stops before the log
    job.refresh_mart(warehouse)
    job.refresh_mart(warehouse)  # nothing has changed
    naive = lambda time: time.replace(tzinfo=None)
    assert _history(warehouse) == [(1, naive(T0), 7, 2), (2, naive(T1), 2, 2)]
    assert first.items() <= job.load_history(warehouse).parts().items()
