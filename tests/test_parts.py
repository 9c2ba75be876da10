"""Tables in parts: untouched parts keep their files, and replaced ones go after the commit."""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import types as T

from starmart import schemas
from starmart.plans import facts as fact_days
from starmart.sources.store import Warehouse, new_run_folder
from tests.builders import T0, d

RUN = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
STAGED = "product_id bigint, craftsman_id bigint, customer_id bigint, order_created_date date, order_completion_date date, order_status string"


def _facts(spark):
    rows = [(1, 1, 1, 1, d(1, 1), None, "created", T0), (2, 1, 1, 2, d(1, 1), None, "created", T0),
            (3, 1, 1, 1, d(1, 2), None, "created", T0), (4, 1, 1, 1, None, None, "created", T0)]
    return spark.createDataFrame(rows, schemas.F_ORDER)


def test_only_touched_days_are_written(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-days"))
    table = fact_days.facts_by_day(wh)
    fact_days.store_by_day(table, _facts(spark))
    before = table.parts()
    staged = spark.createDataFrame([(1, 1, 1, d(1, 1), d(1, 3), "done"), (2, 1, 1, d(1, 5), None, "created")], STAGED)
    loaded = {r.order_created_date: tuple(r)[1:] for r in fact_days.merge_by_day(table, staged, RUN).collect()}
    assert loaded == {d(1, 1): (2, 0, 1, True), d(1, 2): (1, 0, 0, False), d(1, 5): (1, 1, 0, True), None: (1, 0, 0, False)}
    after = table.parts()
    assert after["2024-01-02"] == before["2024-01-02"] and after[None] == before[None]
    assert not os.path.exists(before["2024-01-01"][0].removeprefix("file:"))
    rows = {r.order_id: r for r in table.read().collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5] and rows[1].order_status == "done" and rows[2].order_status == "created"


def test_a_stop_before_the_commit_leaves_the_old_table(spark, monkeypatch):
    wh = Warehouse(spark, new_run_folder(spark, "test-days-stop"))
    table = fact_days.facts_by_day(wh)
    fact_days.store_by_day(table, _facts(spark))
    staged = spark.createDataFrame([(1, 1, 1, d(1, 1), d(1, 3), "done")], STAGED)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", stop)
        try:
            fact_days.merge_by_day(table, staged, RUN)
        except KeyboardInterrupt:
            pass
    again = fact_days.facts_by_day(Warehouse(spark, wh.root))
    assert {r.order_status for r in again.read().collect()} == {"created"}
    first = fact_days.merge_by_day(again, staged, RUN).collect()
    rerun = fact_days.merge_by_day(fact_days.facts_by_day(Warehouse(spark, wh.root)), staged, RUN).collect()
    assert sorted(first, key=str) == sorted(rerun, key=str)
    assert sorted(r.order_id for r in again.read().collect()) == [1, 2, 3, 4]
