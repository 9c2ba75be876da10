"""The whole warehouse run on the smallest table set."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import schemas
from starmart.operators.upsert import upsert
from starmart.plans import warehouse as job
from starmart.queries import common
from starmart.sources.store import Warehouse, new_run_folder
from starmart.sources.tables import read_sources, table_path
from tests.builders import T0, d

FIXED = [c for c in schemas.MART_COLUMNS if c not in ("top_product_category", "top_craftsman_id")]


def _fresh(spark, folder, label):
    wh = Warehouse(spark, new_run_folder(spark, label))
    job.attach_star(wh, {n: table_path(folder, n) for n in schemas.WAREHOUSE})
    return wh


def test_second_run_changes_no_fixed_column_and_no_id(spark, small):
    wh = _fresh(spark, small, "run-twice")
    sources = read_sources(spark, small)
    first = {(r.customer_id, r.report_period): r
             for r in job.run_warehouse(wh, sources, common.RUN_TS).select(*FIXED).collect()}
    log_after_first = wh.read(schemas.LOG_TABLE).count()
    second = {(r.customer_id, r.report_period): r
              for r in job.run_warehouse(wh, sources, common.RUN_TS + dt.timedelta(days=1)).select(*FIXED).collect()}
    assert first == second
    assert len({r.id for r in second.values()}) == len(second)
    assert wh.read(schemas.LOG_TABLE).count() == log_after_first + 1
    assert wh.read(job.QUARANTINE_TABLE).count() >= 0


def test_full_refresh_resets_mart_and_log(spark, small):
    wh = _fresh(spark, small, "full-refresh")
    sources = read_sources(spark, small)
    job.run_warehouse(wh, sources, common.RUN_TS)
    mart = job.run_warehouse(wh, sources, common.RUN_TS + dt.timedelta(days=1), full_refresh=True)
    assert wh.read(schemas.LOG_TABLE).count() == 1
    assert sorted(r.id for r in mart.collect()) == list(range(1, mart.count() + 1))


def test_run_time_must_follow_the_watermark(spark, small):
    wh = _fresh(spark, small, "stale-run")
    sources = read_sources(spark, small)
    job.run_warehouse(wh, sources, common.RUN_TS)
    with pytest.raises(ValueError):
        job.run_warehouse(wh, sources, dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc))


def test_duplicate_versions_can_be_refused(spark):
    target = spark.createDataFrame([(1, "Ann", "A", None, "a@x.test", T0)], schemas.D_CUSTOMER)
    source = spark.createDataFrame([("Ann", "B", d(1, 1, 1990), "a@x.test"), ("Ann", "C", None, "a@x.test")],
                                   "customer_name string, customer_address string, customer_birthday date, "
                                   "customer_email string")
    with pytest.raises(ValueError):
        upsert(target, source, schemas.CUSTOMER_DIM, common.RUN_TS, on_duplicate="error")
    assert upsert(target, source, schemas.CUSTOMER_DIM, common.RUN_TS).count() == 1


def test_last_ids_are_recorded_and_reused(spark, small):
    wh = _fresh(spark, small, "last-ids")
    assert wh.last_id("f_order") is None
    sources = read_sources(spark, small)
    job.run_warehouse(wh, sources, common.RUN_TS)
    for name, spec in (("f_order", schemas.ORDER_FACT), ("d_customer", schemas.CUSTOMER_DIM)):
        top = wh.read(name).agg({spec.id: "max"}).first()[0]
        assert wh.last_id(name) == top
    reopened = Warehouse(spark, wh.root)
    assert reopened.last_id("f_order") == wh.last_id("f_order")


def test_rerun_after_a_stop_loads_no_fact_twice(spark, small, monkeypatch):
    wh = Warehouse(spark, new_run_folder(spark, "test-rerun"))
    sources = read_sources(spark, small)

    def stop(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(job, "refresh_mart", stop)
        with pytest.raises(KeyboardInterrupt):
            job.run_warehouse(wh, sources, common.RUN_TS)
    facts = wh.read("f_order").count()
    mart = job.run_warehouse(Warehouse(spark, wh.root), sources, common.RUN_TS)
    wh.refresh()
    assert wh.read("f_order").count() == facts > 0
    assert mart.count() > 0
