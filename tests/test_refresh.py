"""Incremental refresh of the mart: golden second batch, reruns, resume, rejects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import incremental as inc
from starmart.operators.report import customer_report
from starmart.operators.star import order_lines
from starmart.plans import warehouse as job
from starmart.sources.store import Warehouse, new_run_folder
from tests.builders import GOLDEN_BATCH_1, UTC, d, star_frames

T1 = dt.datetime(2024, 3, 5, 2, 0, tzinfo=UTC)
GOLDEN_BATCH_2 = [row if row[0] != 3 else (3, 1, 2, "decor", "5.00", d(1, 20), d(1, 30), "done", T1)
                  for row in GOLDEN_BATCH_1] + [(8, 1, 1, "toys", "20.00", d(3, 2), None, "created", T1)]


def _warehouse(spark, facts, label):
    wh = Warehouse(spark, new_run_folder(spark, label))
    for name, df in star_frames(spark, facts).items():
        wh.stage(name, df)
    wh.commit()
    job.init_tables(wh)
    return wh


def _replace_star(spark, wh, facts):
    for name, df in star_frames(spark, facts).items():
        wh.stage(name, df)
    wh.commit()


def _mart(wh):
    return {(r.customer_id, r.report_period): r for r in wh.read(schemas.MART_TABLE).collect()}


def _log(wh):
    return sorted((r.id, r.load_dttm) for r in wh.read(schemas.LOG_TABLE).collect())


def test_golden_two_batches(spark):
    wh = _warehouse(spark, GOLDEN_BATCH_1, "golden")
    job.refresh_mart(wh)
    first = _mart(wh)
    assert sorted(r.id for r in first.values()) == [1, 2, 3]
    assert len(_log(wh)) == 1

    _replace_star(spark, wh, GOLDEN_BATCH_2)
    job.refresh_mart(wh)
    second = _mart(wh)
    assert set(second) == set(first) | {(1, "2024-03")}
    for key, row in first.items():
        assert second[key].id == row.id
    jan = second[(1, "2024-01")]
    assert (jan.customer_money, jan.median_time_order_completed) == (Decimal("45.05"), Decimal("4.0"))
    assert (jan.count_order_created, jan.count_order_in_progress, jan.count_order_delivery,
            jan.count_order_done, jan.count_order_not_done) == (0, 1, 0, 3, 1)
    march = second[(1, "2024-03")]
    assert (march.id, march.customer_money, march.count_order_created) == (4, Decimal("20.00"), 1)
    assert second[(2, "2024-01")] == first[(2, "2024-01")]
    log = _log(wh)
    assert len(log) == 2 and log[1][1] == T1.replace(tzinfo=None)


def test_no_change_logs_nothing(spark):
    wh = _warehouse(spark, GOLDEN_BATCH_1, "nochange")
    job.refresh_mart(wh)
    before = _mart(wh)
    plan = job.refresh_mart(wh)
    assert plan.next_mark is None
    assert _mart(wh) == before and len(_log(wh)) == 1


def test_resume_after_stop_between_mart_and_log(spark):
    wh = _warehouse(spark, GOLDEN_BATCH_1, "resume-a")
    job.refresh_mart(wh)
    _replace_star(spark, wh, GOLDEN_BATCH_2)
    stopped = job.plan_refresh(wh)
    job.write_mart(wh, stopped)
    job.refresh_mart(wh)

    straight = _warehouse(spark, GOLDEN_BATCH_1, "resume-b")
    job.refresh_mart(straight)
    _replace_star(spark, straight, GOLDEN_BATCH_2)
    job.refresh_mart(straight)
    assert _mart(wh) == _mart(straight)
    assert _log(wh) == _log(straight)


def test_rows_with_nulls_are_rejected(spark):
    facts = GOLDEN_BATCH_1 + [(9, 3, 1, "toys", "1.00", d(4, 1), None, "created")]
    wh = Warehouse(spark, new_run_folder(spark, "reject"))
    frames = star_frames(spark, facts)
    customers = [(1, "Customer 1", "Street 1", d(1, 1, 1980), "c1@example.test", dt.datetime(2024, 1, 1, tzinfo=UTC)),
                 (2, "Customer 2", "Street 2", d(1, 1, 1980), "c2@example.test", dt.datetime(2024, 1, 1, tzinfo=UTC)),
                 (3, "Customer 3", None, d(1, 1, 1980), "c3@example.test", dt.datetime(2024, 1, 1, tzinfo=UTC))]
    frames["d_customer"] = spark.createDataFrame(customers, schemas.D_CUSTOMER)
    for name, df in frames.items():
        wh.stage(name, df)
    wh.commit()
    job.init_tables(wh)
    job.refresh_mart(wh)
    assert 3 not in {k[0] for k in _mart(wh)}
    assert [r.customer_id for r in wh.read(job.REJECTED_TABLE).collect()] == [3]


def test_months_keep_their_ids_while_a_customer_loses_its_address(spark):
    wh = _warehouse(spark, GOLDEN_BATCH_1, "lasting-ids")
    job.refresh_mart(wh)
    first = {k: r.id for k, r in _mart(wh).items()}

    def set_address(address, loaded):
        customers = wh.read("d_customer").withColumn("customer_address", F.when(F.col("customer_id") == 2, F.lit(address)).otherwise(F.col("customer_address")))
        wh.write("d_customer", customers.withColumn("load_dttm", F.when(F.col("customer_id") == 2, F.lit(loaded)).otherwise(F.col("load_dttm"))))
        job.refresh_mart(wh)

    set_address(None, T1)
    withheld = {(r.customer_id, r.report_period): r.id for r in wh.read(job.REJECTED_TABLE).collect()}
    assert {k for k in first if k[0] == 2} == set(withheld) and first == withheld | {k: r.id for k, r in _mart(wh).items()}

    # A later change of another customer neither forgets the withheld rows nor takes their ids.
    facts = GOLDEN_BATCH_1 + [(20, 3, 1, "toys", "20.00", d(4, 1), None, "created", T1 + dt.timedelta(days=1))]
    frames = star_frames(spark, facts)
    wh.write("f_order", frames["f_order"])
    wh.write("d_customer", wh.read("d_customer").unionByName(frames["d_customer"].where("customer_id = 3")))
    job.refresh_mart(wh)
    assert {(r.customer_id, r.report_period): r.id for r in wh.read(job.REJECTED_TABLE).collect()} == withheld
    assert not {r.id for k, r in _mart(wh).items() if k[0] == 3} & set(first.values())

    set_address("Street 2", T1 + dt.timedelta(days=2))
    assert {k: r.id for k, r in _mart(wh).items() if k[0] != 3} == first
    assert wh.read(job.REJECTED_TABLE).count() == 0


def test_refresh_equals_rebuild(spark):
    wh = _warehouse(spark, GOLDEN_BATCH_1, "rebuild")
    job.refresh_mart(wh)
    _replace_star(spark, wh, GOLDEN_BATCH_2)
    job.refresh_mart(wh)
    s = star_frames(spark, GOLDEN_BATCH_2)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False, load_times=False)
    complete, _ = inc.split_complete(customer_report(lines, s["d_customer"]), schemas.REPORT_COLUMNS)
    rebuilt = sorted(tuple(r) for r in complete.collect())
    refreshed = sorted(tuple(r) for r in wh.read(schemas.MART_TABLE).drop("id").collect())
    assert refreshed == rebuilt


def test_watermark_defaults_and_strictness(spark):
    empty = spark.createDataFrame([], schemas.LOAD_LOG)
    assert inc.watermark_value(empty) == inc.EPOCH
    s = star_frames(spark, GOLDEN_BATCH_2)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False)
    assert inc.changed_lines(lines, T1).count() == 0
    assert inc.changed_lines(lines, T1 - dt.timedelta(microseconds=1)).count() == 2


def test_pruned_change_detection_equals_full_filter(spark, odd):
    from starmart.queries import common
    from tests.oracle import rows

    s = common.star(spark, odd)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"], customer_attributes=False)
    for mark in (inc.EPOCH, dt.datetime(2024, 12, 1, tzinfo=UTC), dt.datetime(2024, 12, 14, tzinfo=UTC),
                 dt.datetime(2030, 1, 1, tzinfo=UTC)):
        pruned = inc.delta_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"], mark)
        assert rows(pruned.collect()) == rows(inc.changed_lines(lines, mark).collect())


def _at(month, day, hour=0, minute=0):
    return dt.datetime(2024, month, day, hour, minute, tzinfo=UTC)


def test_late_loads_per_creation_month(spark):
    facts = [
        (1, 1, 1, "toys", "1.00", d(1, 1), None, "created", _at(1, 11, 23, 30)),  # ten days: on time
        (2, 1, 1, "toys", "1.00", d(1, 1), None, "created", _at(1, 12)),  # eleven days: late
        (3, 1, 1, "toys", "1.00", d(1, 5), None, "created", None),  # no load time: never late
        (4, 1, 1, "toys", "1.00", None, None, "created", _at(1, 1)),  # no creation date
        (5, 2, 1, "toys", "1.00", d(2, 1), None, "done", _at(3, 14)),
    ]
    rows = {r.report_period: r for r in inc.late_loads(star_frames(spark, facts)["f_order"]).collect()}
    assert set(rows) == {"2024-01", "2024-02", None}
    jan = rows["2024-01"]
    assert (jan.facts, jan.late_facts, jan.max_delay_days) == (3, 1, 11)
    assert abs(jan.late_share - 1 / 3) < 1e-12
    assert (rows["2024-02"].late_facts, rows["2024-02"].late_share, rows["2024-02"].max_delay_days) == (1, 1.0, 42)
    assert (rows[None].facts, rows[None].late_facts, rows[None].max_delay_days) == (1, 0, None)
