"""Properties over random small stars: refresh equals rebuild, ids are stable."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart import schemas
from starmart.operators import incremental as inc
from starmart.operators.report import craftsman_report, customer_report
from starmart.operators.star import order_lines
from starmart.plans import warehouse as job
from starmart.sources.store import Warehouse, new_run_folder
from tests.builders import UTC, star_frames

T1 = dt.datetime(2024, 6, 1, tzinfo=UTC)
STATUSES = st.sampled_from(["created", "in progress", "delivery", "done", "Done", None])
CATEGORIES = st.sampled_from(["toys", "Toys", "decor", None])
PRICES = st.sampled_from(["0.00", "1.01", "9.99", "20.00"])


@st.composite
def facts(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(1, n + 1):
        created = dt.date(2024, draw(st.integers(1, 4)), draw(st.integers(1, 28)))
        completed = draw(st.one_of(st.none(), st.integers(-3, 20).map(lambda k, c=created: c + dt.timedelta(days=k))))
        rows.append((i, draw(st.integers(1, 4)), draw(st.integers(1, 3)), draw(CATEGORIES), draw(PRICES),
                     created, completed, draw(STATUSES)))
    return rows


@st.composite
def batches(draw):
    first = draw(facts())
    changed = draw(st.sets(st.integers(1, len(first)), max_size=len(first)))
    second = [r if r[0] not in changed else (*r[:7], draw(STATUSES), T1) for r in first]
    extra = draw(st.integers(0, 3))
    for j in range(extra):
        second.append((len(first) + j + 1, draw(st.integers(1, 5)), 1, "toys", "5.00", dt.date(2024, 5, 1),
                       None, "created", T1))
    return first, second


def _complete_report(spark, rows):
    s = star_frames(spark, rows)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False, load_times=False)
    complete, _ = inc.split_complete(customer_report(lines, s["d_customer"]), schemas.REPORT_COLUMNS)
    return complete


FIXED = [c for c in schemas.REPORT_COLUMNS if c not in ("top_product_category", "top_craftsman_id")]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches())
def test_incremental_refresh_equals_rebuild(spark, data):
    first, second = data
    wh = Warehouse(spark, new_run_folder(spark, "property"))
    for name, df in star_frames(spark, first).items():
        wh.stage(name, df)
    wh.commit()
    job.init_tables(wh)
    job.refresh_mart(wh)
    ids_before = {(r.customer_id, r.report_period): r.id for r in wh.read(schemas.MART_TABLE).collect()}
    for name, df in star_frames(spark, second).items():
        wh.stage(name, df)
    wh.commit()
    job.refresh_mart(wh)
    mart = wh.read(schemas.MART_TABLE)
    got = sorted(tuple(r) for r in mart.select(*FIXED).collect())
    want = sorted(tuple(r) for r in _complete_report(spark, second).select(*FIXED).collect())
    assert got == want
    for r in mart.collect():
        key = (r.customer_id, r.report_period)
        if key in ids_before:
            assert r.id == ids_before[key]
    assert mart.select("id").distinct().count() == mart.count()


def _median(values):
    values = sorted(values)
    if not values:
        return Decimal("0.0")
    mid = len(values) // 2
    exact = values[mid] if len(values) % 2 else (values[mid - 1] + values[mid]) / 2
    return Decimal(str(exact)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=facts())
def test_craftsman_report_agrees_with_brute_force_and_customer_report(spark, rows):
    s = star_frames(spark, rows)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False, load_times=False)
    crafts = {(r.craftsman_id, r.report_period): r for r in craftsman_report(lines, s["d_craftsman"]).collect()}
    expected = {}
    for _, _, craftsman, _, price, created, completed, status in rows:
        group = expected.setdefault((craftsman, created.strftime("%Y-%m")), {"n": 0, "money": Decimal(0), "days": [],
                                                                              "done": 0})
        group["n"] += 1
        group["money"] += Decimal(price)
        group["done"] += status == "done"
        if completed is not None:
            group["days"].append((completed - created).days)
    assert set(crafts) == set(expected)
    for key, want in expected.items():
        got = crafts[key]
        assert (got.count_order, got.craftsman_money, got.count_order_done) == (want["n"], want["money"], want["done"])
        assert got.median_time_order_completed == _median(want["days"])
    per_month = {}
    for r in customer_report(lines, s["d_customer"]).collect():
        total = per_month.setdefault(r.report_period, [0, Decimal(0)])
        total[0] += r.count_order
        total[1] += r.customer_money
    for r in crafts.values():
        per_month[r.report_period][0] -= r.count_order
        per_month[r.report_period][1] -= r.craftsman_money
    assert all(n == 0 and money == 0 for n, money in per_month.values())
