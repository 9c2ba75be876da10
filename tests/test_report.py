"""The monthly customer report on a hand-computed example and edge cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators.report import craftsman_report, customer_report, legacy_report
from starmart.operators.star import order_lines
from tests.builders import GOLDEN_BATCH_1, d, star_frames


def _report(spark, facts, **kw):
    s = star_frames(spark, facts)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False, load_times=False)
    return customer_report(lines, s["d_customer"], **kw)


def _by_key(df):
    return {(r.customer_id, r.report_period): r for r in df.collect()}


def test_golden_first_batch(spark):
    rows = _by_key(_report(spark, GOLDEN_BATCH_1))
    assert set(rows) == {(1, "2024-01"), (1, "2024-02"), (2, "2024-01")}
    jan = rows[(1, "2024-01")]
    assert (jan.customer_money, jan.platform_money, jan.count_order) == (Decimal("45.05"), Decimal("4.51"), 4)
    assert (jan.avg_price_order, jan.median_time_order_completed) == (Decimal("11.26"), Decimal("3.5"))
    assert (jan.top_product_category, jan.top_craftsman_id) == ("toys", 1)
    counts = (jan.count_order_created, jan.count_order_in_progress, jan.count_order_delivery,
              jan.count_order_done, jan.count_order_not_done)
    assert counts == (0, 1, 1, 2, 2)
    feb = rows[(1, "2024-02")]
    assert (feb.customer_money, feb.platform_money, feb.avg_price_order) == (
        Decimal("7.50"), Decimal("0.75"), Decimal("7.50"))
    assert feb.median_time_order_completed == Decimal("0.0")
    assert (feb.top_product_category, feb.top_craftsman_id) == ("toys", 1)
    other = rows[(2, "2024-01")]
    assert (other.customer_money, other.count_order, other.median_time_order_completed) == (
        Decimal("25.00"), 2, Decimal("2.0"))
    assert (other.top_product_category, other.top_craftsman_id) == ("decor", 1)
    assert (other.count_order_done, other.count_order_not_done) == (1, 0)


def test_monthly_scope_and_ties(spark):
    monthly = _by_key(_report(spark, GOLDEN_BATCH_1, top_scope="month"))
    assert (monthly[(1, "2024-02")].top_product_category, monthly[(1, "2024-02")].top_craftsman_id) == ("decor", 2)
    tied = _report(spark, GOLDEN_BATCH_1, ties="all")
    cats = sorted(r.top_product_category for r in tied.where(F.col("customer_id") == 2).collect())
    assert cats == ["decor", "toys"]


def test_mean_is_rounded_once(spark):
    facts = [(i, 1, 1, "a", "1.01", d(3, 1), None, "created") for i in range(1, 10001)]
    facts += [(i, 1, 1, "b", "1.00", d(3, 1), None, "created") for i in range(10001, 20002)]
    (row,) = _report(spark, facts).collect()
    assert row.avg_price_order == Decimal("1.00")


def test_negative_durations_enter_the_median(spark):
    facts = [
        (1, 1, 1, "a", "1.00", d(3, 10), d(3, 5), "done"),
        (2, 1, 1, "a", "1.00", d(3, 10), d(3, 12), "done"),
    ]
    (row,) = _report(spark, facts).collect()
    assert row.median_time_order_completed == Decimal("-1.5")


def test_period_crosses_a_year(spark):
    facts = [(1, 1, 1, "a", "1.00", d(12, 30), None, "created"),
             (2, 1, 1, "a", "1.00", d(1, 1, 2025), None, "created")]
    assert sorted(r.report_period for r in _report(spark, facts).collect()) == ["2024-12", "2025-01"]


def test_status_text_is_exact(spark):
    facts = [(1, 1, 1, "a", "1.00", d(3, 1), d(3, 2), "Done"),
             (2, 1, 1, "a", "1.00", d(3, 1), None, "cancelled"),
             (3, 1, 1, "a", "1.00", d(3, 1), None, None)]
    (row,) = _report(spark, facts).collect()
    assert (row.count_order, row.count_order_done, row.count_order_not_done) == (3, 0, 2)


def test_null_category_can_win(spark):
    facts = [(1, 1, 1, None, "1.00", d(3, 1), None, "created"),
             (2, 1, 1, None, "2.00", d(3, 1), None, "created"),
             (3, 1, 1, "toys", "1.00", d(3, 1), None, "created")]
    (row,) = _report(spark, facts).collect()
    assert row.top_product_category is None


def test_money_sums_to_line_money(spark):
    report = _report(spark, GOLDEN_BATCH_1)
    total = report.agg(F.sum("customer_money"), F.sum("count_order")).first()
    assert total[0] == Decimal("77.55") and total[1] == 7


def test_legacy_rows_count_their_repeats(spark):
    s = star_frames(spark, GOLDEN_BATCH_1)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False, load_times=False)
    rows = legacy_report(lines, s["d_customer"]).collect()
    # Months x tied categories x craftsmen used: customer 1 has 2 x 1 x 2, customer 2 has 1 x 2 x 2.
    assert sum(r.legacy_copies for r in rows) == 8


def _craftsman_report(spark, facts, **kw):
    s = star_frames(spark, facts)
    lines = order_lines(s["f_order"], s["d_craftsman"], s["d_customer"], s["d_product"],
                        customer_attributes=False, load_times=False)
    return {(r.craftsman_id, r.report_period): r for r in craftsman_report(lines, s["d_craftsman"], **kw).collect()}


def test_craftsman_report_golden(spark):
    rows = _craftsman_report(spark, GOLDEN_BATCH_1)
    assert set(rows) == {(1, "2024-01"), (2, "2024-01"), (2, "2024-02")}
    one = rows[(1, "2024-01")]
    assert (one.craftsman_name, one.craftsman_money, one.platform_money, one.count_order) == (
        "Maker 1", Decimal("60.05"), Decimal("6.01"), 4)
    assert (one.avg_price_order, one.median_time_order_completed, one.top_product_category) == (
        Decimal("15.01"), Decimal("3.0"), "toys")
    assert (one.count_order_created, one.count_order_in_progress, one.count_order_delivery,
            one.count_order_done, one.count_order_not_done) == (0, 1, 0, 3, 1)
    jan = rows[(2, "2024-01")]
    # The null-status order counts as an order but in no status column.
    assert (jan.craftsman_money, jan.count_order, jan.median_time_order_completed) == (
        Decimal("10.00"), 2, Decimal("0.0"))
    assert (jan.count_order_delivery, jan.count_order_not_done, jan.top_product_category) == (1, 1, "decor")
    feb = rows[(2, "2024-02")]
    assert (feb.craftsman_money, feb.platform_money, feb.count_order_created) == (
        Decimal("7.50"), Decimal("0.75"), 1)


def test_craftsman_report_ties_and_monthly_scope(spark):
    facts = [
        (1, 1, 1, "toys", "3.00", d(1, 2), None, "created"),
        (2, 2, 1, "decor", "4.00", d(1, 3), None, "created"),
        (3, 1, 1, "toys", "5.00", d(2, 4), None, "created"),
    ]
    overall = _craftsman_report(spark, facts)
    assert {k: r.top_product_category for k, r in overall.items()} == {(1, "2024-01"): "toys", (1, "2024-02"): "toys"}
    monthly = _craftsman_report(spark, facts, top_scope="month")
    # January ties one toys and one decor order: the smaller category wins.
    assert {k: r.top_product_category for k, r in monthly.items()} == {(1, "2024-01"): "decor", (1, "2024-02"): "toys"}
