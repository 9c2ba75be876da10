"""Physical plans stay on built-in operators: no Python UDF, no cartesian product."""

from __future__ import annotations

import re

import pytest

from starmart import schemas
from starmart.operators.star import resolve_keys, star_view
from starmart.queries import report, sources, star
from starmart.sources.store import session_conf
from tests.builders import GOLDEN_BATCH_1, star_frames

QUERIES = [
    sources.consolidate_sources,
    sources.cross_source_duplicates,
    sources.source_null_profile,
    star.star_order_lines,
    star.orphan_facts,
    report.build_customer_report,
    report.customer_report_all_ties,
    report.customer_report_monthly_tops,
    report.changed_order_lines,
    report.approx_top_categories,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_or_cross_product(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = report.build_customer_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "customer_name" in plan  # attached after aggregation from the customer dimension
    lines_plan = star.negative_completion_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "product_description" not in lines_plan


def _shuffles_of(df, column: str) -> int:
    """How many shuffles of the plan carry ``column``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return len(re.findall(rf"\) Exchange\nInput[^\n]*\b{column}#", plan))


def test_product_texts_are_shuffled_once_with_the_orders(spark):
    frames = star_frames(spark, GOLDEN_BATCH_1)
    dims = frames["d_craftsman"], frames["d_customer"], frames["d_product"]
    feed = spark.createDataFrame([], schemas.FEED)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert _shuffles_of(star_view(frames["f_order"], *dims), "product_description") == 1  # the products' own
        # by craftsman, by product, and the products' own
        assert _shuffles_of(resolve_keys(feed, *dims), "product_description") == 3
