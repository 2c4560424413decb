"""Physical plans: no cartesian products or Python evaluation, and scans read only what they need."""

from __future__ import annotations

import pytest

from bazaar.jobs import quality, reports, warehouse
from bazaar.jobs.context import JobContext

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

JOBS = [
    reports.category_pairs,
    reports.customer_order_history,
    reports.rfm_segments,
    reports.seller_revenue_concentration,
    reports.seller_state_flows,
    reports.duplicate_rows_report,
    reports.approx_distinct_per_column,
    reports.category_demand_forecast,
    reports.product_recommendations,
    quality.check_relationship,
    warehouse.customer_dimension,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [k for k in FORBIDDEN if k in plan]


def test_fact_reads_only_needed_columns(spark, small_dir):
    ctx = JobContext(spark, small_dir)
    plan = _plan(ctx.facts.select("order_id", "total_payment_value"))
    # Payments are read without the instalments column; orders without the carrier date.
    assert "payment_installments" not in plan
    assert "order_delivered_carrier_date" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    ctx = JobContext(spark, small_dir)
    plan = _plan(ctx.payments.where("payment_method = 'voucher'"))
    assert "PushedFilters: [IsNotNull(payment_type)" in plan
