"""Jobs that store the same tables can run at the same time in one session."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from bazaar.jobs import reports, warehouse
from bazaar.jobs.context import JobContext


def test_jobs_run_side_by_side(spark, small_dir):
    expected = JobContext(spark, small_dir).facts.count()
    earlier = warehouse.order_facts(spark, small_dir)
    jobs = [warehouse.order_facts, warehouse.partitioned_fact_write, warehouse.refresh_warehouse, reports.low_review_model]
    with ThreadPoolExecutor(len(jobs)) as pool:
        for _ in range(2):
            running = [pool.submit(lambda job=job: job(spark, small_dir).collect()) for job in jobs]
            facts, stored, refreshed, scored = (r.result() for r in running)
            assert len(facts) == len(stored) == expected
            assert {r.model: r.row_count for r in refreshed}["order_facts"] == expected
            assert all(0 <= r.low_score_probability <= 1 for r in scored)
    assert earlier.count() == expected
