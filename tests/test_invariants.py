"""Invariants: results do not depend on partitioning, and the fact keeps one row per order row."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bazaar.plans import marts, silver
from bazaar.sources.bronze import Bronze


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(u, v) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        return (math.isnan(u) and math.isnan(v)) or abs(u - v) < 1e-9
    return u == v


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    b = Bronze(spark, odd_dir)
    one = {
        "customers": b.customers.repartition(1),
        "geolocation": b.geolocation.repartition(1),
        "payments": b.order_payments.repartition(1),
    }
    many = {
        "customers": b.customers.repartition(13, F.rand(5)),
        "geolocation": b.geolocation.repartition(11, F.rand(6)),
        "payments": b.order_payments.repartition(9, F.rand(7)),
    }
    for tables in (one, many):
        tables["result"] = (
            silver.clean_customers(tables["customers"]),
            silver.clean_geolocation(tables["geolocation"]),
            marts.payments_per_order(silver.clean_payments(tables["payments"])),
        )
    for a, c in zip(one["result"], many["result"]):
        ra, rc = _rows(a), _rows(c)
        assert len(ra) == len(rc)
        for x, y in zip(ra, rc):
            assert all(_same(u, v) for u, v in zip(x, y))


def test_fact_has_one_row_per_order_row(spark, odd_dir):
    b = Bronze(spark, odd_dir)
    facts = marts.order_facts(
        silver.clean_orders(b.orders),
        silver.clean_customers(b.customers),
        silver.clean_order_items(b.order_items),
        silver.clean_payments(b.order_payments),
    )
    assert facts.count() == b.orders.count()
