"""Quality checks against SQL, and each check on rows that fail it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar.jobs import quality
from bazaar.operators import checks
from bazaar.plans import quality_sql as sql
from tests.oracle import assert_same

CHECKS = {
    "check_unique": sql.CHECK_UNIQUE_SQL,
    "check_not_null": sql.CHECK_NOT_NULL_SQL,
    "check_relationship": sql.CHECK_RELATIONSHIP_SQL,
    "check_accepted_values": sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_expression": sql.CHECK_EXPRESSION_SQL,
    "trusted_order_facts": sql.TRUSTED_ORDER_FACTS_SQL,
    "quality_report": sql.QUALITY_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_check_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(quality, name)(spark, odd_dir), duck_odd, CHECKS[name])


def test_checks_pass_on_clean_rows_and_fail_on_planted_faults(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "delivered"), ("b", 0.0, "shipped"), ("c", None, None)],
        "k string, v double, s string",
    )
    assert checks.check_unique(df, "k").count() == 0
    assert checks.check_not_null(df, "k", ["k"]).count() == 0
    assert checks.check_accepted_values(df, "s", ["delivered", "shipped"]).count() == 0
    assert checks.check_expression(df, checks.non_negative(F.col("v")), ["k"]).count() == 0

    bad = df.unionByName(
        spark.createDataFrame(
            [("a", -1.0, " delivered"), (None, float("nan"), "Delivered")], "k string, v double, s string"
        )
    )
    assert [r.value for r in checks.check_unique(bad, "k").collect()] == ["a"]
    assert checks.check_not_null(bad, "k", ["k"]).count() == 1
    assert sorted(r.value for r in checks.check_accepted_values(bad, "s", ["delivered", "shipped"]).collect()) == [
        " delivered",
        "Delivered",
    ]
    # NaN fails the rule, NULL passes.
    assert checks.check_expression(bad, checks.non_negative(F.col("v")), ["k"]).count() == 2
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert sorted(r.k for r in checks.check_relationship(bad, "k", parent, "k", ["k"]).collect()) == ["c"]
