"""Reports against their SQL restatement, on the table copy with odd rows."""

from __future__ import annotations

import pytest

from bazaar.jobs import reports
from bazaar.plans import reports as plans
from bazaar.plans import reports_sql as sql
from bazaar.plans import seller_history
from tests.oracle import assert_same

REPORTS = {
    "daily_order_summary": sql.DAILY_ORDER_SUMMARY_SQL,
    "monthly_revenue_by_state": sql.MONTHLY_REVENUE_BY_STATE_SQL,
    "delivery_performance_by_state": sql.DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "late_deliveries": sql.LATE_DELIVERIES_SQL,
    "category_monthly_sales": sql.CATEGORY_MONTHLY_SALES_SQL,
    "top_products_per_category": sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "payment_method_mix": sql.PAYMENT_METHOD_MIX_SQL,
    "installment_profile": sql.INSTALLMENT_PROFILE_SQL,
    "review_score_by_delay": sql.REVIEW_SCORE_BY_DELAY_SQL,
    "orders_by_weekday_hour": sql.ORDERS_BY_WEEKDAY_HOUR_SQL,
    "cancellation_rates": sql.CANCELLATION_RATES_SQL,
    "price_outliers": sql.PRICE_OUTLIERS_SQL,
    "daily_order_anomalies": sql.DAILY_ORDER_ANOMALIES_SQL,
    "review_response_times": sql.REVIEW_RESPONSE_TIMES_SQL,
    "review_keywords": sql.REVIEW_KEYWORDS_SQL,
    "category_pairs": sql.CATEGORY_PAIRS_SQL,
    "freight_ratio_by_category": sql.FREIGHT_RATIO_BY_CATEGORY_SQL,
    "zip_centroids": sql.ZIP_CENTROIDS_SQL,
    "shared_review_ids": sql.SHARED_REVIEW_IDS_SQL,
    "persons_with_multiple_addresses": sql.PERSONS_WITH_MULTIPLE_ADDRESSES_SQL,
    "payment_reconciliation": sql.PAYMENT_RECONCILIATION_SQL,
    "seller_scorecard": sql.SELLER_SCORECARD_SQL,
    "seller_monthly_growth": sql.SELLER_MONTHLY_GROWTH_SQL,
    "seller_revenue_concentration": sql.SELLER_REVENUE_CONCENTRATION_SQL,
    "seller_customer_distance": sql.SELLER_CUSTOMER_DISTANCE_SQL,
    "nearest_sellers_by_zip": sql.NEAREST_SELLERS_BY_ZIP_SQL,
    "freight_by_distance_band": sql.FREIGHT_BY_DISTANCE_BAND_SQL,
    "seller_state_flows": sql.SELLER_STATE_FLOWS_SQL,
    "customer_rfm": sql.CUSTOMER_RFM_SQL,
    "rfm_segments": sql.RFM_SEGMENTS_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL,
    "repeat_purchase_rate": sql.REPEAT_PURCHASE_RATE_SQL,
    "customer_order_history": sql.CUSTOMER_ORDER_HISTORY_SQL,
    "duplicate_rows_report": sql.DUPLICATE_ROWS_REPORT_SQL,
    "seller_shipping_sla": sql.SELLER_SHIPPING_SLA_SQL,
    "category_review_scores": sql.CATEGORY_REVIEW_SCORES_SQL,
    "seller_review_response": sql.SELLER_REVIEW_RESPONSE_SQL,
    "seller_history_at_purchase": sql.SELLER_HISTORY_AT_PURCHASE_SQL,
    "open_orders_daily": sql.OPEN_ORDERS_DAILY_SQL,
    "customer_lifetime_value": sql.CUSTOMER_LIFETIME_VALUE_SQL,
    "sales_cube": sql.SALES_CUBE_SQL,
    "match_seller_cities": sql.MATCH_SELLER_CITIES_SQL,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same(df, duck_odd, REPORTS[name])


def test_amounts_one_cent_apart_agree(spark):
    pairs = [("equal", 10.0, 10.0), ("a cent more", 10.0, 10.01), ("a cent less", 0.07, 0.06), ("two cents", 10.0, 10.02), ("none", None, 1.0)]
    facts = spark.createDataFrame(pairs, "order_id string, total_order_value double, total_payment_value double")
    facts = facts.selectExpr("*", "'delivered' AS status", "1L AS payment_installments_count")
    assert [r.order_id for r in plans.payment_reconciliation(facts).collect()] == ["two cents"]


def test_sales_cube_counts_by_hand(spark):
    items = spark.createDataFrame(
        [("o1", "toys", 10.0), ("o1", "toys", 5.0), ("o1", None, float("nan")), ("o2", "toys", None), ("o3", "toys", 1.0), (None, "toys", 1.0)],
        "order_id string, category_name string, price double",
    )
    orders = spark.createDataFrame(
        [("o1", "c1", "2018-01-31 23:59:59"), ("o1", None, "2018-02-01 00:00:00"), ("o2", "c2", "2018-02-03 00:00:00"), ("o3", "c1", None)],
        "order_id string, customer_id string, purchased_at string",
    ).selectExpr("order_id", "customer_id", "cast(purchased_at AS timestamp) AS purchased_at")
    people = spark.createDataFrame([("c1", "p", "sp"), ("c2", "p", "SP")], "customer_id string, customer_unique_id string, state string")
    rows = {(r.level, str(r.month), r.state, r.category_name): tuple(r)[4:] for r in plans.sales_cube(items, orders, people).collect()}
    assert rows["", "None", None, None] == (4, 2, 1, 15.0)
    assert rows["category_name", "None", None, None] == (1, 1, 1, 0.0)
    assert rows["month,state", "2018-01-01", "SP", None] == (3, 1, 1, 15.0)
    assert rows["month,state,category_name", "2018-02-01", "SP", "toys"] == (1, 1, 1, 0.0)
    for level in {key[0] for key in rows}:
        assert sum(row[0] for key, row in rows.items() if key[0] == level) == 4
    assert plans.sales_cube(items.limit(0), orders, people).count() == 0


def test_sales_cube_counts_every_buyer_and_order_once_per_group(spark):
    bought = [("o1", "c1", "2018-01-05"), ("o2", "c2", "2018-01-06"), ("o3", "c3", "2018-02-07"), ("o4", "c4", "2018-02-08"), ("o5", None, "2018-02-09")]
    orders = spark.createDataFrame(bought, "order_id string, customer_id string, day string").selectExpr("*", "cast(day AS timestamp) AS purchased_at")
    people = [("c1", "p", "SP"), ("c2", "p", "RJ"), ("c3", "p", "SP"), ("c4", "q", None), (None, None, "SP")]
    people = spark.createDataFrame(people, "customer_id string, customer_unique_id string, state string")
    sold = [(o, c, 1.0) for o in ("o1", "o2", "o3", "o4", "o5") for c in ("toys", "art", None, "toys")]
    cube = plans.sales_cube(spark.createDataFrame(sold, "order_id string, category_name string, price double"), orders, people).cache()
    rows = [(bought[int(o[1]) - 1], dict((p[0], p[1:]) for p in people.collect() if p[0]), c) for o, c, _ in sold]
    for row in cube.collect():
        by = row.level.split(",")
        group = []
        for (order, customer, day), known, category in rows:
            person, state = known.get(customer, (None, None))
            values = {"month": day[:8] + "01", "state": state, "category_name": category}
            if all(values[axis] == (row[axis] and str(row[axis])) for axis in by if axis):
                group.append((order, person))
        assert (row["items"], row.orders) == (len(group), len({order for order, _ in group})), row
        assert row.buyers == len({person for _, person in group if person}), row
    assert cube.count() == 1 + 2 + 3 + 3 + 4 + 6 + 9 + 12


def test_sales_cube_makes_its_levels_from_totals(spark, small_dir):
    plan = reports.sales_cube(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    levels = [line for line in plan.splitlines() if "Expand" in line]
    assert len(levels) == 1 and "order_id" not in levels[0] and "customer_unique_id" not in levels[0]


def test_seller_history_by_hand(spark):
    times = "order_id string, purchased_at string, delivered_at string, estimated_delivery_at string"
    orders = spark.createDataFrame(
        [
            ("o1", "2018-01-01 10:00:00", "2018-01-02 09:00:00", "2018-01-01 12:00:00"),
            ("o1", "2018-01-01 11:00:00", None, None),
            ("o2", "2018-01-01 10:00:00", "2017-12-31 00:00:00", None),
            ("o3", "2018-01-02 09:00:00", None, None),
            ("o4", "2018-01-02 09:00:01", None, None),
            ("o5", None, "2018-01-01 00:00:00", None),
            (None, "2018-01-01 00:00:00", None, None),
        ],
        times,
    ).selectExpr("order_id", *(f"cast({c} AS timestamp) AS {c}" for c in ("purchased_at", "delivered_at", "estimated_delivery_at")))
    lines = [(o, "s") for o in ("o1", "o1", "o2", "o3", "o4", "o5", None)] + [("o4", "t"), ("o4", None)]
    reviews = [("o1", 5, "2018-01-02 00:00:00")] * 2 + [("o2", 2, "2017-01-01 00:00:00"), ("o2", None, "2018-01-01 00:00:00"), ("o1", 1, None)]
    reviews = spark.createDataFrame(reviews, "order_id string, score long, created string").selectExpr("*", "cast(created AS timestamp) AS created_at")
    known = seller_history.seller_history_at_purchase(orders, spark.createDataFrame(lines, "order_id string, seller_id string"), reviews)
    assert {(r.seller_id, r.order_id): tuple(r)[3:] for r in known.collect()} == {
        ("s", "o1"): (0, 0, 0, 0, None),
        ("s", "o2"): (0, 0, 0, 0, None),
        ("s", "o3"): (2, 1, 0, 3, 4.0),
        ("s", "o4"): (3, 2, 1, 3, 4.0),
        ("t", "o4"): (0, 0, 0, 0, None),
    }


def test_seller_history_reads_reviews_and_lines_once(spark, small_dir):
    known = reports.seller_history_at_purchase(spark, small_dir)
    known.collect()
    plan = known._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("review_creation_date" in line for line in scans) == 1
    assert sum("seller_id" in line for line in scans) == 1
