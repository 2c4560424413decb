"""The cleaned tables, views, dimensions and fact against their SQL restatement."""

from __future__ import annotations

import pytest

from bazaar.jobs import warehouse
from bazaar.plans import warehouse_sql as sql
from tests.oracle import assert_same

MODELS = {
    "clean_customers": sql.CLEAN_CUSTOMERS_SQL,
    "clean_geolocation": sql.CLEAN_GEOLOCATION_SQL,
    "clean_orders": sql.CLEAN_ORDERS_SQL,
    "clean_order_items": sql.CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": sql.CLEAN_PAYMENTS_SQL,
    "clean_reviews": sql.CLEAN_REVIEWS_SQL,
    "clean_products": sql.CLEAN_PRODUCTS_SQL,
    "clean_sellers": sql.CLEAN_SELLERS_SQL,
    "customer_locations": sql.CUSTOMER_LOCATIONS_SQL,
    "items_with_products": sql.ITEMS_WITH_PRODUCTS_SQL,
    "payments_per_order": sql.PAYMENTS_PER_ORDER_SQL,
    "orders_enriched": sql.ORDERS_ENRICHED_SQL,
    "customer_dimension": sql.CUSTOMER_DIMENSION_SQL,
    "product_dimension": sql.PRODUCT_DIMENSION_SQL,
    "seller_dimension": sql.SELLER_DIMENSION_SQL,
    "order_facts": sql.ORDER_FACTS_SQL,
}


@pytest.mark.parametrize("name", sorted(MODELS))
def test_model_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(warehouse, name)(spark, odd_dir)
    assert_same(df, duck_odd, MODELS[name])


@pytest.mark.parametrize("name", ["order_facts", "customer_dimension", "clean_geolocation"])
def test_model_matches_sql_on_small_set(spark, small_dir, duck_small, name):
    df = getattr(warehouse, name)(spark, small_dir)
    assert_same(df, duck_small, MODELS[name])
