"""Report jobs over a folder of bronze tables. Each returns the report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar import session as bsession
from bazaar.jobs.context import JobContext
from bazaar.plans import customers, profiling, reports, seller_history, sellers
from bazaar.sources.schemas import TABLE_NAMES


def _bronze_tables(ctx: JobContext) -> dict[str, DataFrame]:
    return {f"bronze_{t}": ctx.bronze.table(t) for t in sorted(TABLE_NAMES, key=_bronze_order)}


def _bronze_order(name: str) -> int:
    order = ["customers", "geolocation", "orders", "order_items", "order_payments", "order_reviews", "products", "sellers"]
    return order.index(name)


def _stored_facts(ctx: JobContext) -> DataFrame:
    """The order fact, materialised once for reports that scan it several times."""
    return ctx.facts_checkpoint


# --- orders, delivery and payments -------------------------------------------------


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.daily_order_summary(ctx.facts)


def monthly_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.monthly_revenue_by_state(ctx.orders_enriched, ctx.items)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.delivery_performance_by_state(ctx.orders, ctx.locations)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.late_deliveries(ctx.facts)


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.category_monthly_sales(ctx.items_with_products, ctx.orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.top_products_per_category(ctx.items, ctx.products)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.payment_method_mix(ctx.payments, ctx.orders)


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.installment_profile(ctx.payments)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.review_score_by_delay(ctx.facts, ctx.reviews)


def orders_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.orders_by_weekday_hour(ctx.facts)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.cancellation_rates(ctx.orders)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.price_outliers(ctx.items)


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.daily_order_anomalies(ctx.facts)


def review_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.review_response_times(ctx.reviews)


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.review_keywords(ctx.reviews)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.category_pairs(ctx.items_with_products)


def freight_ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.freight_ratio_by_category(ctx.items_with_products)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.zip_centroids(ctx.bronze.geolocation)


def shared_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.shared_review_ids(ctx.reviews)


def persons_with_multiple_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.persons_with_multiple_addresses(ctx.customers)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return reports.payment_reconciliation(ctx.facts)


# --- sellers and geography ---------------------------------------------------------


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return sellers.seller_scorecard(ctx.items, ctx.reviews, ctx.orders)


def seller_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return sellers.seller_monthly_growth(ctx.items, ctx.orders)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return sellers.seller_revenue_concentration(ctx.items)


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return sellers.seller_customer_distance(ctx.items, ctx.seller_dimension, ctx.orders, ctx.locations)


def nearest_sellers_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sellers nearest to each customer zip prefix, for delivery options and seller recruitment."""
    ctx = JobContext(spark, data_dir)
    return sellers.nearest_sellers_by_zip(ctx.customers, ctx.geolocation, ctx.seller_dimension)


def freight_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return sellers.freight_by_distance_band(
        sellers.seller_customer_distance(ctx.items, ctx.seller_dimension, ctx.orders, ctx.locations)
    )


def seller_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return sellers.seller_state_flows(ctx.items, ctx.seller_dimension, ctx.orders, ctx.locations)


# --- persons -----------------------------------------------------------------------


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return customers.customer_rfm(_stored_facts(ctx))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    rfm = ctx.lake.store(customers.customer_rfm(_stored_facts(ctx)), "gold", "customer_rfm")
    return customers.rfm_segments(rfm)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return customers.cohort_retention(ctx.facts)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return customers.repeat_purchase_rate(ctx.facts)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return customers.customer_order_history(ctx.facts)


# --- profiles and sketches ---------------------------------------------------------


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return profiling.duplicate_rows_report(_bronze_tables(ctx))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    tables = _bronze_tables(ctx)
    tables["landing_lines"] = spark.read.parquet(f"{data_dir.rstrip('/')}/landing_lines.parquet")
    return profiling.column_null_profile(tables)


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return profiling.approx_distinct_per_column(_bronze_tables(ctx))


def approx_distinct_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return profiling.approx_distinct_buyers_daily(ctx.facts)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return profiling.approx_delivery_quantiles(ctx.orders_enriched)


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return profiling.approx_heavy_sellers(ctx.items)


# --- models ------------------------------------------------------------------------


def _purchase_features(ctx: JobContext) -> DataFrame:
    from bazaar.plans import models

    facts = _stored_facts(ctx)
    features = models.order_purchase_features(
        facts, ctx.orders, ctx.customers, ctx.geolocation, ctx.items, ctx.products, ctx.seller_dimension
    )
    return ctx.lake.store(features, "features", "order_purchase_features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from bazaar.plans import models

    ctx = JobContext(spark, data_dir)
    rfm = ctx.lake.store(customers.customer_rfm(_stored_facts(ctx)), "gold", "customer_rfm")
    return models.customer_segments(rfm)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from bazaar.plans import models

    return models.late_delivery_model(_purchase_features(JobContext(spark, data_dir)))


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from bazaar.plans import models

    return models.delivery_days_model(_purchase_features(JobContext(spark, data_dir)))


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from bazaar.plans import models

    ctx = JobContext(spark, data_dir)
    return models.low_review_model(ctx.reviews, _stored_facts(ctx))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily items per category forecast for the four weeks after the data ends."""
    from bazaar.plans import models

    ctx = JobContext(spark, data_dir)
    bsession.checkpoint_dir(spark)
    # One row per category and day: small, and read several times by the forecast.
    daily = models.daily_category_items(ctx.items, ctx.products, ctx.orders).checkpoint(eager=True)
    return models.category_demand_forecast(daily)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories to recommend to each person from everyone's co-purchases."""
    from bazaar.plans import models

    ctx = JobContext(spark, data_dir)
    pc = models.person_categories(ctx.facts, ctx.orders, ctx.items_with_products)
    return models.category_recommendations(ctx.lake.store(pc, "features", "person_categories"))


def seller_shipping_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and month: lines handed to the carrier after the shipping limit."""
    ctx = JobContext(spark, data_dir)
    return sellers.seller_shipping_sla(ctx.items, ctx.orders)


def seller_review_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: reviews of its orders, the share answered within two days and the median answer time."""
    ctx = JobContext(spark, data_dir)
    return sellers.seller_review_response(ctx.items, ctx.reviews)


def seller_history_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and order: earlier orders, deliveries and review scores as known when the order was placed."""
    ctx = JobContext(spark, data_dir)
    return seller_history.seller_history_at_purchase(ctx.orders, ctx.items, ctx.reviews)


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders bought but not delivered at the end of each day, with lateness and age."""
    ctx = JobContext(spark, data_dir)
    return reports.open_orders_daily(ctx.orders)


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month: reviewed orders, mean score and low-score share."""
    ctx = JobContext(spark, data_dir)
    return reports.category_review_scores(ctx.items_with_products, ctx.reviews, ctx.orders)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: paid total, orders, active months and a twelve-month projection."""
    ctx = JobContext(spark, data_dir)
    return customers.customer_lifetime_value(ctx.facts)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, customer state and category with all subtotals, for dashboards."""
    ctx = JobContext(spark, data_dir)
    return reports.sales_cube(ctx.items_with_products, ctx.orders, ctx.customers)


def match_seller_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a seller's city with the most similar known city of its state."""
    ctx = JobContext(spark, data_dir)
    return sellers.match_seller_cities(ctx.bronze.sellers, ctx.bronze.geolocation)
