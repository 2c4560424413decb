"""Intermediate views, the three dimensions and the order fact.

Joins are plain equality joins and left to the planner: Spark broadcasts a
side whose measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(and adaptive execution re-checks sizes at run time), and falls back to a
sort-merge join otherwise. Children are reduced to the parent's grain before
joining, so no join multiplies rows. The two ``order_id`` joins of the fact
are adjacent, so they share one partitioning of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import round_cents
from bazaar.functions.time import elapsed_days
from bazaar.operators.dedupe import Order, keep_first
from bazaar.operators.weighted_top import top_by_weight


def customer_locations(clean_customers: DataFrame, clean_geolocation: DataFrame) -> DataFrame:
    """Each cleaned customer record with its zip's coordinates (NULL when none)."""
    geo = clean_geolocation.select("zip_code", "latitude", "longitude")
    return clean_customers.join(geo, "zip_code", "left").select(
        "customer_id", "customer_unique_id", "city", "state", "latitude", "longitude"
    )


def items_with_products(clean_order_items: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Order lines with product category and weight; unmatched lines keep NULLs."""
    products = clean_products.select("product_id", "category_name", "weight_g")
    return clean_order_items.join(products, "product_id", "left").select(
        "order_id", "item_sequence", "product_id", "seller_id", "price", "freight_value", "category_name", "weight_g"
    )


def payments_per_order(clean_payments: DataFrame) -> DataFrame:
    """Per order: unrounded total paid, number of payment rows, main method.

    The main method carries the largest summed amount (see
    :func:`bazaar.operators.top_by_weight`). The count is of payment rows
    (non-NULL ``payment_sequence``), not of instalments.
    """
    summary = top_by_weight(
        clean_payments,
        "order_id",
        "payment_method",
        "payment_amount",
        carry_sum="total_payment_amount",
        carry_count=("payment_sequence", "payment_installments_count"),
    )
    return summary.select(
        "order_id",
        "total_payment_amount",
        "payment_installments_count",
        F.col("payment_method").alias("main_payment_method"),
    )


def orders_enriched(clean_orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders of known customers with the customer's place and delivery days."""
    loc = locations.select(
        "customer_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        "latitude",
        "longitude",
    )
    return clean_orders.join(loc, "customer_id", "inner").select(
        "order_id",
        "status",
        "purchased_at",
        "delivered_at",
        "customer_city",
        "customer_state",
        "latitude",
        "longitude",
        elapsed_days(F.col("purchased_at"), F.col("delivered_at")).alias("delivery_time_days"),
    )


def last_order_per_customer(bronze_orders: DataFrame) -> DataFrame:
    """Latest purchase time per ``customer_id`` over orders of any status."""
    return bronze_orders.groupBy("customer_id").agg(
        F.max(F.col("order_purchase_timestamp").cast("timestamp")).alias("last_order_at")
    )


def customer_dimension(
    clean_customers: DataFrame, bronze_orders: DataFrame, clean_geolocation: DataFrame
) -> DataFrame:
    """One row per person, at the address of the record with their latest order.

    Records without orders are kept (their time is NULL and ranks last);
    ties go to the smallest ``customer_id``. Coordinates come from the
    record's zip, as in :func:`customer_locations`.
    """
    last = last_order_per_customer(bronze_orders)
    geo = clean_geolocation.select("zip_code", "latitude", "longitude")
    records = (
        clean_customers.join(last, "customer_id", "left")
        .join(geo, "zip_code", "left")
        .select(
            "customer_unique_id",
            "customer_id",
            "last_order_at",
            "zip_code",
            "city",
            "state",
            # A record without an id matches no location.
            F.when(F.col("customer_id").isNotNull(), F.col("latitude")).alias("latitude"),
            F.when(F.col("customer_id").isNotNull(), F.col("longitude")).alias("longitude"),
        )
    )
    latest = keep_first(
        records,
        ["customer_unique_id"],
        [Order("last_order_at", descending=True), Order("customer_id")],
    )
    return latest.select("customer_unique_id", "zip_code", "city", "state", "latitude", "longitude")


def product_dimension(clean_products: DataFrame) -> DataFrame:
    """Product attributes with package volume (NULL if any side is NULL)."""
    return clean_products.select(
        "product_id",
        "category_name",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
        (F.col("length_cm") * F.col("height_cm") * F.col("width_cm")).alias("volume_cm3"),
    )


def seller_dimension(clean_sellers: DataFrame, clean_geolocation: DataFrame) -> DataFrame:
    """Cleaned sellers with their zip's coordinates."""
    geo = clean_geolocation.select("zip_code", "latitude", "longitude")
    return clean_sellers.join(geo, "zip_code", "left").select(
        "seller_id", "zip_code", "city", "state", "latitude", "longitude"
    )


def order_item_totals(clean_order_items: DataFrame) -> DataFrame:
    """Per order: counted lines and summed price, freight and line totals (unrounded)."""
    return clean_order_items.groupBy("order_id").agg(
        F.count("item_sequence").alias("items_count"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("freight_value"),
        F.sum("total_item_value").alias("order_value"),
    )


FACT_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "status",
    "purchased_at",
    "approved_at",
    "delivered_at",
    "estimated_delivery_at",
    "actual_delivery_time_days",
    "estimated_delivery_time_days",
    "total_items_count",
    "total_items_price",
    "total_freight_value",
    "total_order_value",
    "total_payment_value",
    "main_payment_method",
    "payment_installments_count",
]


def order_facts(
    clean_orders: DataFrame,
    clean_customers: DataFrame,
    clean_order_items: DataFrame,
    clean_payments: DataFrame,
) -> DataFrame:
    """One row per cleaned order row: person, delivery days, item totals, payments.

    Totals are rounded to cents and 0 when nothing is summed; the payment
    method and row count stay NULL for orders without payments. Orders with
    an unknown customer are kept with a NULL person.
    """
    people = clean_customers.select("customer_id", "customer_unique_id")
    totals = order_item_totals(clean_order_items)
    paid = payments_per_order(clean_payments)
    joined = (
        clean_orders.join(people, "customer_id", "left")
        .join(totals, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    zero = F.lit(0.0)
    return joined.select(
        "order_id",
        "customer_unique_id",
        "status",
        "purchased_at",
        "approved_at",
        "delivered_at",
        "estimated_delivery_at",
        elapsed_days(F.col("purchased_at"), F.col("delivered_at")).alias("actual_delivery_time_days"),
        elapsed_days(F.col("purchased_at"), F.col("estimated_delivery_at")).alias("estimated_delivery_time_days"),
        F.coalesce(F.col("items_count"), F.lit(0)).cast("long").alias("total_items_count"),
        round_cents(F.coalesce(F.col("items_price"), zero)).alias("total_items_price"),
        round_cents(F.coalesce(F.col("freight_value"), zero)).alias("total_freight_value"),
        round_cents(F.coalesce(F.col("order_value"), zero)).alias("total_order_value"),
        round_cents(F.coalesce(F.col("total_payment_amount"), zero)).alias("total_payment_value"),
        "main_payment_method",
        "payment_installments_count",
    )
