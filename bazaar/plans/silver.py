"""The cleaned (silver) tables, one function per export.

Each function takes the bronze frame and returns the cleaned frame. Values
that fail a cast become NULL here, never drop the row (the ingest step is the
one that drops rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import round_cents
from bazaar.functions.text import title_case, trim_unicode
from bazaar.operators.dedupe import Order, keep_first


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id`` (NULL ids form one group).

    Keeps the record with the lowest zip as text (NULL zip first); ties go to
    the smallest person id, city, state. The city is upper-cased; the state
    is left as exported.
    """
    first = keep_first(
        customers,
        ["customer_id"],
        [
            Order("customer_zip_code_prefix", nulls_first=True),
            Order("customer_unique_id"),
            Order("customer_city"),
            Order("customer_state"),
        ],
    )
    return first.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.upper("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the northernmost.

    NaN latitudes rank below every number and NULL below NaN; ties go to the
    smallest longitude, then city, then state. Title case is applied after
    the reduction, so the (interpreted) word split runs once per zip.
    """
    first = keep_first(
        geolocation,
        ["geolocation_zip_code_prefix"],
        [
            Order("geolocation_lat", descending=True, nan_last=True),
            Order("geolocation_lng"),
            Order("geolocation_city"),
            Order("geolocation_state"),
        ],
    )
    return first.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        title_case(F.col("geolocation_city")).alias("city"),
        F.upper("geolocation_state").alias("state"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Warehouse names for order columns; every row and value kept."""
    return orders.select(
        "order_id",
        "customer_id",
        F.col("order_status").alias("status"),
        F.col("order_purchase_timestamp").try_cast("timestamp").alias("purchased_at"),
        F.col("order_approved_at").try_cast("timestamp").alias("approved_at"),
        F.col("order_delivered_carrier_date").try_cast("timestamp").alias("transferred_to_carrier_at"),
        F.col("order_delivered_customer_date").try_cast("timestamp").alias("delivered_at"),
        F.col("order_estimated_delivery_date").try_cast("timestamp").alias("estimated_delivery_at"),
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Order lines with the line total, price plus freight rounded to cents."""
    return items.select(
        "order_id",
        F.col("order_item_id").alias("item_sequence"),
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").try_cast("timestamp").alias("shipping_limit_at"),
        "price",
        "freight_value",
        round_cents(F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payments with the method lower-cased (not trimmed)."""
    return payments.select(
        "order_id",
        F.col("payment_sequential").alias("payment_sequence"),
        F.lower("payment_type").alias("payment_method"),
        F.col("payment_installments").alias("installments"),
        F.col("payment_value").alias("payment_amount"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with outer white space stripped from title and message; no dedupe."""
    return reviews.select(
        "review_id",
        "order_id",
        F.col("review_score").alias("score"),
        trim_unicode(F.col("review_comment_title")).alias("comment_title"),
        trim_unicode(F.col("review_comment_message")).alias("comment_message"),
        F.col("review_creation_date").try_cast("timestamp").alias("created_at"),
        F.col("review_answer_timestamp").try_cast("timestamp").alias("answered_at"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Products with spaces for underscores in the category and fixed length names."""
    return products.select(
        "product_id",
        F.replace(F.col("product_category_name"), F.lit("_"), F.lit(" ")).alias("category_name"),
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photos_count"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with title-case city and upper-case state; no trimming, no dedupe."""
    return sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code"),
        title_case(F.col("seller_city")).alias("city"),
        F.upper("seller_state").alias("state"),
    )
