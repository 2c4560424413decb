"""Seller reports: scorecard, growth, revenue concentration and seller-to-customer geography."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.money import round_cents
from bazaar.functions.text import plain_text
from bazaar.operators.dedupe import Order
from bazaar.operators.geo import haversine_km
from bazaar.operators.nearest import nearest_places
from bazaar.operators.median import exact_median
from bazaar.operators.ordered import scan_in_order
from bazaar.operators.similar import most_similar
from bazaar.plans.reports import order_month


def _finite(name: str):
    """The column's value when it is not NaN (NULL stays NULL)."""
    return F.when(~F.isnan(name), F.col(name))


def seller_scorecard(clean_order_items: DataFrame, clean_reviews: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per seller: items, orders, revenue, freight, mean review score of its orders, late orders."""
    items = clean_order_items.where(F.col("seller_id").isNotNull())
    base = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        round_cents(F.sum("price")).alias("revenue"),
        round_cents(F.sum("freight_value")).alias("freight"),
    )
    seller_orders = items.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    reviews = clean_reviews.where(F.col("order_id").isNotNull() & F.col("score").isNotNull()).select(
        "order_id", "score"
    )
    scores = seller_orders.join(reviews, "order_id", "inner").groupBy("seller_id").agg(
        F.avg("score").alias("avg_review_score")
    )
    late = (
        clean_orders.where(F.col("delivered_at") > F.col("estimated_delivery_at"))
        .where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
    )
    lates = seller_orders.join(late, "order_id", "inner").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_orders")
    )
    return (
        base.join(scores, "seller_id", "left")
        .join(lates, "seller_id", "left")
        .select(
            "seller_id",
            "items",
            "orders",
            "revenue",
            "freight",
            "avg_review_score",
            F.coalesce(F.col("late_orders"), F.lit(0)).cast("long").alias("late_orders"),
        )
    )


def seller_monthly_growth(clean_order_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Monthly item revenue per seller with the previous calendar month's revenue and growth."""
    rows = clean_order_items.where(F.col("seller_id").isNotNull()).join(order_month(clean_orders), "order_id", "inner")
    monthly = rows.groupBy("seller_id", "month").agg(round_cents(F.sum("price")).alias("revenue"))
    w = Window.partitionBy("seller_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    with_prev = monthly.select(
        "seller_id",
        "month",
        "revenue",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_rev)
        .when(prev_month.isNull() | (prev_month != F.add_months(F.col("month"), -1)), F.lit(0.0))
        .alias("prev_revenue"),
    )
    return with_prev.withColumn(
        "growth",
        F.when(
            F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")
        ),
    )


def seller_revenue_concentration(clean_order_items: DataFrame) -> DataFrame:
    """Sellers ranked by item revenue with the running share of all revenue."""
    revenue = (
        clean_order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(round_cents(F.sum("price")).alias("revenue"))
    )
    total = revenue.agg(F.sum("revenue")).first()[0]
    ranked = scan_in_order(
        revenue,
        [],
        [Order("revenue", descending=True), Order("seller_id")],
        value="revenue",
        position="rank",
        running="_cum",
    )
    share = (
        F.col("_cum") / F.lit(float(total)) if total not in (None, 0) and total == total else F.lit(None)
    )
    return ranked.select("seller_id", "revenue", "rank", share.cast("double").alias("cumulative_share"))


def seller_customer_pairs(
    clean_order_items: DataFrame, seller_dimension: DataFrame, clean_orders: DataFrame, locations: DataFrame
) -> DataFrame:
    """Order lines with their seller's and customer's place (repeated matches repeat)."""
    sellers = seller_dimension.select(
        "seller_id",
        F.col("state").alias("seller_state"),
        F.col("latitude").alias("seller_lat"),
        F.col("longitude").alias("seller_lng"),
    )
    orders = clean_orders.select("order_id", "customer_id")
    customers = locations.select(
        "customer_id",
        F.col("state").alias("customer_state"),
        F.col("latitude").alias("customer_lat"),
        F.col("longitude").alias("customer_lng"),
    )
    return (
        clean_order_items.select("order_id", "item_sequence", "seller_id", "price", "freight_value")
        .join(sellers, "seller_id", "inner")
        .join(orders, "order_id", "inner")
        .join(customers, "customer_id", "inner")
    )


def seller_customer_distance(
    clean_order_items: DataFrame, seller_dimension: DataFrame, clean_orders: DataFrame, locations: DataFrame
) -> DataFrame:
    """Great-circle distance between seller and customer for each order line with both places known."""
    pairs = seller_customer_pairs(clean_order_items, seller_dimension, clean_orders, locations)
    known = F.lit(True)
    for c in ["seller_lat", "seller_lng", "customer_lat", "customer_lng"]:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    return pairs.where(known).select(
        "order_id",
        "item_sequence",
        "seller_id",
        "customer_id",
        "price",
        "freight_value",
        haversine_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng")).alias(
            "distance_km"
        ),
    )


def freight_by_distance_band(distances: DataFrame, band_km: int = 100, cap_km: int = 3000) -> DataFrame:
    """Mean freight and price of order lines per distance band (the last band holds all longer ones)."""
    band = F.least(F.lit(cap_km), (F.floor(F.col("distance_km") / band_km) * band_km)).cast("int")
    return distances.groupBy(band.alias("band_km")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(_finite("freight_value")).alias("avg_freight"),
        F.avg(_finite("price")).alias("avg_price"),
    )


def seller_state_flows(
    clean_order_items: DataFrame, seller_dimension: DataFrame, clean_orders: DataFrame, locations: DataFrame
) -> DataFrame:
    """Lines, orders and mean freight between each seller state and customer state."""
    pairs = seller_customer_pairs(clean_order_items, seller_dimension, clean_orders, locations)
    return pairs.groupBy("seller_state", F.upper("customer_state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.avg(F.when(~F.isnan("freight_value"), F.col("freight_value"))).alias("avg_freight"),
    )


def seller_shipping_sla(clean_order_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per seller and month: lines handed to the carrier, and how many after the shipping limit.

    A line's hand-over time is the earliest carrier time among the order's
    rows; lines without a hand-over time or shipping limit are left out. The
    month is that of the shipping limit.
    """
    handed = (
        clean_orders.where(F.col("order_id").isNotNull() & F.col("transferred_to_carrier_at").isNotNull())
        .groupBy("order_id")
        .agg(F.min("transferred_to_carrier_at").alias("handed_at"))
    )
    rows = clean_order_items.where(
        F.col("seller_id").isNotNull() & F.col("shipping_limit_at").isNotNull()
    ).join(handed, "order_id", "inner")
    late = F.col("handed_at") > F.col("shipping_limit_at")
    return (
        rows.groupBy("seller_id", F.trunc(F.to_date("shipping_limit_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(late, True)).alias("late_lines"))
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


def seller_review_response(clean_order_items: DataFrame, clean_reviews: DataFrame, quick_hours: int = 48) -> DataFrame:
    """Per seller: reviews of its orders, those answered within two days, and the median answer time.

    A review counts once for every seller of its order. One without an answer,
    or answered before it was written, has no answer time and lowers the share.
    """
    items = clean_order_items.where(F.col("seller_id").isNotNull())
    orders = items.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    waited = F.unix_micros("answered_at") - F.unix_micros("created_at")
    reviews = clean_reviews.where(F.col("created_at").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", F.when(waited >= 0, waited).alias("waited")
    )
    answers = orders.join(reviews, "order_id")
    counts = answers.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("waited") <= quick_hours * 3_600_000_000, True)).alias("quick"),
    )
    medians = exact_median(answers.where("waited is not null"), "seller_id", "waited", "median")
    share = F.when(F.col("reviews") > 0, F.col("quick") / F.col("reviews"))
    return (
        items.select("seller_id")
        .distinct()
        .join(counts, "seller_id", "left")
        .join(medians, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
            F.coalesce("quick", F.lit(0)).alias("answered_within_two_days"),
            share.alias("share_within_two_days"),
            (F.col("median") / 3.6e9).alias("median_answer_hours"),
        )
    )


def nearest_sellers_by_zip(clean_customers: DataFrame, clean_geolocation: DataFrame, seller_dimension: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers nearest to each zip prefix that customers live in.

    Zips and sellers need a point; a seller listed at several places counts at the nearest.
    """
    zips = clean_customers.select("zip_code").distinct().join(clean_geolocation.select("zip_code", "latitude", "longitude"), "zip_code")
    return nearest_places(zips, seller_dimension, k, "zip_code", "seller_id")


def _plain_cities(rows: DataFrame, state: str, city: str, count: Column) -> DataFrame:
    """Per upper-case state and plain city name: ``group, text`` and the given count; rows without either left out."""
    spelled = rows.where(F.col(state).isNotNull() & F.col(city).isNotNull())
    # Each spelling is made plain once, not each row.
    names = spelled.select(F.col(city).alias("_city")).distinct().withColumn("text", plain_text("_city"))
    plain = spelled.join(names, F.col(city) == F.col("_city")).where("text <> ''")
    return plain.groupBy(F.upper(state).alias("group"), "text").agg(count.alias("n"))


def match_seller_cities(bronze_sellers: DataFrame, bronze_geolocation: DataFrame) -> DataFrame:
    """Every seller city as spelled, with the known city of its state that is spelled most like it.

    Case, accents and extra white space don't count. ``distance`` is the number of characters inserted, deleted or
    replaced; ties go to the city with more geolocation rows, then by code point. A state without known cities leaves
    ``city`` and ``distance`` null.
    """
    spelled = _plain_cities(bronze_sellers, "seller_state", "seller_city", F.countDistinct("seller_id"))
    known = _plain_cities(bronze_geolocation, "geolocation_state", "geolocation_city", F.count(F.lit(1)))
    matches = most_similar(spelled, known.select("group", F.col("text").alias("known"), F.col("n").alias("weight")))
    return spelled.join(matches, ["group", "text"], "left").select(
        F.col("group").alias("state"),
        F.col("text").alias("seller_city"),
        F.col("n").alias("sellers"),
        F.col("known").alias("city"),
        "distance",
    )
