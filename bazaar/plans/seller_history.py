"""What was known of a seller at the moment of each purchase.

Features for models must not look ahead: an order, its delivery and its reviews
count only for purchases made after they happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = {"order_id": "string", "late": "int", "score": "long"}


def seller_history_at_purchase(clean_orders: DataFrame, clean_order_items: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per seller and order: the seller's earlier orders, deliveries, late deliveries and review scores.

    Sums run over the days of a seller first and within each day second, so
    no task holds all orders of a large seller.
    """
    times = (
        clean_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*(F.min(c).alias(c) for c in ("purchased_at", "delivered_at", "estimated_delivery_at")))
        .where(F.col("purchased_at").isNotNull())
    )
    sold = clean_order_items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct().join(times, "order_id")
    late = F.coalesce(F.col("delivered_at") > F.col("estimated_delivery_at"), F.lit(False)).cast("int")
    scored = clean_reviews.where(F.col("score").isNotNull() & F.col("created_at").isNotNull()).select("order_id", "score", "created_at")
    events = (
        _events(sold, F.col("purchased_at"), order_id=F.col("order_id"))
        .unionAll(_events(sold.where(F.col("delivered_at").isNotNull()), F.col("delivered_at"), late=late))
        .unionAll(_events(sold.join(scored, "order_id"), F.col("created_at"), score=F.col("score")))
    )
    # Sums of whole days and sums within a day read the same shuffled events, as both need the same columns.
    events = events.repartition("seller_id", F.to_date("at")).withColumn("day", F.to_date("at"))
    totals = {"orders": F.count("order_id"), "delivered": F.count("late"), "late": F.sum("late"), "reviews": F.count("score"), "score": F.sum("score")}
    days = events.groupBy("seller_id", "day").agg(*(total.alias(c) for c, total in totals.items()))
    earlier_days = _sums_before(days, ["seller_id"], F.unix_date("day"), {f"days_{c}": F.sum(c) for c in totals})
    # Only days with a purchase are looked up.
    earlier_days = earlier_days.where("orders > 0").drop(*totals)
    known = _sums_before(events, ["seller_id", "day"], F.unix_micros("at"), {f"day_{c}": total for c, total in totals.items()})
    known = known.where(F.col("order_id").isNotNull()).join(earlier_days, ["seller_id", "day"], "left")
    known = known.select("seller_id", "order_id", F.col("at").alias("purchased_at"), *((F.col(f"days_{c}") + F.col(f"day_{c}")).alias(f"prior_{c}") for c in totals))
    return known.select(
        "seller_id",
        "order_id",
        "purchased_at",
        "prior_orders",
        "prior_delivered",
        "prior_late",
        "prior_reviews",
        F.when(F.col("prior_reviews") > 0, F.col("prior_score") / F.col("prior_reviews")).alias("prior_avg_score"),
    )


def _events(rows: DataFrame, happened: Column, **known: Column) -> DataFrame:
    """One row per event, dated when both it and the purchase had happened.

    A purchase has an ``order_id``, a delivery tells if it was ``late`` and a review has a ``score``.
    """
    # With a seller column of their own, the three kinds of events share the shuffles of orders and lines.
    told = (known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in EVENT_COLUMNS.items())
    return rows.select(F.col("seller_id").alias("seller_id"), F.greatest("purchased_at", happened).alias("at"), *told)


def _sums_before(rows: DataFrame, keys: list[str], order: Column, totals: dict[str, Column]) -> DataFrame:
    """Add each of ``totals`` over the rows of the same ``keys`` with a smaller ``order``."""
    before = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumns({name: F.coalesce(total.over(before), F.lit(0)) for name, total in totals.items()})
