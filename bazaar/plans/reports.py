"""Order, delivery, payment, product and review reports.

Every report is an aggregation over the warehouse models (the fact, the
cleaned tables and the intermediate views). Aggregations run with partial
(map-side) aggregation, so hot keys are reduced before any shuffle.
Money totals are rounded to cents once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.money import round_cents
from bazaar.functions.text import trim_unicode
from bazaar.functions.time import elapsed_days, elapsed_hours, month_start, utc_date
from bazaar.operators.median import exact_median


def _finite(c):
    """The value when it is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(c), c)


def order_month(clean_orders: DataFrame) -> DataFrame:
    """Per order id: the first day of the month of its earliest purchase time."""
    return (
        clean_orders.where(F.col("order_id").isNotNull() & F.col("purchased_at").isNotNull())
        .groupBy("order_id")
        .agg(month_start(F.min("purchased_at")).alias("month"))
    )


def daily_order_summary(facts: DataFrame) -> DataFrame:
    """Per purchase date: orders, delivered orders, items, order value, paid value, mean delivery days."""
    return (
        facts.where(F.col("purchased_at").isNotNull())
        .groupBy(utc_date(F.col("purchased_at")).alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("status") == "delivered", True)).alias("delivered_orders"),
            F.sum("total_items_count").cast("long").alias("items"),
            round_cents(F.sum("total_order_value")).alias("order_value"),
            round_cents(F.sum("total_payment_value")).alias("paid_value"),
            F.avg("actual_delivery_time_days").alias("avg_delivery_days"),
        )
    )


def monthly_revenue_by_state(orders_enriched: DataFrame, clean_order_items: DataFrame) -> DataFrame:
    """Per month and upper-cased customer state: orders and item revenue."""
    item_value = clean_order_items.groupBy("order_id").agg(F.sum("total_item_value").alias("item_value"))
    rows = orders_enriched.where(F.col("purchased_at").isNotNull()).join(item_value, "order_id", "left")
    return rows.groupBy(
        month_start(F.col("purchased_at")).alias("month"), F.upper("customer_state").alias("state")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        round_cents(F.sum(F.coalesce(F.col("item_value"), F.lit(0.0)))).alias("revenue"),
    )


def delivery_performance_by_state(clean_orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Per customer state, delivered orders: on-time rate, mean delivery days and mean lateness."""
    loc = locations.select("customer_id", F.upper("state").alias("state"))
    rows = clean_orders.where(
        (F.col("status") == "delivered")
        & F.col("purchased_at").isNotNull()
        & F.col("delivered_at").isNotNull()
        & F.col("estimated_delivery_at").isNotNull()
    ).join(loc, "customer_id", "inner")
    on_time = F.col("delivered_at") <= F.col("estimated_delivery_at")
    return (
        rows.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count(F.when(on_time, True)).alias("on_time_orders"),
            F.avg(elapsed_days(F.col("purchased_at"), F.col("delivered_at"))).alias("avg_delivery_days"),
            F.avg(F.when(~on_time, elapsed_days(F.col("estimated_delivery_at"), F.col("delivered_at")))).alias(
                "avg_days_late"
            ),
        )
        .select(
            "state",
            "delivered_orders",
            "on_time_orders",
            (F.col("on_time_orders") / F.col("delivered_orders")).alias("on_time_rate"),
            "avg_delivery_days",
            "avg_days_late",
        )
    )


def late_deliveries(facts: DataFrame) -> DataFrame:
    """Fact rows delivered after the estimate, with whole days late."""
    return facts.where(F.col("delivered_at") > F.col("estimated_delivery_at")).select(
        "order_id",
        "customer_unique_id",
        "status",
        "delivered_at",
        "estimated_delivery_at",
        elapsed_days(F.col("estimated_delivery_at"), F.col("delivered_at")).alias("days_late"),
    )


def category_monthly_sales(items_with_products: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per month of the order and category: items, revenue and freight."""
    rows = items_with_products.join(order_month(clean_orders), "order_id", "inner")
    return rows.groupBy("month", "category_name").agg(
        F.count(F.lit(1)).alias("items"),
        round_cents(F.sum("price")).alias("revenue"),
        round_cents(F.sum("freight_value")).alias("freight"),
    )


def top_products_per_category(clean_order_items: DataFrame, clean_products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by item revenue in each category (ties by product id)."""
    category = (
        clean_products.where(F.col("product_id").isNotNull() & F.col("category_name").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_name").alias("category_name"))
    )
    sales = clean_order_items.groupBy("product_id").agg(
        round_cents(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    ranked = sales.join(category, "product_id", "inner").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_name").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
        ),
    )
    return ranked.where(F.col("rank") <= top).select(
        "category_name", F.col("rank").cast("int"), "product_id", "revenue", "items"
    )


def payment_method_mix(clean_payments: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per month and method: payments, orders, amount and share of the month's amount."""
    rows = clean_payments.join(order_month(clean_orders), "order_id", "inner")
    per = rows.groupBy("month", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_amount").alias("_amount"),
    )
    month_total = F.sum("_amount").over(Window.partitionBy("month"))
    return per.select(
        "month",
        "payment_method",
        "payments",
        "orders",
        round_cents(F.col("_amount")).alias("amount"),
        F.when(month_total != 0, F.col("_amount") / month_total).alias("amount_share"),
    )


def installment_profile(clean_payments: DataFrame) -> DataFrame:
    """Card payments per number of instalments: counts, orders, total and mean amount."""
    return (
        clean_payments.where(F.col("payment_method") == "credit_card")
        .groupBy("installments")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct("order_id").alias("orders"),
            round_cents(F.sum("payment_amount")).alias("total_amount"),
            F.avg("payment_amount").alias("avg_amount"),
        )
    )


def review_score_by_delay(facts: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per days of delay against the estimate (clamped to +-20): reviews, mean score, low-score share."""
    f = facts.where(
        F.col("order_id").isNotNull() & F.col("delivered_at").isNotNull() & F.col("estimated_delivery_at").isNotNull()
    ).select("order_id", "delivered_at", "estimated_delivery_at")
    r = clean_reviews.where(F.col("order_id").isNotNull() & F.col("score").isNotNull()).select("order_id", "score")
    delay = elapsed_days(F.col("estimated_delivery_at"), F.col("delivered_at"))
    clamped = F.greatest(F.lit(-20), F.least(F.lit(20), delay)).cast("long")
    return (
        f.join(r, "order_id", "inner")
        .groupBy(clamped.alias("delay_days"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("avg_score"),
            F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("low_score_share"),
        )
    )


def orders_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Orders and order value by weekday (1 = Monday) and hour of purchase."""
    return (
        facts.where(F.col("purchased_at").isNotNull())
        .groupBy(
            (F.weekday("purchased_at") + 1).cast("int").alias("weekday"),
            F.hour("purchased_at").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), round_cents(F.sum("total_order_value")).alias("order_value"))
    )


def cancellation_rates(clean_orders: DataFrame) -> DataFrame:
    """Monthly share of canceled or unavailable orders, status case and padding ignored."""
    s = F.lower(trim_unicode(F.col("status")))
    per = (
        clean_orders.where(F.col("purchased_at").isNotNull())
        .groupBy(month_start(F.col("purchased_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(s == "canceled", True)).alias("canceled"),
            F.count(F.when(s == "unavailable", True)).alias("unavailable"),
        )
    )
    return per.withColumn("cancel_rate", (F.col("canceled") + F.col("unavailable")) / F.col("orders"))


def open_orders_daily(clean_orders: DataFrame) -> DataFrame:
    """Open orders at the end of every UTC day, from the first to the last purchase.

    An order is open from its purchase to its delivery. ``overdue_orders`` are past
    their estimated delivery; ``avg_age_days`` is the mean time since the purchase.
    Cancelled and unavailable orders, and delivered ones without a delivery
    time, are left out. Each order adds to a day's totals when it
    opens and takes away when it closes, so the work does not grow with the days it stays open.
    """
    status = F.lower(trim_unicode(F.col("status")))
    orders = (
        clean_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("purchased_at").alias("bought"),
            F.min("delivered_at").alias("delivered"),
            F.min("estimated_delivery_at").alias("due"),
            F.coalesce(F.bool_or(status.isin("canceled", "unavailable")), F.lit(False)).alias("dropped"),
            F.coalesce(F.bool_or(status == "delivered"), F.lit(False)).alias("closed"),
        )
        .where("bought is not null and not dropped and not (closed and delivered is null)")
        .select("bought", F.to_date("bought").alias("opens"), F.to_date("delivered").alias("closes"), F.to_date("due").alias("late"))
    )
    span = orders.agg(F.min("opens").alias("first"), F.max("opens").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    stays = orders.where("closes is null or closes > opens")
    bought = F.unix_micros("bought").cast("decimal(20,0)")
    late = F.greatest("opens", "late")

    def change(day, opened, overdue, since):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"), since.alias("since"))

    none = F.lit(0).cast("decimal(20,0)")
    overdue = F.col("late").isNotNull() & (F.col("closes").isNull() | (late < F.col("closes")))
    changes = stays.select(
        F.inline(
            F.array(
                change(F.col("opens"), 1, 0, bought),
                change(F.col("closes"), -1, 0, (-bought).cast("decimal(20,0)")),
                change(F.when(overdue, late), 0, 1, none),
                change(F.when(overdue, F.col("closes")), 0, -1, none),
            )
        )
    ).where("day is not null")
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("opened", "overdue", "since")])
    # One row per calendar day.
    so_far = Window.orderBy("day")
    totals = calendar.join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("opened", "overdue", "since")]
    )
    end = F.unix_micros(F.date_add("day", 1).cast("timestamp")).cast("decimal(20,0)")
    age = (end * F.col("opened") - F.col("since")).cast("double") / F.col("opened") / 86_400e6
    return totals.select(
        "day",
        F.col("opened").cast("long").alias("open_orders"),
        F.col("overdue").cast("long").alias("overdue_orders"),
        F.when(F.col("opened") > 0, age).alias("avg_age_days"),
    )


def price_outliers(clean_order_items: DataFrame, min_rows: int = 5) -> DataFrame:
    """Lines priced above 3x or below 1/3 of their product's median price.

    The median is exact (mean of the two middle values for an even count) and
    defined for products with at least ``min_rows`` priced lines.
    """
    priced = clean_order_items.where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    )
    medians = exact_median(priced, "product_id", "price", "product_median").where(F.col("rows") >= min_rows).drop("rows")
    rows = priced.join(medians, "product_id", "inner")
    return rows.where(
        (F.col("price") > 3 * F.col("product_median")) | (F.col("price") < F.col("product_median") / 3)
    ).select(
        "order_id",
        "item_sequence",
        "product_id",
        "price",
        "product_median",
        F.when(F.col("product_median") != 0, F.col("price") / F.col("product_median")).alias("price_ratio"),
    )


def daily_order_anomalies(facts: DataFrame, trailing_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Purchase dates whose order count is ``threshold`` standard deviations off the trailing days.

    Days without orders count as 0. The per-day table has one row per
    calendar day, so the trailing window runs over a table bounded by the
    calendar, not by the data.
    """
    daily = (
        facts.where(F.col("purchased_at").isNotNull())
        .groupBy(utc_date(F.col("purchased_at")).alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    span = daily.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("purchase_date"))
    filled = calendar.join(daily, "purchase_date", "left").select(
        "purchase_date", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders")
    )
    w = Window.orderBy("purchase_date")
    trailing = w.rowsBetween(-trailing_days, -1)
    scored = filled.select(
        "purchase_date",
        "orders",
        F.row_number().over(w).alias("_i"),
        F.avg(F.col("orders").cast("double")).over(trailing).alias("trailing_mean"),
        F.stddev_pop(F.col("orders").cast("double")).over(trailing).alias("trailing_std"),
    )
    # try_divide: the filter on a positive deviation may be evaluated after this expression.
    z = F.try_divide(F.col("orders") - F.col("trailing_mean"), F.col("trailing_std"))
    return (
        scored.where((F.col("_i") > trailing_days) & (F.col("trailing_std") > 0))
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) >= threshold)
        .select("purchase_date", "orders", "trailing_mean", "trailing_std", "z_score")
    )


def review_response_times(clean_reviews: DataFrame) -> DataFrame:
    """Monthly reviews, answers, negative gaps and hours from creation to answer."""
    hours = elapsed_hours(F.col("created_at"), F.col("answered_at"))
    answered_in_order = F.col("answered_at") >= F.col("created_at")
    return (
        clean_reviews.where(F.col("created_at").isNotNull())
        .groupBy(month_start(F.col("created_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("answered_at").alias("answered"),
            F.count(F.when(F.col("answered_at") < F.col("created_at"), True)).alias("negative_gaps"),
            F.avg(F.when(answered_in_order, hours)).alias("avg_hours_to_answer"),
            F.max(F.when(answered_in_order, hours)).alias("max_hours_to_answer"),
        )
    )


def review_keywords(clean_reviews: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent words of review messages per score.

    Words are maximal runs of Unicode letters after lower-casing; ties are
    broken by the word in code-point order.
    """
    words = clean_reviews.where(F.col("score").isNotNull() & F.col("comment_message").isNotNull()).select(
        "score", F.explode(F.regexp_extract_all(F.lower("comment_message"), F.lit("\\p{L}+"), 0)).alias("token")
    )
    counts = words.groupBy("score", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("score").orderBy(F.col("occurrences").desc(), F.col("token"))),
    )
    return ranked.where(F.col("rank") <= top).select(
        "score", F.col("rank").cast("int"), "token", "occurrences"
    )


def category_pairs(items_with_products: DataFrame) -> DataFrame:
    """Pairs of categories bought in the same order: order counts and support.

    Each order is reduced to its set of distinct categories first; pairs are
    then generated within that set, whose size is bounded by the number of
    categories, not by the order's size.
    """
    sets = (
        items_with_products.where(F.col("order_id").isNotNull() & F.col("category_name").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category_name")).alias("cats"))
    )
    orders_with_set = sets.count()
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cats",
                    lambda a, i: F.transform(
                        F.slice("cats", i + 2, F.greatest(F.size("cats") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return (
        pairs.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("support", F.col("orders") / F.lit(float(max(orders_with_set, 1))))
    )


def freight_ratio_by_category(items_with_products: DataFrame) -> DataFrame:
    """Per category: items, price and freight totals, and freight as a share of price."""
    rows = items_with_products.where(
        F.col("price").isNotNull() & ~F.isnan("price") & F.col("freight_value").isNotNull() & ~F.isnan("freight_value")
    )
    per = rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("_p"), F.sum("freight_value").alias("_f")
    )
    return per.select(
        "category_name",
        "items",
        round_cents(F.col("_p")).alias("price_total"),
        round_cents(F.col("_f")).alias("freight_total"),
        F.when(F.col("_p") != 0, F.col("_f") / F.col("_p")).alias("freight_ratio"),
    )


def zip_centroids(bronze_geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: points, distinct points and mean coordinates (no range filter)."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    rows = bronze_geolocation.where(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lat)
        & lng.isNotNull()
        & ~F.isnan(lng)
    )
    return rows.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct(lat, lng).alias("distinct_points"),
        F.avg(lat).alias("latitude"),
        F.avg(lng).alias("longitude"),
    )


def shared_review_ids(clean_reviews: DataFrame) -> DataFrame:
    """Review ids attached to more than one distinct order."""
    return (
        clean_reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("review_rows"))
        .where(F.col("orders") > 1)
    )


def persons_with_multiple_addresses(clean_customers: DataFrame) -> DataFrame:
    """Persons whose records carry more than one distinct zip prefix."""
    return (
        clean_customers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("zip_code").alias("zips"),
            F.countDistinct(F.upper("state")).alias("states"),
        )
        .where(F.col("zips") > 1)
    )


def payment_reconciliation(facts: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Fact rows whose paid total differs from the order value by more than ``tolerance_cents`` whole cents."""
    o, p = F.col("total_order_value"), F.col("total_payment_value")
    ok = o.isNotNull() & ~F.isnan(o) & p.isNotNull() & ~F.isnan(p)
    return facts.where(ok & (F.abs(F.round((p - o) * 100)) > tolerance_cents)).select(
        "order_id",
        "status",
        "total_order_value",
        "total_payment_value",
        round_cents(p - o).alias("difference"),
        F.col("payment_installments_count").isNotNull().alias("has_payments"),
    )


def category_review_scores(items_with_products: DataFrame, clean_reviews: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per product category and month of purchase: reviewed orders, mean score, low-score share.

    An order counts once per category it holds; each of its review rows with
    a score counts once.
    """
    cats = (
        items_with_products.where(F.col("order_id").isNotNull())
        .select("order_id", "category_name")
        .distinct()
    )
    reviews = clean_reviews.where(F.col("order_id").isNotNull() & F.col("score").isNotNull()).select(
        "order_id", "score"
    )
    rows = cats.join(order_month(clean_orders), "order_id", "inner").join(reviews, "order_id", "inner")
    return rows.groupBy("month", "category_name").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("low_score_share"),
    )


def sales_cube(items_with_products: DataFrame, clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Lines, orders, buyers and revenue by month, customer state and category, with all subtotals.

    ``level`` names the columns a row is grouped by; the others are null. An order with several
    rows counts in the month of its earliest purchase time, for its smallest customer id. Orders
    without a purchase time are left out. NaN prices count as nothing.
    """
    axes = ["month", "state", "category_name"]
    orders = clean_orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
    orders = orders.agg(F.min("purchased_at").alias("bought"), F.min("customer_id").alias("customer_id")).where("bought is not null")
    people = clean_customers.select("customer_id", "customer_unique_id", F.upper("state").alias("state"))
    orders = orders.join(people, "customer_id", "left").select("order_id", month_start(F.col("bought")).alias("month"), "state", "customer_unique_id")
    # Lines become one row per order and category; the first of an order stands for the order where categories don't count.
    price = F.when(~F.isnan("price"), F.col("price"))
    lines = items_with_products.groupBy("order_id", "category_name").agg(F.count(F.lit(1)).alias("items"), F.sum(price).alias("revenue"))
    lines = lines.withColumn("orders", _is_first(["order_id"], ["category_name"]))
    bought = lines.join(orders, "order_id").groupBy("customer_unique_id", *axes)
    bought = bought.agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("category_orders"))
    # A buyer counts in one row per group of each level, so buyers add up like the other measures and the eight
    # levels are made from the few month, state and category totals. Levels of the same turn share one sort.
    is_person = F.col("customer_unique_id").isNotNull().cast("long")
    bought = bought.withColumn("buyers", is_person)
    buyers = {",".join(axes): "buyers"}
    for turn in range(len(axes)):
        by = axes[turn:] + axes[:turn]
        for n in range(len(axes)):
            level = ",".join(axis for axis in axes if axis in by[:n])
            if level not in buyers:
                buyers[level] = f"buyers_{len(buyers)}"
                bought = bought.withColumn(buyers[level], is_person * _is_first(["customer_unique_id", *by[:n]], by[n:]))
    measures = ["items", "revenue", "orders", "category_orders", *buyers.values()]
    totals = bought.groupBy(*axes).agg(*(F.sum(c).alias(c) for c in measures)).cube(*axes)
    totals = totals.agg(*(F.grouping(axis).alias(f"all_{axis}") for axis in axes), *(F.sum(c).alias(c) for c in measures))
    totals = totals.withColumn("level", F.concat_ws(",", *(F.when(F.col(f"all_{axis}") == 0, F.lit(axis)) for axis in axes)))
    # Without any sale there is no grand total either.
    return totals.where("items > 0").select(
        "level",
        *axes,
        "items",
        F.when(F.col("all_category_name") == 0, F.col("category_orders")).otherwise(F.col("orders")).alias("orders"),
        F.coalesce(*(F.when(F.col("level") == level, F.col(c)) for level, c in buyers.items())).alias("buyers"),
        round_cents(F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
    )


def _is_first(keys: list[str], order: list[str]) -> Column:
    """1 for the first row of each ``keys``, 0 for the others."""
    return (F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1).cast("long")
