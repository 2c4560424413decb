"""Person-level reports: RFM values and scores, cohorts, order history and address history.

A person is a ``customer_unique_id``; one person may have several customer
records. Rankings over all persons and orderings within a person use
:func:`bazaar.operators.ordered.scan_in_order`, so neither a global ranking
nor a person with very many orders lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import round_cents
from bazaar.functions.time import elapsed_days, month_start
from bazaar.operators.dedupe import Order
from bazaar.operators.ordered import scan_in_order


def _known(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("customer_unique_id").isNotNull() & F.col("purchased_at").isNotNull())


def customer_rfm(facts: DataFrame) -> DataFrame:
    """Per person: last purchase, days since it (to the latest purchase overall), orders, paid total."""
    rows = _known(facts)
    as_of = rows.agg(F.max("purchased_at")).first()[0]
    per = rows.groupBy("customer_unique_id").agg(
        F.max("purchased_at").alias("last_purchase_at"),
        F.countDistinct("order_id").alias("frequency"),
        round_cents(F.sum("total_payment_value")).alias("monetary"),
    )
    return per.select(
        "customer_unique_id",
        "last_purchase_at",
        elapsed_days(F.col("last_purchase_at"), F.lit(as_of).cast("timestamp")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _quintile(df: DataFrame, order: list[Order], n: int, name: str) -> DataFrame:
    ranked = scan_in_order(df, [], [*order, Order("customer_unique_id")], position="_p")
    score = (F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / F.lit(n))).cast("int")
    return ranked.select("customer_unique_id", score.alias(name))


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores 1-5 and the three-digit cell.

    Persons are sorted by each measure (recency descending, so recent buyers
    score high) and then by person id; position p of n scores 1 + floor(5(p-1)/n).
    """
    n = rfm.count()
    if n == 0:
        n = 1
    base = rfm.select("customer_unique_id", "recency_days", "frequency", "monetary")
    r = _quintile(base, [Order("recency_days", descending=True)], n, "r_score")
    f = _quintile(base, [Order("frequency")], n, "f_score")
    m = _quintile(base, [Order("monetary")], n, "m_score")
    out = base.join(r, "customer_unique_id").join(f, "customer_unique_id").join(m, "customer_unique_id")
    return out.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_cell"),
    )


def _person_months(facts: DataFrame) -> DataFrame:
    return _known(facts).select("customer_unique_id", month_start(F.col("purchased_at")).alias("month")).distinct()


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Per first-order month and months since: active persons, cohort size, retention."""
    pm = _person_months(facts)
    cohorts = pm.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    active = (
        pm.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_persons",
        "cohort_size",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(facts: DataFrame) -> DataFrame:
    """Per first-order month: persons, those with two or more distinct orders, and their share."""
    per = _known(facts).groupBy("customer_unique_id").agg(
        month_start(F.min("purchased_at")).alias("cohort_month"),
        F.countDistinct("order_id").alias("_orders"),
    )
    return (
        per.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count(F.when(F.col("_orders") >= 2, True)).alias("repeat_persons"),
        )
        .withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))
    )


def customer_order_history(facts: DataFrame) -> DataFrame:
    """Each person's orders numbered in time, with days since the previous and cumulative paid."""
    rows = _known(facts).select("customer_unique_id", "order_id", "purchased_at", "total_payment_value")
    scanned = scan_in_order(
        rows,
        ["customer_unique_id"],
        [Order("purchased_at"), Order("order_id"), Order("total_payment_value")],
        value="total_payment_value",
        previous="purchased_at",
        position="order_number",
        running="_paid",
        prior="_prev_at",
    )
    return scanned.select(
        "customer_unique_id",
        "order_number",
        "order_id",
        "purchased_at",
        elapsed_days(F.col("_prev_at"), F.col("purchased_at")).alias("days_since_previous"),
        round_cents(F.col("_paid")).alias("cumulative_paid"),
    )


def address_versions(clean_customers: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    """Each person's address records as type-2 versions ordered by first order time.

    A record's ``valid_from`` is the earliest purchase of an order pointing at
    it; records without orders or without a person are left out. A version is
    valid until the next version starts; the last one is current.
    """
    first = (
        bronze_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.col("order_purchase_timestamp").cast("timestamp")).alias("valid_from"))
        .where(F.col("valid_from").isNotNull())
    )
    records = clean_customers.where(F.col("customer_unique_id").isNotNull()).join(first, "customer_id", "inner")
    versions = scan_in_order(
        records,
        ["customer_unique_id"],
        [Order("valid_from"), Order("customer_id")],
        position="version",
    )
    following = versions.select(
        "customer_unique_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, ["customer_unique_id", "version"], "left").select(
        "customer_unique_id",
        F.col("version").cast("int"),
        "customer_id",
        "zip_code",
        "city",
        "state",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_lifetime_value(facts: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Per person: paid total, orders, active months and a simple forward value.

    ``months_active`` counts calendar months from the first to the last
    purchase, both included; the projection is the mean paid value per active
    month times ``horizon_months``, rounded to cents.
    """
    per = _known(facts).groupBy("customer_unique_id").agg(
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_payment_value").alias("_paid"),
    )
    first, last = F.col("first_purchase_at"), F.col("last_purchase_at")
    months = ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first) + 1).cast("int")
    return per.select(
        "customer_unique_id",
        "first_purchase_at",
        "last_purchase_at",
        "orders",
        round_cents(F.col("_paid")).alias("paid_total"),
        months.alias("months_active"),
        round_cents(F.col("_paid") / months * F.lit(horizon_months)).alias("projected_value"),
    )
