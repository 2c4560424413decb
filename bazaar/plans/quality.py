"""The ten warehouse quality rules over the fact and two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import checks

# Order statuses the fact accepts, compared exactly.
ACCEPTED_STATUSES = [
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "approved",
    "unavailable",
    "created",
]


def status_violations(facts: DataFrame) -> DataFrame:
    return checks.check_accepted_values(facts, "status", ACCEPTED_STATUSES)


def order_value_violations(facts: DataFrame) -> DataFrame:
    return checks.check_expression(
        facts, checks.non_negative(F.col("total_order_value")), ["order_id", "total_order_value"]
    )


def failed_rules(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """``facts`` with ``failed_rules``: the names of the row rules each row breaks, empty if none."""
    repeated = checks.check_unique(facts, "order_id").select(F.col("value").alias("_repeated"))
    known = customers.select(F.col("customer_unique_id").alias("_known")).where("_known is not null").distinct()
    tested = facts.join(repeated, F.col("order_id") == F.col("_repeated"), "left")
    tested = tested.join(known, F.col("customer_unique_id") == F.col("_known"), "left")
    rules = {
        "order_id_unique": F.col("_repeated").isNotNull(),
        "order_id_not_null": F.col("order_id").isNull(),
        "customer_not_null": F.col("customer_unique_id").isNull(),
        "customer_known": F.col("customer_unique_id").isNotNull() & F.col("_known").isNull(),
        "status_accepted": ~F.col("status").isin(ACCEPTED_STATUSES),
        "order_value_not_negative": ~checks.non_negative(F.col("total_order_value")),
    }
    names = F.concat_ws(",", *(F.when(broken, F.lit(name)) for name, broken in rules.items()))
    return tested.select(*facts.columns, names.alias("failed_rules"))


def _tally(rows: DataFrame, side: str, **values) -> DataFrame:
    """One row per input row and tested value: ``kind, value`` and a one in column ``side``."""
    tested = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()))
    ones = [F.lit(int(name == side)).cast("long").alias(name) for name in ("facts", "records")]
    return rows.select(F.explode(tested).alias("t"), *ones).select("t.kind", "t.value", "facts", "records")


def quality_report(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per rule: ``model, column_name, rule, failures, passed``.

    For unique and accepted-values rules ``failures`` counts distinct offending
    values; for the others it counts failing rows. Every table is read once: the values to be tested are counted
    together, with fact rows and dimension records side by side, and all ten rules follow from the counts.
    """
    negative = F.when(~checks.non_negative(F.col("total_order_value")), F.lit("negative"))
    tallies = _tally(
        facts, "facts", order=F.col("order_id"), person=F.col("customer_unique_id"), status=F.col("status"), amount=negative
    )
    tallies = tallies.unionAll(_tally(customers, "records", person=F.col("customer_unique_id")))
    tallies = tallies.unionAll(_tally(products, "records", product=F.col("product_id")))
    counts = tallies.groupBy("kind", "value").agg(F.sum("facts").alias("facts"), F.sum("records").alias("records"))

    missing, given = F.col("value").isNull(), F.col("value").isNotNull()
    one = F.lit(1)
    rules = [
        ("order_facts", "order_id", "unique", "order", given & (F.col("facts") > 1), one),
        ("order_facts", "order_id", "not_null", "order", missing, F.col("facts")),
        ("order_facts", "customer_unique_id", "not_null", "person", missing, F.col("facts")),
        ("order_facts", "customer_unique_id", "relationships", "person", given & (F.col("records") == 0), F.col("facts")),
        ("order_facts", "status", "accepted_values", "status", given & ~F.col("value").isin(ACCEPTED_STATUSES), one),
        ("order_facts", "total_order_value", "expression_is_true", "amount", given, F.col("facts")),
        ("customer_dimension", "customer_unique_id", "unique", "person", given & (F.col("records") > 1), one),
        ("customer_dimension", "customer_unique_id", "not_null", "person", missing, F.col("records")),
        ("product_dimension", "product_id", "unique", "product", given & (F.col("records") > 1), one),
        ("product_dimension", "product_id", "not_null", "product", missing, F.col("records")),
    ]
    failures = [
        F.coalesce(F.sum(F.when((F.col("kind") == kind) & broken, size)), F.lit(0)).cast("long").alias(f"r{i}")
        for i, (*_, kind, broken, size) in enumerate(rules)
    ]
    names = ("model", "column_name", "rule")
    report = F.array(
        *(
            F.struct(*(F.lit(text).alias(name) for name, text in zip(names, rule)), F.col(f"r{i}").alias("failures"))
            for i, rule in enumerate(rules)
        )
    )
    return counts.agg(*failures).select(F.inline(report)).withColumn("passed", F.col("failures") == 0)
