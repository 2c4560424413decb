"""Quality jobs: single checks aimed at data that fails, and the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.jobs.context import JobContext
from bazaar.operators import checks
from bazaar.plans import quality
from bazaar import session as bsession


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids occurring more than once in the order fact."""
    ctx = JobContext(spark, data_dir)
    return checks.check_unique(ctx.facts, "order_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact rows without a person."""
    ctx = JobContext(spark, data_dir)
    return checks.check_not_null(ctx.facts, "customer_unique_id", ["order_id", "status"])


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose product id has no product record."""
    ctx = JobContext(spark, data_dir)
    return checks.check_relationship(
        ctx.items, "product_id", ctx.products, "product_id", ["order_id", "item_sequence", "product_id"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses outside the accepted list, with counts."""
    ctx = JobContext(spark, data_dir)
    return quality.status_violations(ctx.facts)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact rows with a negative or NaN order value."""
    ctx = JobContext(spark, data_dir)
    return quality.order_value_violations(ctx.facts)


def trusted_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store fact rows that pass every row rule as the trusted table; return the quarantined rest with their rules."""
    ctx = JobContext(spark, data_dir)
    bsession.checkpoint_dir(spark)
    tested = quality.failed_rules(ctx.facts_checkpoint, ctx.customer_dimension).checkpoint()
    ctx.lake.store(tested.where("failed_rules = ''").drop("failed_rules"), "gold", "trusted_order_facts")
    failing = tested.where("failed_rules <> ''")
    columns = ["order_id", "customer_unique_id", "status", "total_order_value", "failed_rules"]
    return ctx.lake.store(failing.select(*columns), "quarantine", "order_facts")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten rules over the fact, customer and product dimensions, each read once."""
    ctx = JobContext(spark, data_dir)
    return quality.quality_report(ctx.facts, ctx.customer_dimension, ctx.product_dimension)
