"""Streaming jobs over a data folder: run to completion on what is there, then read the result.

Each job keeps its checkpoint under the lake, so running it again only picks
up files it has not seen (none, for an unchanged folder) and leaves the
result as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar import session as bsession
from bazaar.jobs.ingest import landing_paths
from bazaar.sources.bronze import bronze_path
from bazaar.sources.catalog import Lake
from bazaar.streaming import jobs as streaming
from bazaar.streaming import revenue


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    bsession.prepare(spark)
    return Lake.for_input(spark, data_dir).path("streams", name)


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders rows from the landing lines, ingested as a stream."""
    out = _out(spark, data_dir, "ingest_order_lines")
    streaming.ingest_orders_stream(spark, landing_paths(spark, data_dir, "orders"), out).awaitTermination()
    return streaming.read_ingested_orders(spark, out)[0]


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly order counts and distinct customer records from the orders stream."""
    out = _out(spark, data_dir, "hourly_orders")
    streaming.hourly_orders_stream(spark, bronze_path(data_dir, "orders"), out).awaitTermination()
    return streaming.read_result(spark, out)


def stream_seller_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per seller from the order-lines stream."""
    out = _out(spark, data_dir, "seller_totals")
    streaming.seller_totals_stream(spark, bronze_path(data_dir, "order_items"), out).awaitTermination()
    return streaming.read_result(spark, out)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, lines, revenue and freight from the orders and order-lines streams."""
    out = _out(spark, data_dir, "grouped_daily_revenue")
    revenue.daily_revenue_stream(spark, bronze_path(data_dir, "orders"), bronze_path(data_dir, "order_items"), out).awaitTermination()
    return revenue.read_daily_revenue(spark, out)
