"""Streaming ingest of order lines and running aggregates over bronze streams.

* :func:`ingest_orders_stream` -- landing lines of the orders export, parsed
  and cast line by line exactly as the batch ingest does; kept rows and
  rejects go to two sinks, each micro-batch into its own folder written in
  overwrite mode, so a replayed batch replaces its output.
* :func:`hourly_orders_stream` -- order count and distinct customer records
  per purchase hour. No watermark: late rows are never dropped; the state
  holds one small row per hour and customer record.
* :func:`seller_totals_stream` -- running item count, revenue, freight and
  latest shipping limit per seller.

The aggregate queries run in complete mode and replace their result table
on each micro-batch. Each function starts the query and returns it; call
``awaitTermination`` (the default trigger processes what is available and
stops).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar.functions.money import round_cents
from bazaar.sources import landing
from bazaar.sources.schemas import bronze_schema
from bazaar.streaming.sources import parquet_stream

LANDING_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_number", LongType()),
        StructField("line", StringType()),
    ]
)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_orders_stream(
    spark: SparkSession,
    landing_path: str | list[str],
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse orders landing lines as they arrive into ``out_dir/typed`` and ``out_dir/quarantine``.

    ``landing_path`` is one folder of lines or a list of them.
    """
    table = "orders"
    columns = [f.name for f in bronze_schema(table).fields]
    paths = [landing_path] if isinstance(landing_path, str) else landing_path
    lines = reduce(DataFrame.unionByName, [parquet_stream(spark, p, LANDING_SCHEMA, max_files_per_trigger) for p in paths])
    parsed = landing.parse_table_lines(lines, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(*landing.LINE_COLUMNS, *columns).write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/typed/batch_id={batch_id}")
            batch.where(F.col("reason").isNotNull()).select(
                *landing.LINE_COLUMNS,
                F.lit(table).alias("table_name"),
                "reason",
                F.col("line").alias("record"),
            ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return _start(parsed, sink, f"{out_dir}/_checkpoint", "append", available_now)


def read_ingested_orders(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows and the quarantined lines written so far."""
    columns = [f.name for f in bronze_schema("orders").fields]
    typed_schema = StructType(
        [*LANDING_SCHEMA.fields[:3], *bronze_schema("orders").fields, StructField("batch_id", LongType())]
    )
    typed = spark.read.schema(typed_schema).parquet(f"{out_dir}/typed").select(*landing.LINE_COLUMNS, *columns)
    rejected = spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
    return typed, rejected


def _replace_table(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result")

    return sink


def hourly_orders_stream(
    spark: SparkSession,
    orders_path: str,
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per purchase hour: orders (repeats count) and distinct non-NULL customer ids."""
    orders = parquet_stream(spark, orders_path, bronze_schema("orders"), max_files_per_trigger)
    hourly = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", F.col("order_purchase_timestamp").cast("timestamp")).alias("hour_start"), "customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        per_hour = batch.groupBy("hour_start").agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"))
        _replace_table(out_dir)(per_hour, batch_id)

    return _start(hourly, sink, f"{out_dir}/_checkpoint", "complete", available_now)


def seller_totals_stream(
    spark: SparkSession,
    items_path: str,
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per seller: running item count, revenue, freight and latest shipping limit."""
    items = parquet_stream(spark, items_path, bronze_schema("order_items"), max_files_per_trigger)
    totals = (
        items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            round_cents(F.coalesce(F.sum("price"), F.lit(0.0))).alias("revenue"),
            round_cents(F.coalesce(F.sum("freight_value"), F.lit(0.0))).alias("freight"),
            F.max(F.col("shipping_limit_date").cast("timestamp")).alias("last_shipping_limit_at"),
        )
    )
    return _start(totals, _replace_table(out_dir), f"{out_dir}/_checkpoint", "complete", available_now)


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/result")
