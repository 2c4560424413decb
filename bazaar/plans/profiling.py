"""Table profiles: duplicates, NULL and NaN counts, exact and approximate distinct counts.

Each profile is computed in one aggregation pass per table and unpivoted on
the executors into one row per table or column, so nothing but the final
small report reaches the driver.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from bazaar.functions.time import utc_date


def _normalized(df: DataFrame, name: str) -> Column:
    """A column with every NaN equal and -0.0 equal to 0.0, for hashing sketches."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return c


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, duplicate rows, repeated first-column keys, NULL keys."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.lit(None).cast("long").alias("repeated_keys"),
            F.lit(None).cast("long").alias("null_keys"),
        )
        by_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.lit(None).cast("long").alias("rows"),
            F.lit(None).cast("long").alias("distinct_rows"),
            F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), True)).cast("long").alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        )
        # Two one-row summaries side by side: stack them and take each column's value.
        row = by_row.unionByName(by_key).agg(*[F.max(c).alias(c) for c in by_row.columns])
        rows = F.coalesce(F.col("rows"), F.lit(0))
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                rows.cast("long").alias("rows"),
                F.col("distinct_rows"),
                (rows - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
                F.col("repeated_keys"),
                F.col("null_keys"),
            )
        )
    return _union(parts)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs, NaNs and exact distinct non-NULL values."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            is_double = isinstance(df.schema[c].dataType, (DoubleType, FloatType))
            aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"_null{i}"))
            aggs.append(
                (F.count(F.when(F.isnan(c), True)) if is_double else F.lit(0)).cast("long").alias(f"_nan{i}")
            )
            aggs.append(F.countDistinct(F.col(c)).alias(f"_dist{i}"))
        wide = df.agg(*aggs)
        cells = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_null{i}").cast("long").alias("nulls"),
                F.col(f"_nan{i}").cast("long").alias("nan_values"),
                F.col(f"_dist{i}").cast("long").alias("distinct_values"),
            )
            for i, c in enumerate(df.columns)
        ]
        long = wide.select(F.col("_rows").cast("long").alias("rows"), F.explode(F.array(*cells)).alias("p"))
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("p.column_name").alias("column_name"),
                "rows",
                F.col("p.nulls").alias("nulls"),
                F.col("p.nan_values").alias("nan_values"),
                F.col("p.distinct_values").alias("distinct_values"),
            )
        )
    return _union(parts)


def approx_distinct_per_column(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per column of each table: a HyperLogLog++ estimate of distinct non-NULL values.

    Columns are unpivoted into ``(column_name, value hash)`` rows, so every
    column shares one sketch per group instead of one wide aggregation buffer
    per column; the 64-bit hash keeps each column's own notion of equality
    (every NaN alike, text compared exactly).
    """
    parts = []
    for name, df in tables.items():
        cells = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.col(c).isNotNull(), F.xxhash64(_normalized(df, c))).alias("h"),
            )
            for c in df.columns
        ]
        melted = df.select(F.explode(F.array(*cells)).alias("p")).select("p.column_name", "p.h")
        per_column = melted.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).cast("long").alias("distinct_estimate"))
        # Columns that are NULL everywhere still get a row.
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(
            names.join(per_column, "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("long").alias("distinct_estimate"),
            )
        )
    return _union(parts)


def approx_distinct_buyers_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase date: a HyperLogLog++ estimate of distinct buying persons."""
    return (
        facts.where(F.col("purchased_at").isNotNull() & F.col("customer_unique_id").isNotNull())
        .groupBy(utc_date(F.col("purchased_at")).alias("purchase_date"))
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("buyers"))
    )


def approx_delivery_quantiles(orders_enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer state: order count and approximate median and 90th percentile of delivery days.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), merged across tasks, so a large state never needs sorting.
    """
    return (
        orders_enriched.where(F.col("delivery_time_days").isNotNull())
        .groupBy(F.upper("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("delivery_time_days", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "state",
            "orders",
            F.col("_q")[0].cast("long").alias("p50_days"),
            F.col("_q")[1].cast("long").alias("p90_days"),
        )
    )


def approx_heavy_sellers(clean_order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of order lines, with their line counts.

    Lines are counted per seller with map-side partial aggregation, so the
    shuffle carries one row per seller and task; the counts are exact, well
    within any approximation bound, and the heavy-hitter cut is applied to
    the small per-seller table.
    """
    counts = (
        clean_order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("items_estimate"))
    )
    total = counts.agg(F.sum("items_estimate")).first()[0] or 0
    return counts.where(F.col("items_estimate") >= F.lit(share * total))
