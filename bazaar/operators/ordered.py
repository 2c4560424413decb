"""Positions, running sums and previous values in a sorted order, at any skew.

A ``Window.partitionBy(key)`` puts every row of a key in one task, and a
window without ``partitionBy`` puts the whole table in one task. This
operator gives the same results while spreading the work:

1. rows are range-partitioned on ``keys + order`` (sampled bounds), so a key
   holding a third of all rows is split over many tasks, in order;
2. each task numbers its own run of every key (a window per task and key);
3. per (task, key) it keeps a one-row summary (rows, sum, last value);
4. summaries are prefix-summed per key in task order -- at most one row per
   task for any key, so this step is small -- and joined back as offsets.

The result is deterministic: ties in ``order`` must be broken by the caller
(the last sort key should make rows unique, or identical rows must be
interchangeable).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.dedupe import Order
from bazaar.session import checkpoint_dir


def _sort_column(df: DataFrame, o: Order) -> list[Column]:
    c = F.col(o.column)
    cols: list[Column] = []
    if o.nan_last:
        cols.append(F.coalesce(F.isnan(c), F.lit(False)).asc())
    if o.descending:
        cols.append(c.desc_nulls_first() if o.nulls_first else c.desc_nulls_last())
    else:
        cols.append(c.asc_nulls_first() if o.nulls_first else c.asc_nulls_last())
    return cols


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    *,
    value: str | None = None,
    previous: str | None = None,
    position: str = "position",
    running: str = "running_sum",
    prior: str = "previous_value",
) -> DataFrame:
    """Add ``position`` (1-based within ``keys``), and optionally the running sum
    of ``value`` (NULLs skipped, NULL until a non-NULL value is seen) and the
    ``previous`` column's value on the row before (NULL for the first row)."""
    sort_cols: list[Column] = [F.col(k).asc_nulls_first() for k in keys]
    for o in order:
        sort_cols.extend(_sort_column(df, o))

    # Rows and offsets must agree on the ranges, so these are fixed before the
    # plan branches: two plans would sample different bounds.
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*sort_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_pid", *keys).orderBy(*sort_cols)
    local = ranged.withColumn("_lpos", F.row_number().over(local_w))
    if value is not None:
        local = local.withColumn(
            "_lsum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    if previous is not None:
        local = local.withColumn("_lprev", F.lag(previous).over(local_w))

    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        summary_aggs.append(F.sum(value).alias("_s"))
    if previous is not None:
        summary_aggs.append(F.max_by(F.col(previous), F.col("_lpos")).alias("_last"))
    chunks = local.groupBy("_pid", *keys).agg(*summary_aggs)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *([F.sum("_s").over(before).alias("_off_s")] if value is not None else []),
        *([F.lag("_last").over(Window.partitionBy(*keys).orderBy("_pid")).alias("_prev_last")] if previous else []),
    )
    joined = local.join(offsets, ["_pid", *keys], "left")
    out = joined.withColumn(position, (F.col("_lpos") + F.col("_off_n")).cast("long"))
    if value is not None:
        out = out.withColumn(
            running,
            F.when(
                F.col("_lsum").isNull() & F.col("_off_s").isNull(), F.lit(None).cast("double")
            ).otherwise(F.coalesce(F.col("_lsum"), F.lit(0.0)) + F.coalesce(F.col("_off_s"), F.lit(0.0))),
        )
    if previous is not None:
        out = out.withColumn(prior, F.when(F.col("_lpos") == 1, F.col("_prev_last")).otherwise(F.col("_lprev")))
    drop = [c for c in ["_pid", "_lpos", "_lsum", "_lprev", "_off_n", "_off_s", "_prev_last"] if c in out.columns]
    return out.drop(*drop)
