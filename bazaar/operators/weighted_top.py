"""Weighted top-1: per group, the value carrying the largest summed weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import round_cents


def top_by_weight(
    df: DataFrame,
    key: str,
    value: str,
    weight: str,
    *,
    carry_sum: str | None = None,
    carry_count: tuple[str, str] | None = None,
) -> DataFrame:
    """Per ``key``: the ``value`` whose summed ``weight`` (rounded to cents) is largest.

    Weights are summed per value first, so two vouchers of 10 beat one card
    payment of 15 (unlike ``max_by`` over raw rows, or row-counting ``mode``).
    NULL sums rank last, ties go to the smallest value, a NULL value sorts
    after named ones, and a NULL value may still win. The result is exact.

    ``carry_sum`` names the output column for the unrounded total of
    ``weight`` per key; ``carry_count`` is ``(source column, output name)`` for
    a count of non-NULL source values per key. Both ride along the same two
    aggregations, so no self-join is needed.
    """
    per_value_aggs = [F.sum(weight).alias("_w")]
    if carry_count:
        per_value_aggs.append(F.count(carry_count[0]).alias("_cnt"))
    per_value = df.groupBy(key, value).agg(*per_value_aggs)

    w = round_cents(F.col("_w"))
    rank = F.struct(
        F.col("_w").isNull().alias("_wn"),
        (-w).alias("_nw"),
        F.col(value).isNull().alias("_vn"),
        F.col(value).alias("_v"),
    )
    aggs = []
    if carry_sum:
        aggs.append(F.sum("_w").alias(carry_sum))
    if carry_count:
        aggs.append(F.sum("_cnt").cast("long").alias(carry_count[1]))
    aggs.append(F.min(rank)["_v"].alias(value))
    return per_value.groupBy(key).agg(*aggs)
