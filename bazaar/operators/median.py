"""Exact medians per key, whatever the number of values of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``(key, rows, name)``: the middle value, or the mean of the two middle ones.

    Equal values are counted before the shuffle, and the middle is found from
    running counts over the sorted distinct values, which Spark can spill.
    NULL values must be filtered out before.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    rows = counted.groupBy(key).agg(F.sum("_n").alias("rows"))
    upto = F.sum("_n").over(Window.partitionBy(key).orderBy(value))
    placed = counted.withColumn("_upto", upto).join(rows, key)
    # Places (rows + 1) div 2 and rows div 2 + 1 are the same for an odd number of rows.
    middle = placed.where((F.col("_upto") >= F.expr("(rows + 1) div 2")) & (F.col("_upto") - F.col("_n") < F.expr("rows div 2 + 1")))
    return middle.groupBy(key, "rows").agg(((F.min(value) + F.max(value)) / 2).alias(name))
