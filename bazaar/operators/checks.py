"""Data-quality checks. Each returns its violations; an empty result passes.

NULL passes every check except :func:`check_not_null`. All checks are lazy
DataFrames, so a report can count many of them in one pass over stored
tables.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once: ``value, n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is NULL, projected to ``keep``."""
    return df.where(F.col(column).isNull()).select(*keep)


def check_relationship(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str, keep: Sequence[str]
) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key (exact comparison)."""
    parents = parent.select(F.col(primary_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = child.where(F.col(foreign_key).isNotNull()).join(
        parents, F.col(foreign_key) == F.col("_pk"), "left_anti"
    )
    return orphans.select(*keep)


def check_accepted_values(df: DataFrame, column: str, accepted: Iterable[str]) -> DataFrame:
    """Non-NULL values outside ``accepted`` (case and white space count): ``value, n_records``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_expression(df: DataFrame, predicate: Column, keep: Sequence[str]) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL predicate passes."""
    return df.where(~F.coalesce(predicate, F.lit(True))).select(*keep)


def non_negative(c: Column) -> Column:
    """``c >= 0`` where NaN fails (Spark orders NaN above every number)."""
    return (c >= F.lit(0)) & ~F.isnan(c)
