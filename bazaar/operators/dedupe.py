"""Keep one row per key: the first under a given ordering.

Written as an aggregation, not a ``row_number`` window: each map task keeps
only its best row per key before the shuffle (partial aggregation), so a key
holding a third of all rows never lands whole in one task. The ordering is
encoded as a struct whose fields compare in sequence; explicit null and NaN
flags give each sort key its own placement of NULL and NaN.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType, DateType


@dataclass(frozen=True)
class Order:
    """One sort key of :func:`keep_first`.

    ``descending`` needs a numeric, date or timestamp column. ``nulls_first``
    places NULL before every value. For doubles, ``nan_last`` ranks NaN after
    every number (Spark otherwise treats NaN as the largest value).
    """

    column: str
    descending: bool = False
    nulls_first: bool = False
    nan_last: bool = False


def _sort_fields(df: DataFrame, order: Order, i: int) -> list[Column]:
    c = F.col(order.column)
    dtype = df.schema[order.column].dataType
    fields: list[Column] = []
    # NULL flag: False sorts first.
    null_flag = c.isNotNull() if order.nulls_first else c.isNull()
    fields.append(null_flag.alias(f"_n{i}"))
    if order.nan_last:
        fields.append(F.coalesce(F.isnan(c), F.lit(False)).alias(f"_x{i}"))
    if order.descending:
        if isinstance(dtype, (TimestampType, DateType)):
            value = -F.unix_micros(c.cast("timestamp"))
        elif isinstance(dtype, NumericType):
            value = -c
        else:
            raise TypeError(f"descending order needs a numeric or time column, got {dtype} for {order.column}")
    else:
        value = c
    fields.append(value.alias(f"_v{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per distinct ``keys`` (NULL forms its own group): the first by ``order``.

    Remaining ties are broken by the other columns in ascending order, so the
    result never depends on input order or partitioning. Columns keep their
    names and order.
    """
    sort_fields: list[Column] = []
    for i, o in enumerate(order):
        sort_fields.extend(_sort_fields(df, o, i))
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*sort_fields, F.struct(*[F.col(c) for c in payload]).alias("row"))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys], *[F.col("_best.row")[c].alias(c) for c in payload]).select(
        *df.columns
    )
