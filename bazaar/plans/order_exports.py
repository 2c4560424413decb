"""Successive exports of the orders table: the current state of every order, and what changed when.

A later export has the greater file name. Within one, the row with the greatest
line number counts. Both functions take typed order rows with the file, line number and
line id that they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources.schemas import bronze_schema

ORDER_COLUMNS = [field.name for field in bronze_schema("orders").fields]
_PLACE = ["file_name", "line_number", "line_id"]


def merge_exports(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """``state`` with the rows of more exports: one row per order, the latest export winning.

    The result holds the order columns, the file, line number and line id they came from,
    and ``files``, all exports that had the order. Merging is the same in any
    order and any number of times, so late and repeated exports do no harm. Rows without
    order id are left out.
    """
    rows = rows.where("order_id is not null").select(*ORDER_COLUMNS, *_PLACE, F.array("file_name").alias("files"))
    if state is not None:
        rows = state.select(*rows.columns).unionByName(rows)
    rest = [name for name in ORDER_COLUMNS if name != "order_id"]
    # Sets of files are joined up before the shuffle, too.
    merged = rows.groupBy("order_id").agg(F.max(F.struct(*_PLACE, *rest)).alias("latest"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("files")))).alias("files"))
    return merged.select("order_id", *(F.col("latest")[name].alias(name) for name in [*rest, *_PLACE]), "files")


def current_orders(state: DataFrame) -> DataFrame:
    """The merged orders with the number of exports that had each, and the last of them."""
    return state.select(*ORDER_COLUMNS, F.size("files").cast("long").alias("exports"), F.col("file_name").alias("last_file"))


def order_changes(rows: DataFrame) -> DataFrame:
    """One row per order and export in which the order is new or differs from the export before.

    ``changed_columns`` names the columns that differ; nulls equal each other. A history has as
    many rows as exports had the order, so it is compared within one task.
    """
    rest = [name for name in ORDER_COLUMNS if name != "order_id"]
    last = rows.where("order_id is not null").groupBy("order_id", "file_name").agg(F.max(F.struct("line_number", "line_id", *rest)).alias("record"))
    values = F.struct(*(F.col("record")[name].alias(name) for name in rest))
    before = Window.partitionBy("order_id").orderBy("file_name")
    compared = last.select("order_id", "file_name", values.alias("now")).withColumn("before", F.lag("now").over(before))

    def difference(name: str) -> Column:
        return F.when(~F.col("now")[name].eqNullSafe(F.col("before")[name]), name)

    known = F.col("before").isNotNull()
    changed = F.concat_ws(",", *(difference(name) for name in rest))
    return compared.where(~known | (changed != "")).select(
        "order_id",
        *(F.col("now")[name].alias(name) for name in rest),
        "file_name",
        F.when(known, "changed").otherwise("new").alias("change"),
        F.when(known, changed).alias("changed_columns"),
    )
