"""Incremental maintenance of the order fact and of the address history.

:class:`IncrementalFacts` keeps a stored fact equal to a full rebuild while
bronze rows arrive in batches (any split, any order). Each batch is appended
to accumulated bronze folders (one sub folder per batch, written in
overwrite mode, so replaying a batch never duplicates it; orders are further
partitioned by purchase month and the other tables by a hash bucket of their
key, so a rebuild of a few days reads only the months and buckets it needs). The batch then
*touches* purchase days: the days of its own orders, of orders whose lines or
payments it brings, and of orders whose customer records it brings. Facts of
exactly those days are recomputed from the accumulated rows and written with
dynamic partition overwrite, leaving every other day's files unchanged. A
commit marker per batch makes a restart skip finished batches and redo an
interrupted one from the start.

:func:`merge_address_history` merges freshly derived address versions into
a stored type-2 history: persons whose versions changed get their new rows
(new versions appended, the previous current version closed); everyone else
keeps the stored rows.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from bazaar.plans import marts, silver
from bazaar.sources.bronze import conform
from bazaar import session as bsession
from bazaar.sources.catalog import Lake, path_exists, read_text, write_parquet, write_text
from bazaar.sources.schemas import bronze_schema

FACT_TABLES = ("orders", "customers", "order_items", "order_payments")

# Accumulated lines, payments and customer records are partitioned by a hash
# bucket of their key, so a rebuild reads only the buckets of the orders (or
# customers) it recomputes. More buckets prune finer but write more files per
# batch.
KEY_BUCKETS = 16
# Every batch writes whole days again, and most of their bytes are ids in hexadecimal digits, which zstd halves.
COMPRESSION = "zstd"
_BUCKET_KEY = {"order_items": "order_id", "order_payments": "order_id", "customers": "customer_id"}


def key_bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(KEY_BUCKETS)).cast("int")


class IncrementalFacts:
    """A stored order fact kept equal to a full rebuild, batch by batch."""

    def __init__(self, lake: Lake, name: str = "order_facts_incremental"):
        self.lake = lake
        self.spark = lake.spark
        self.root = lake.path("incremental", name)

    def _acc(self, table: str) -> str:
        return f"{self.root}/accumulated/{table}"

    @property
    def facts_path(self) -> str:
        return f"{self.root}/facts"

    def _marker(self, batch_id: str) -> str:
        return f"{self.root}/_batches/{batch_id}.json"

    def committed(self, batch_id: str) -> bool:
        return read_text(self.spark, self._marker(batch_id)) is not None

    def _batch(self, table: str, batch_id: str) -> str:
        return f"{self._acc(table)}/batch_id={batch_id}"

    def accumulated(self, table: str) -> DataFrame:
        path = self._acc(table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], bronze_schema(table))
        return conform(self.spark.read.parquet(path), table)

    def accumulated_for(self, table: str, keys: DataFrame) -> DataFrame:
        """Accumulated rows of ``table`` whose key is one of ``keys`` (one key column).

        Only the hash buckets of those keys are read.
        """
        key = _BUCKET_KEY[table]
        path = self._acc(table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], bronze_schema(table))
        rows = self.spark.read.parquet(path)
        buckets = keys.select(key_bucket(key).alias("bucket")).distinct()
        picked = rows.join(buckets, "bucket", "left_semi").join(keys, key, "left_semi")
        return conform(picked, table)

    def accumulated_orders(self) -> DataFrame:
        """Accumulated orders with their purchase ``month`` (partition column) and ``day``."""
        path = self._acc("orders")
        if not path_exists(self.spark, path):
            df = self.spark.createDataFrame([], bronze_schema("orders")).withColumn("month", F.lit(None).cast("date"))
        else:
            df = self.spark.read.parquet(path)
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in bronze_schema("orders").fields],
            F.col("month").cast("date").alias("month"),
            F.to_date(F.col("order_purchase_timestamp").cast("timestamp")).alias("day"),
        )

    def apply(self, batch_id: str, batch: Mapping[str, DataFrame]) -> bool:
        """Apply one batch (a dict of bronze frames by table name). False if already committed."""
        if self.committed(batch_id):
            return False
        day = F.to_date(F.col("order_purchase_timestamp").cast("timestamp")).alias("day")
        for table in FACT_TABLES:
            rows = batch.get(table)
            if rows is None:
                continue
            target = self._batch(table, batch_id)
            if table == "orders":
                # Orders are kept by purchase month, so a rebuild reads only the months it needs.
                conform(rows, table).withColumn("month", F.trunc(day, "month")).write.mode("overwrite").partitionBy(
                    "month"
                ).parquet(target, compression=COMPRESSION)
            else:
                key = _BUCKET_KEY[table]
                conform(rows, table).withColumn("bucket", key_bucket(key)).write.mode("overwrite").partitionBy(
                    "bucket"
                ).parquet(target, compression=COMPRESSION)

        # From here on the stored rows stand for the batch, which may be costly to read or compute again.
        stored = {
            table: self.spark.read.schema(bronze_schema(table)).parquet(self._batch(table, batch_id))
            for table in FACT_TABLES
            if batch.get(table) is not None
        }
        if stored:
            orders = self.accumulated_orders()
            self._rebuild_days(orders, self._touched_days(orders, stored))
        write_text(self.spark, self._marker(batch_id), json.dumps({"batch_id": batch_id}))
        return True

    def _touched_days(self, orders: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
        """Every purchase ``day`` with its number of ``orders``, and whether the ``stored`` batch has ``touched`` it."""
        bsession.checkpoint_dir(self.spark)
        # One row per calendar day at most.
        days = orders.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))
        own = orders.select("day").limit(0)
        if "orders" in stored:
            own = stored["orders"].select(F.to_date(F.col("order_purchase_timestamp").cast("timestamp")).alias("day")).distinct()
        days = _touch(days.withColumn("touched", F.lit(False)), own).checkpoint(eager=True)
        # Only orders on other days need to be looked up by their keys.
        other_days = days.where(~F.col("touched")).select(F.col("day").alias("known"))
        if other_days.isEmpty():
            return days
        others = orders.join(F.broadcast(other_days), F.col("day").eqNullSafe(F.col("known")), "left_semi")
        found = own.limit(0)
        order_ids = [stored[table].select("order_id") for table in ("orders", "order_items", "order_payments") if table in stored]
        if order_ids:
            ids = reduce(DataFrame.unionByName, order_ids).where(F.col("order_id").isNotNull()).distinct()
            found = found.unionByName(others.join(ids, "order_id", "left_semi").select("day"))
        if "customers" in stored:
            ids = stored["customers"].select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
            found = found.unionByName(others.join(ids, "customer_id", "left_semi").select("day"))
        return _touch(days, found.distinct()).checkpoint(eager=True)

    def _rebuild_days(self, orders: DataFrame, days: DataFrame) -> None:
        touched = days.where("touched")
        size = days.agg(
            F.sum("orders").alias("all"),
            F.sum(F.when(F.col("touched"), F.col("orders"))).alias("rebuilt"),
            F.count(F.when(F.col("touched") & F.col("day").isNull(), True)).alias("undated"),
        ).first()
        # The touched days were materialised, so the filters on month and day can prune the order files.
        known = touched.where(F.col("day").isNotNull()).select("day")
        months = known.select(F.trunc("day", "month").alias("month")).distinct()
        day_orders = orders.join(F.broadcast(months), "month", "left_semi").join(F.broadcast(known), "day", "left_semi")
        if size["undated"]:
            day_orders = day_orders.unionByName(orders.where(F.col("month").isNull()))
        day_orders = day_orders.drop("day", "month")
        if 2 * (size["rebuilt"] or 0) > (size["all"] or 0):
            # Most orders are rebuilt: finding their rows by key would move more than it leaves out.
            customers, items, payments = (self.accumulated(table) for table in ("customers", "order_items", "order_payments"))
        else:
            ids = day_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct().checkpoint(eager=True)
            cust = day_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().checkpoint(eager=True)
            customers = self.accumulated_for("customers", cust)
            items = self.accumulated_for("order_items", ids)
            payments = self.accumulated_for("order_payments", ids)
        facts = marts.order_facts(
            silver.clean_orders(day_orders),
            silver.clean_customers(customers),
            silver.clean_order_items(items),
            silver.clean_payments(payments),
        ).withColumn("purchase_date", F.to_date("purchased_at"))
        write_parquet(
            facts,
            self.facts_path,
            partition_by=["purchase_date"],
            sort_within=["status", "customer_unique_id"],
            replace_partitions_only=True,
            compression=COMPRESSION,
        )

    def table(self) -> DataFrame:
        """The stored fact, the sixteen fact columns."""
        if not path_exists(self.spark, self.facts_path):
            return self.spark.createDataFrame([], fact_schema())
        return self.spark.read.parquet(self.facts_path).select(*marts.FACT_COLUMNS)


def _touch(days: DataFrame, more: DataFrame) -> DataFrame:
    """``days`` with those in ``more`` (distinct, maybe null) marked as touched."""
    more = more.select(F.col("day").alias("more"), F.lit(True).alias("found"))
    marked = days.join(more, F.col("day").eqNullSafe(F.col("more")), "left")
    return marked.select("day", "orders", (F.col("touched") | F.col("found").isNotNull()).alias("touched"))


def fact_schema() -> StructType:
    """Schema of the sixteen fact columns."""
    types = {
        "order_id": StringType(),
        "customer_unique_id": StringType(),
        "status": StringType(),
        "main_payment_method": StringType(),
    }
    fields = []
    for c in marts.FACT_COLUMNS:
        if c in types:
            t = types[c]
        elif c.endswith("_at"):
            t = TimestampType()
        elif c in ("actual_delivery_time_days", "estimated_delivery_time_days", "total_items_count",
                   "payment_installments_count"):
            t = LongType()
        else:
            t = DoubleType()
        fields.append(StructField(c, t))
    return StructType(fields)


def merge_address_history(stored: DataFrame | None, current: DataFrame) -> DataFrame:
    """Merge freshly derived versions into a stored history, person by person.

    Persons whose version rows differ in any way are replaced by their new
    rows; all other persons keep their stored rows unchanged.
    """
    if stored is None:
        return current
    cols = current.columns
    stored = stored.select(*cols)
    changed = (
        current.exceptAll(stored)
        .select("customer_unique_id")
        .unionByName(stored.exceptAll(current).select("customer_unique_id"))
        .distinct()
    )
    kept = stored.join(changed, "customer_unique_id", "left_anti")
    fresh = current.join(changed, "customer_unique_id", "left_semi")
    return kept.unionByName(fresh.select(*kept.columns)).select(*cols)
