"""Daily revenue from orders and order lines that arrive as two streams.

The state holds one small record for each order: the day of its earliest purchase time
so far, and the totals of its lines so far. When either changes, the order's share
is taken back from the day it was counted on and added to the day it belongs
to now. Only these corrections leave the state, so each batch updates the daily totals
without reading any order again, and rows may come in any order, however late.

Orders are kept in groups by a hash of their id, so that one call updates many orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bazaar.functions.money import round_cents
from bazaar.sources.catalog import complete_folders
from bazaar.sources.schemas import bronze_schema
from bazaar.streaming.jobs import _start
from bazaar.streaming.sources import parquet_stream

TOTALS = ["orders", "items", "revenue", "freight"]
_CORRECTION = "day long, orders long, items long, revenue double, freight double"
# Groups of orders. A batch makes one call for each group it touches and rewrites the group's records.
ORDER_GROUPS = 2048
_RECORD = pa.schema([("order_id", pa.string()), ("day", pa.int64()), ("items", pa.int64()), ("revenue", pa.float64()), ("freight", pa.float64())])


def _per_order(*parts: pa.Table) -> pa.Table:
    """One record for each order: its earliest day and its summed lines."""
    found = pa.concat_tables(parts).group_by("order_id", use_threads=False).aggregate([("day", "min"), ("items", "sum"), ("revenue", "sum"), ("freight", "sum")])
    return found.select(["order_id", "day_min", "items_sum", "revenue_sum", "freight_sum"]).rename_columns(_RECORD.names)


def _pack(records: pa.Table) -> bytes:
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, _RECORD) as writer:
        writer.write_table(records)
    return packed.getvalue().to_pybytes()


def _shares(records: pa.Table, sign: int) -> pd.DataFrame:
    """What orders with a day and lines add to the totals of their days, or take back."""
    counted = records.filter(pc.and_(pc.is_valid(records["day"]), pc.greater(records["items"], 0)))
    totals = {name: sign * counted[name].to_numpy() for name in TOTALS[1:]}
    return pd.DataFrame({"day": counted["day"].to_numpy(), "orders": sign, **totals})


def _corrections(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows of a group of orders change in the totals of the orders' old and new days."""
    new = _RECORD.empty_table()
    for batch in batches:
        new = _per_order(new, pa.Table.from_pandas(batch[_RECORD.names], _RECORD, preserve_index=False))
    kept = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else _RECORD.empty_table()
    met = pc.is_in(kept["order_id"], value_set=new["order_id"].combine_chunks())
    before = kept.filter(met)
    after = _per_order(before, new)
    state.update((_pack(pa.concat_tables([kept.filter(pc.invert(met)), after])),))
    for share in (_shares(before, -1), _shares(after, 1)):
        if len(share):
            yield share


def _amount(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column)).otherwise(0.0)


def daily_revenue_stream(spark: SparkSession, orders_path: str, items_path: str, out_dir: str, *, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep orders, lines, revenue and freight per purchase day in ``out_dir``; read them with :func:`read_daily_revenue`.

    A line counts on the day of the earliest purchase time of its order, however often the
    order's row is repeated. Lines wait in the state until their order has a time. Null and NaN amounts count as 0.
    """
    orders = parquet_stream(spark, orders_path, bronze_schema("orders"), max_files_per_trigger)
    lines = parquet_stream(spark, items_path, bronze_schema("order_items"), max_files_per_trigger)
    day = F.unix_date(F.to_date(F.col("order_purchase_timestamp").cast("timestamp"))).cast("long")
    times = orders.where("order_purchase_timestamp is not null").select("order_id", day.alias("day"), F.lit(0).cast("long").alias("items"), F.lit(0.0).alias("revenue"), F.lit(0.0).alias("freight"))
    sold = lines.select("order_id", F.lit(None).cast("long").alias("day"), F.lit(1).cast("long").alias("items"), _amount("price").alias("revenue"), _amount("freight_value").alias("freight"))
    rows = times.unionByName(sold).where("order_id is not null")
    grouped = rows.withColumn("order_group", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)))
    corrections = grouped.groupBy("order_group").applyInPandasWithState(_corrections, _CORRECTION, "records binary", "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes the totals anew from those of the batch before. A batch that is repeated
        # after a stop starts from the same totals and so counts nothing twice.
        earlier = [path for path in complete_folders(spark, f"{out_dir}/daily") if path < _version(out_dir, batch_id)]
        changed = batch.select(F.date_from_unix_date(F.col("day").cast("int")).alias("purchase_date"), *TOTALS)
        if earlier:
            changed = changed.unionByName(spark.read.parquet(earlier[-1]))
        totals = changed.groupBy("purchase_date").agg(*(F.sum(name).alias(name) for name in TOTALS)).where("items > 0")
        totals.coalesce(1).write.mode("overwrite").parquet(_version(out_dir, batch_id))

    return _start(corrections, sink, f"{out_dir}/_checkpoint", "append", available_now)


def _version(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/daily/{batch_id:012d}"


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals after the last finished batch."""
    totals = spark.read.parquet(complete_folders(spark, f"{out_dir}/daily")[-1])
    # Adding 0.0 turns a negative zero, left by corrections that cancel, into zero.
    return totals.select("purchase_date", "orders", "items", *((round_cents(F.col(name)) + 0.0).alias(name) for name in ("revenue", "freight")))
