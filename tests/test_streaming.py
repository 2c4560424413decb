"""Streaming jobs: results after a stop and restart equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bazaar.plans.reports_sql import DAILY_REVENUE_SQL
from bazaar.sources import landing
from bazaar.sources.bronze import bronze_path, read_bronze
from bazaar.streaming import jobs as streaming
from bazaar.streaming import revenue
from tests.oracle import assert_same


def _write_parts(df, folder, parts, names):
    """Write ``df`` split into ``parts`` files, only the parts listed in ``names``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    for i in names:
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        # move the single data file up into the watched folder
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", f), os.path.join(folder, f"batch{i}.parquet"))


def test_hourly_orders_and_seller_totals_survive_restart(spark, odd_dir, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    orders = read_bronze(spark, odd_dir, "orders")
    items = read_bronze(spark, odd_dir, "order_items")
    src_o, src_i = str(tmp_path / "orders"), str(tmp_path / "items")
    os.makedirs(src_o)
    os.makedirs(src_i)
    out_o, out_i = str(tmp_path / "out_o"), str(tmp_path / "out_i")

    _write_parts(orders, src_o, 4, [0, 1])
    _write_parts(items, src_i, 4, [0, 1])
    streaming.hourly_orders_stream(spark, src_o, out_o, max_files_per_trigger=1).awaitTermination()
    streaming.seller_totals_stream(spark, src_i, out_i, max_files_per_trigger=1).awaitTermination()
    # Stop, more files arrive, restart from the checkpoints.
    _write_parts(orders, src_o, 4, [2, 3])
    _write_parts(items, src_i, 4, [2, 3])
    streaming.hourly_orders_stream(spark, src_o, out_o, max_files_per_trigger=1).awaitTermination()
    streaming.seller_totals_stream(spark, src_i, out_i, max_files_per_trigger=1).awaitTermination()

    want_o = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "order_purchase_timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"))
    )
    got_o = streaming.read_result(spark, out_o)
    assert sorted(map(tuple, got_o.collect())) == sorted(map(tuple, want_o.collect()))

    want_i = {
        r.seller_id: r
        for r in items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
            F.max("shipping_limit_date").alias("last"),
        )
        .collect()
    }
    got_i = {r.seller_id: r for r in streaming.read_result(spark, out_i).collect()}
    assert set(got_i) == set(want_i)
    for s, r in got_i.items():
        assert r["items"] == want_i[s]["items"]
        assert abs(r.revenue - round((want_i[s].revenue or 0.0) * 100) / 100) < 1e-6
        assert r.last_shipping_limit_at == want_i[s]["last"]


def test_ingest_stream_equals_batch_ingest(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    # Made-up order lines with the declared eight fields, so that some rows are kept.
    extra = spark.createDataFrame(
        [
            (900001, "landing/orders/orders-extra.csv", 2, "o1,c1,delivered,2023-01-01 10:00:00,,,,2023-01-09"),
            (900002, "landing/orders/orders-extra.csv", 3, "o2,c2,shipped,2023-1-2 3:4:5,None,,,2023-01-10"),
            (900003, "landing/orders/orders-extra.csv", 4, "o3,c3,created,2023-01-02T10:00:00,,,,"),
        ],
        lines.schema,
    )
    lines = lines.unionByName(extra)
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(src)
    _write_parts(lines, src, 3, [0])
    streaming.ingest_orders_stream(spark, src, out, max_files_per_trigger=1).awaitTermination()
    _write_parts(lines, src, 3, [1, 2])
    streaming.ingest_orders_stream(spark, src, out, max_files_per_trigger=1).awaitTermination()
    typed, rejected = streaming.read_ingested_orders(spark, out)
    want_typed = landing.ingest_table(lines, "orders")
    want_rej = landing.rejected_lines(lines, "orders")
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, want_typed.collect()))
    assert typed.count() == 2
    assert sorted(map(tuple, rejected.select(*want_rej.columns).collect())) == sorted(map(tuple, want_rej.collect()))


def test_daily_revenue_in_any_order_of_arrival(spark, odd_dir, duck_odd, tmp_path):
    """Lines before their orders, an earlier purchase time in a later file, and a stop in between."""
    orders, items = (read_bronze(spark, odd_dir, name) for name in ("orders", "order_items"))
    # Made up: a later row that moves every tenth order to the day before, and back again.
    tenth = orders.where("pmod(xxhash64(order_id), 10) = 0")
    moved = orders.unionByName(tenth.withColumn("order_purchase_timestamp", F.col("order_purchase_timestamp") - F.expr("INTERVAL 1 DAY")))
    src_o, src_i, out = (str(tmp_path / name) for name in ("orders", "items", "out"))
    os.makedirs(src_o)
    os.makedirs(src_i)
    _write_parts(items, src_i, 3, [0, 2])
    _write_parts(moved, src_o, 4, [3])
    revenue.daily_revenue_stream(spark, src_o, src_i, out, max_files_per_trigger=1).awaitTermination()
    _write_parts(moved, src_o, 4, [0, 1, 2])
    _write_parts(items, src_i, 3, [1])
    revenue.daily_revenue_stream(spark, src_o, src_i, out, max_files_per_trigger=1).awaitTermination()
    moved.write.parquet(str(tmp_path / "moved"))
    duck_odd.execute(f"CREATE OR REPLACE TEMP VIEW bronze_orders AS SELECT * FROM read_parquet('{tmp_path}/moved/*.parquet')")
    try:
        assert_same(revenue.read_daily_revenue(spark, out), duck_odd, DAILY_REVENUE_SQL)
    finally:
        duck_odd.execute("DROP VIEW temp.bronze_orders")


def test_daily_revenue_repeats_a_batch_without_counting_twice(spark, odd_dir, duck_odd, tmp_path):
    """The record that the last batch ended is lost, so the batch runs again."""
    paths = [bronze_path(odd_dir, name) for name in ("orders", "order_items")]
    out = str(tmp_path / "out")
    revenue.daily_revenue_stream(spark, *paths, out).awaitTermination()
    commits = sorted(name for name in os.listdir(f"{out}/_checkpoint/commits") if name.isdigit())
    for name in (commits[-1], f".{commits[-1]}.crc"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    revenue.daily_revenue_stream(spark, *paths, out).awaitTermination()
    assert_same(revenue.read_daily_revenue(spark, out), duck_odd, DAILY_REVENUE_SQL)


def test_daily_revenue_keeps_orders_in_groups(spark, odd_dir, duck_odd, tmp_path, monkeypatch):
    monkeypatch.setattr(revenue, "ORDER_GROUPS", 8)
    paths = [bronze_path(odd_dir, name) for name in ("orders", "order_items")]
    query = revenue.daily_revenue_stream(spark, *paths, str(tmp_path / "out"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 8
    assert_same(revenue.read_daily_revenue(spark, str(tmp_path / "out")), duck_odd, DAILY_REVENUE_SQL)
