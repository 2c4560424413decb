"""Operators against brute-force versions on small made-up rows with odd values."""

from __future__ import annotations

import math
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.functions.text import title_case, trim_unicode
from bazaar.functions.time import elapsed_days
from bazaar.operators.dedupe import Order, keep_first
from bazaar.operators.ordered import scan_in_order
from bazaar.operators.weighted_top import top_by_weight


def test_scan_in_order_matches_window_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rnd.randint(0, 40)}"
        value = None if i % 17 == 0 else float(rnd.randint(-50, 50))
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k string, t long, v double").repartition(7)
    got = scan_in_order(df, ["k"], [Order("t")], value="v", previous="t", position="pos", running="run", prior="prev")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k",
        "t",
        "v",
        F.row_number().over(w).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.lag("t").over(w).alias("prev"),
    )
    a = sorted(tuple(r) for r in got.select("k", "t", "v", "pos", "run", "prev").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[5] == y[5]
        assert (x[4] is None and y[4] is None) or math.isclose(x[4], y[4])


def test_scan_in_order_global_positions(spark):
    df = spark.createDataFrame([(f"p{i:04d}", i % 13) for i in range(500)], "id string, score long").repartition(5)
    got = scan_in_order(df, [], [Order("score", descending=True), Order("id")], position="pos")
    want = df.select("id", F.row_number().over(Window.orderBy(F.col("score").desc(), "id")).alias("pos"))
    assert sorted(tuple(r) for r in got.select("id", "pos").collect()) == sorted(tuple(r) for r in want.collect())


def test_keep_first_orders_nulls_and_nan(spark):
    rows = [
        ("z1", 1.0, 5.0), ("z1", float("nan"), 1.0), ("z1", None, 0.0), ("z1", 1.0, 4.0),
        ("z2", float("nan"), 3.0), ("z2", None, 1.0),
        (None, 2.0, 1.0), (None, 3.0, 9.0),
    ]
    df = spark.createDataFrame(rows, "zip string, lat double, lng double")
    got = keep_first(df, ["zip"], [Order("lat", descending=True, nan_last=True), Order("lng")])
    res = {r.zip: (r.lat, r.lng) for r in got.collect()}
    assert res["z1"] == (1.0, 4.0)
    assert math.isnan(res["z2"][0]) and res["z2"][1] == 3.0
    assert res[None] == (3.0, 9.0)


def test_top_by_weight_sums_per_value(spark):
    # Made-up payments: two vouchers of 10 beat one card payment of 15; ties go to the first name.
    rows = [
        ("o1", "credit_card", 15.0, 1), ("o1", "voucher", 10.0, 2), ("o1", "voucher", 10.0, 3),
        ("o2", "voucher", 28.0, 1), ("o2", "boleto", 28.0, 2),
        ("o3", None, 50.0, 1), ("o3", "pix", None, 2),
        ("o4", "pix", 0.1, 1), ("o4", "pix", 0.2, 2), ("o4", "card", 0.3, 3),
    ]
    df = spark.createDataFrame(rows, "order_id string, method string, amount double, seq long")
    got = {
        r.order_id: (r.method, r.total, r.n)
        for r in top_by_weight(df, "order_id", "method", "amount", carry_sum="total", carry_count=("seq", "n")).collect()
    }
    assert got["o1"][0] == "voucher" and got["o1"][2] == 3
    assert got["o2"][0] == "boleto"
    assert got["o3"][0] is None and got["o3"][1] == 50.0
    assert got["o4"][0] == "card"


def test_text_and_time_helpers(spark):
    df = spark.createDataFrame(
        [("vila guaçu d'oeste", " \t ok \n"), ("SERRA-MIRIM", "   "), ("são corópolis / qa", None)],
        "city string, msg string",
    )
    got = df.select(title_case(F.col("city")).alias("c"), trim_unicode(F.col("msg")).alias("m")).collect()
    assert [r.c for r in got] == ["Vila Guaçu D'oeste", "Serra-Mirim", "São Corópolis / Qa"]
    assert [r.m for r in got] == ["ok", "", None]
    t = spark.createDataFrame(
        [("2018-01-01 23:00:00", "2018-01-02 01:00:00"), ("2018-01-03 12:00:00", "2018-01-02 00:00:00")],
        "a string, b string",
    ).select(elapsed_days(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("d"))
    assert [r.d for r in t.collect()] == [0, -1]


@pytest.mark.parametrize("keys", [50_000, 1])
@pytest.mark.parametrize("merge", ["true", "false"])
def test_scan_in_order_over_many_partitions(spark, keys, merge):
    """A wide extra column makes the two branches of the plan read different columns."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, merge)
    try:
        rows = spark.range(1_000_000).select(
            F.pmod(F.xxhash64("id"), F.lit(keys)).alias("k"), F.xxhash64("id", F.lit(1)).alias("o"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("wide")
        )
        found = scan_in_order(rows, ["k"], [Order("o")]).select("k", "o", "position", F.length("wide").alias("n"))
        plain = rows.select("k", "o", F.row_number().over(Window.partitionBy("k").orderBy("o")).cast("long").alias("position"), F.length("wide").alias("n"))
        assert found.exceptAll(plain).isEmpty() and found.count() == 1_000_000
    finally:
        spark.conf.set(setting, before)
