"""Order exports merged in any order, and lasting views; a few rows made up, the rest from the test tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaar.jobs import ingest, warehouse
from bazaar.jobs.context import JobContext
from bazaar.plans import marts
from bazaar.plans.order_exports import ORDER_COLUMNS, current_orders, merge_exports, order_changes


def order_rows(spark, folder):
    return ingest._order_exports(spark, folder)


def test_merge_is_the_same_in_any_order(spark, odd_dir):
    """One file at a time, shuffled, some twice; against a plain scan of all rows."""
    rows = order_rows(spark, odd_dir).toPandas().astype(object)
    rows = rows.where(rows.notna(), None)
    expected: dict[str, tuple] = {}
    files: dict[str, set] = {}
    for row in rows.to_dict("records"):
        key = row["order_id"]
        if key is None:
            continue
        place = (row["file_name"], row["line_number"], row["line_id"])
        files.setdefault(key, set()).add(row["file_name"])
        if key not in expected or place > expected[key][0]:
            expected[key] = (place, tuple(row[name] for name in ORDER_COLUMNS))
    names = sorted({name for own in files.values() for name in own})
    assert len(names) > 3
    parts = [names[k::3] for k in range(3)]
    random.Random(4).shuffle(parts)
    typed, state = order_rows(spark, odd_dir), None
    for part in [*parts, parts[0]]:
        state = merge_exports(state, typed.where(F.col("file_name").isin(part))).cache()
    found = current_orders(state).toPandas().astype(object)
    found = found.where(found.notna(), None)
    assert {r["order_id"]: (tuple(r[name] for name in ORDER_COLUMNS), r["exports"], r["last_file"]) for r in found.to_dict("records")} == {
        key: (values, len(files[key]), place[0]) for key, (place, values) in expected.items()
    }


def test_merging_again_changes_nothing(spark, odd_dir):
    first = ingest.merge_order_exports(spark, odd_dir)
    again = ingest.merge_order_exports(spark, odd_dir)
    assert first.count() == again.count() > 0 and first.exceptAll(again).isEmpty()


def test_change_log(spark, odd_dir):
    schema = "order_id string, order_status string, customer_id string, file_name string, line_number long, line_id long"
    made = [("a", "created", "c", "f1", 2, 1), ("a", "approved", "c", "f1", 3, 2), ("a", "approved", "c", "f2", 2, 3), ("a", None, "d", "f4", 2, 4), ("a", None, "d", "f5", 2, 5), ("b", "x", None, "f2", 9, 6), (None, "x", "y", "f1", 4, 7)]
    rows = spark.createDataFrame(made, schema)
    rows = rows.select("*", *(F.lit(None).cast("timestamp").alias(name) for name in ORDER_COLUMNS if name not in rows.columns))
    found = order_changes(rows).select("order_id", "file_name", "order_status", "change", "changed_columns").collect()
    assert sorted(map(tuple, found)) == [("a", "f1", "approved", "new", None), ("a", "f4", None, "changed", "customer_id,order_status"), ("b", "f2", "x", "new", None)]
    # The last change of every order leaves it as the merge has it.
    log = ingest.order_change_log(spark, odd_dir)
    last = log.groupBy("order_id").agg(F.max(F.struct("file_name", *ORDER_COLUMNS)).alias("r")).select(*(F.col("r")[name].alias(name) for name in ORDER_COLUMNS))
    current = ingest.merge_order_exports(spark, odd_dir).select(*ORDER_COLUMNS)
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()


def test_published_views_outlive_their_session(spark, odd_dir):
    definer = spark.newSession()
    counts = {r.view_name: r.row_count for r in warehouse.publish_views(definer, odd_dir).collect()}
    ctx = JobContext(spark, odd_dir)
    expected = {"customer_locations": ctx.locations, "items_with_products": ctx.items_with_products, "payments_per_order": marts.payments_per_order(ctx.payments), "orders_enriched": ctx.orders_enriched}
    assert set(counts) == set(expected)
    for name, rows in expected.items():
        view = spark.table(f"{ctx.lake.prefix}views.{name}")
        assert view.dtypes == rows.dtypes and counts[name] == rows.count()
        assert view.exceptAll(rows).isEmpty() and rows.exceptAll(view).isEmpty(), name
    ctx.lake.store(ctx.orders.limit(0), "silver", "clean_orders")
    assert spark.table(f"{ctx.lake.prefix}views.orders_enriched").isEmpty()
    assert warehouse.publish_views(definer, odd_dir).where("view_name = 'orders_enriched'").first().row_count == counts["orders_enriched"]
