"""Stored layouts, reruns, incremental maintenance and address history."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.jobs import warehouse
from bazaar.jobs.context import JobContext
from bazaar.plans import marts
from bazaar.plans.customers import address_versions
from bazaar.plans.incremental import FACT_TABLES, IncrementalFacts, merge_address_history
from bazaar.sources.catalog import Lake


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioned_fact_is_sorted_prunes_and_reruns(spark, small_dir):
    first = warehouse.partitioned_fact_write(spark, small_dir)
    facts = JobContext(spark, small_dir).facts
    assert _same(first.select(*marts.FACT_COLUMNS), facts)
    assert first.count() == facts.count()
    again = warehouse.partitioned_fact_write(spark, small_dir)
    assert again.count() == facts.count()

    day = first.where(F.col("purchase_date").isNotNull()).select("purchase_date").first()[0]
    plan = first.where(F.col("purchase_date") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_date" in plan

    paths = [p for p in first.inputFiles() if p.endswith(".parquet")]
    for path in paths[:50]:
        t = pq.read_table(path.replace("file:", ""), columns=["status", "customer_unique_id"]).to_pylist()
        keys = [((r["status"] is not None, r["status"]), (r["customer_unique_id"] is not None, r["customer_unique_id"])) for r in t]
        assert keys == sorted(keys)


def test_search_for_one_value_skips_most_row_groups(spark, tmp_path):
    # Hashed ids: every file spans the whole range, so only its Bloom filter tells what it lacks.
    rows = spark.range(0, 320_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("person"), "id")
    found = {}
    for find_by in ([], ["person"]):
        stored = Lake(spark, str(tmp_path / f"lake{len(find_by)}"), prefix="t_find_").store(rows, "gold", "people", find_by=find_by)
        wanted = stored.where(F.col("person") == rows.where("id = 7").first().person)
        assert [r.id for r in wanted.collect()] == [7]
        scan = wanted._jdf.queryExecution().executedPlan().collectLeaves().head()
        found[len(find_by)] = scan.metrics().apply("numOutputRows").value()
        size = sum(p.stat().st_size for p in tmp_path.rglob(f"lake{len(find_by)}/**/*.parquet"))
        assert size < 320_000 * 90
    assert found[0] == 320_000 and found[1] <= 80_000


def test_person_orders_come_from_the_stored_fact(spark, odd_dir):
    facts = warehouse.order_facts(spark, odd_dir)
    person = facts.where("customer_unique_id is not null").groupBy("customer_unique_id").count().orderBy(F.desc("count")).first()[0]
    found = warehouse.person_orders(spark, odd_dir, person)
    assert found.columns == marts.FACT_COLUMNS and found.count() > 1
    assert _same(found, facts.where(F.col("customer_unique_id") == person))
    assert warehouse.person_orders(spark, odd_dir, person + " ").count() == 0
    with pytest.raises(ValueError):
        warehouse.person_orders(spark, odd_dir + "/nothing-stored", person)


def test_refresh_warehouse_counts_and_rerun(spark, small_dir):
    first = {r.model: r.row_count for r in warehouse.refresh_warehouse(spark, small_dir).collect()}
    second = {r.model: r.row_count for r in warehouse.refresh_warehouse(spark, small_dir).collect()}
    assert first == second and len(first) == 16
    ctx = JobContext(spark, small_dir)
    assert first["order_facts"] == ctx.facts.count()
    assert first["clean_customers"] == ctx.customers.count()
    assert first["orders_enriched"] == ctx.orders_enriched.count()


def _split(tables, n, order):
    batches = []
    for b in order:
        batch = {}
        for name, df in tables.items():
            bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
            batch[name] = df.where(bucket == b)
        batches.append(batch)
    return batches


def test_incremental_fact_equals_full_rebuild_for_any_split(spark, odd_dir, tmp_path):
    ctx = JobContext(spark, odd_dir)
    tables = {t: ctx.bronze.table(t) for t in FACT_TABLES}
    full = ctx.facts
    # Split by row hash in scrambled order.
    inc = IncrementalFacts(Lake(spark, str(tmp_path / "a")))
    for i, batch in enumerate(_split(tables, 3, [2, 0, 1])):
        inc.apply(f"b{i}", batch)
    assert _same(inc.table(), full)
    # Table by table, customers last, with a stop and a replayed batch.
    lake = Lake(spark, str(tmp_path / "b"))
    order = ["order_items", "orders", "order_payments", "customers"]
    first = IncrementalFacts(lake)
    first.apply("t0", {order[0]: tables[order[0]]})
    restarted = IncrementalFacts(lake)
    for i, name in enumerate(order):
        restarted.apply(f"t{i}", {name: tables[name]})
    assert _same(restarted.table(), full)


def test_incremental_fact_looks_up_keys_only_for_small_batches(spark, small_dir, tmp_path, monkeypatch):
    ctx = JobContext(spark, small_dir)
    tables = {t: ctx.bronze.table(t) for t in FACT_TABLES}
    looked_up = []
    by_key = IncrementalFacts.accumulated_for
    monkeypatch.setattr(IncrementalFacts, "accumulated_for", lambda self, table, keys: looked_up.append(table) or by_key(self, table, keys))
    one = tables["order_payments"].orderBy("order_id", "payment_sequential").limit(1).select("order_id")
    late = tables["order_payments"].join(one, "order_id", "left_semi").select(tables["order_payments"].columns)
    inc = IncrementalFacts(Lake(spark, str(tmp_path)))
    inc.apply("all", tables | {"order_payments": tables["order_payments"].join(one, "order_id", "left_anti").select(late.columns)})
    assert looked_up == []
    inc.apply("late payment", {"order_payments": late})
    assert sorted(looked_up) == ["customers", "order_items", "order_payments"]
    assert _same(inc.table(), ctx.facts)


def test_incremental_fact_reads_a_batch_once(spark, small_dir, tmp_path):
    ctx = JobContext(spark, small_dir)
    tables = {t: ctx.bronze.table(t) for t in FACT_TABLES}
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    inc = IncrementalFacts(Lake(spark, str(tmp_path)))
    early = F.col("order_purchase_timestamp") < "2023-06-01"
    inc.apply("early", {"orders": tables["orders"].where(early)})
    batch = tables | {"orders": tables["orders"].where(~early | early.isNull())}
    rows = sum(df.count() for df in batch.values())
    inc.apply("rest", {name: df.where(counted(df.columns[0])) for name, df in batch.items()})
    assert read.value == rows
    assert _same(inc.table(), ctx.facts)


def test_address_history_merge_closes_versions(spark, odd_dir):
    ctx = JobContext(spark, odd_dir)
    full = address_versions(ctx.customers, ctx.bronze.orders)
    cut = "2023-06-01"
    early = address_versions(ctx.customers, ctx.bronze.orders.where(F.col("order_purchase_timestamp") < cut))
    merged = merge_address_history(early, full)
    assert _same(merged, full)
    # Validity intervals chain within a person and exactly one version is current.
    bad = (
        full.groupBy("customer_unique_id")
        .agg(F.sum(F.col("is_current").cast("int")).alias("cur"), F.count("*").alias("n"), F.max("version").alias("v"))
        .where((F.col("cur") != 1) | (F.col("n") != F.col("v")))
    )
    assert bad.count() == 0
