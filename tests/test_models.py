"""Models: segment consistency and held-out quality on the 0.01 table set."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bazaar.jobs import reports
from bazaar.jobs.context import JobContext
from bazaar.plans import models
from bazaar.plans.customers import customer_rfm
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def test_segments_are_consistent(spark, small_dir):
    ctx = JobContext(spark, small_dir)
    rfm = customer_rfm(ctx.facts)
    seg = models.customer_segments(rfm)
    feats, cols = models._standardised_features(rfm)
    rows = seg.join(feats, "customer_unique_id").collect()
    assert len(rows) == rfm.count()
    groups = {}
    for r in rows:
        groups.setdefault(r.segment, []).append(r)
    assert sorted(groups) == list(range(len(groups))) and len(groups) == 5
    means = {s: [sum(r[c] for r in g) / len(g) for c in cols] for s, g in groups.items()}
    for r in rows:
        own = math.dist([r[c] for c in cols], means[r.segment])
        assert abs(own - r.distance) < 1e-6
        for s, m in means.items():
            assert own <= math.dist([r[c] for c in cols], m) + 1e-6
    money = [sum(r.monetary for r in groups[s]) / len(groups[s]) for s in sorted(groups)]
    assert money == sorted(money)


def test_late_delivery_model_ranks_held_out_orders(spark, mid_dir):
    scored = reports.late_delivery_model(spark, mid_dir)
    facts = JobContext(spark, mid_dir).facts
    labels = facts.select(
        "order_id", (F.col("delivered_at") > F.col("estimated_delivery_at")).cast("double").alias("label")
    ).dropDuplicates(["order_id"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(
        scored.join(labels, "order_id")
    )
    assert auc >= 0.75
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_forecast_beats_no_sales_guess_on_held_out_weeks(spark, mid_dir):
    ctx = JobContext(spark, mid_dir)
    daily = models.daily_category_items(ctx.items, ctx.products, ctx.orders)
    last = daily.agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last), 28)
    history = daily.where(F.col("day") <= cut)
    forecast = models.category_demand_forecast(history)
    actual = daily.where(F.col("day") > cut).withColumnRenamed("day", "forecast_date")
    joined = forecast.join(actual, ["category_name", "forecast_date"], "left").fillna({"items": 0})
    err = joined.agg(F.avg((F.col("predicted_items") - F.col("items")) ** 2)).first()[0]
    zero_err = joined.agg(F.avg(F.col("items") ** 2)).first()[0]
    assert forecast.select("category_name").distinct().count() == history.select("category_name").distinct().count()
    assert err < zero_err


def test_person_owning_many_categories_gets_all_recommendations(spark):
    owned = [("wide", f"c{i:02}") for i in range(22)] + [(f"p{i}", f"c{i % 30:02}") for i in range(60)]
    found = models.category_recommendations(spark.createDataFrame(owned, "customer_unique_id string, category_name string"))
    wide = [r.category_name for r in found.where("customer_unique_id = 'wide'").orderBy("rank").collect()]
    assert wide == ["c22", "c23", "c24", "c25", "c26"]
    assert found.groupBy("customer_unique_id").count().where("count <> 5").isEmpty()


def _most_rows(plan) -> int:
    """The most rows that any step of an executed plan put out."""
    kind = plan.getClass().getSimpleName()
    below = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    children = plan.children()
    below += [children.apply(i) for i in range(children.size())]
    own = plan.metrics().get("numOutputRows")
    return max([own.get().value() if own.isDefined() else 0, *map(_most_rows, below)])


def test_persons_with_equal_purchases_are_ranked_once(spark):
    owned = [(f"p{i}", f"c{(i + k) % 20:02}") for i in range(2_000) for k in range(2)]
    found = models.category_recommendations(spark.createDataFrame(owned, "customer_unique_id string, category_name string"))
    rows = found.collect()
    assert len(rows) == 10_000 and len({(r.customer_unique_id, r["rank"]) for r in rows}) == 10_000
    # Both neighbours of a pair of categories were bought with one of the two by half of its buyers.
    assert [(r.category_name, round(r.score, 9)) for r in sorted(rows, key=lambda r: r["rank"]) if r.customer_unique_id == "p4"][:2] == [("c03", 0.5001), ("c06", 0.5001)]
    # No step holds every candidate of every person.
    assert _most_rows(found._jdf.queryExecution().executedPlan()) <= 10_000


def test_quiet_category_keeps_a_forecast(spark):
    days = spark.sql("select explode(sequence(date'2024-01-01', date'2024-06-30')) as day")
    busy = days.selectExpr("'busy' as category_name", "day", "2L as items")
    quiet = days.where("day < '2024-03-01'").selectExpr("'quiet' as category_name", "day", "1L as items")
    forecast = models.category_demand_forecast(busy.unionAll(quiet))
    low = {r[0]: r[1] for r in forecast.groupBy("category_name").agg(F.min("predicted_items")).collect()}
    assert abs(low["busy"] - 2) < 1e-9 and 0 < low["quiet"] < 0.2
