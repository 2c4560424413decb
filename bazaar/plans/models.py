"""Segmentation, prediction, forecasting and recommendation with Spark ML.

Feature tables are built with DataFrame joins and aggregations; models are
``pyspark.ml`` estimators, trained on examples before a cut-off time and
applied to the rest. Nothing is collected to the driver except model
parameters and a handful of summary numbers.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.time import elapsed_days
from bazaar.operators.geo import haversine_km
from bazaar.session import checkpoint_dir

# Examples purchased (or reviews created) before this instant train the
# models; the later ones are scored.
TRAIN_CUTOFF = datetime(2024, 4, 1, 0, 0, 0)


def _cutoff() -> Column:
    return F.lit(TRAIN_CUTOFF).cast("timestamp")


# ---------------------------------------------------------------------------
# Customer segments: k-means on standardised log RFM features


def _standardised_features(rfm: DataFrame) -> tuple[DataFrame, list[str]]:
    raw = {
        "f_recency": F.log1p(F.col("recency_days").cast("double")),
        "f_frequency": F.log1p(F.col("frequency").cast("double")),
        "f_monetary": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    }
    feats = rfm.select("customer_unique_id", "monetary", *[v.alias(k) for k, v in raw.items()])
    stats = feats.agg(
        *[F.avg(k).alias(f"{k}_m") for k in raw], *[F.stddev_pop(k).alias(f"{k}_s") for k in raw]
    ).first()
    cols = []
    for k in raw:
        m, s = stats[f"{k}_m"] or 0.0, stats[f"{k}_s"] or 0.0
        z = (F.col(k) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        feats = feats.withColumn(k, F.coalesce(z, F.lit(0.0)))
        cols.append(k)
    return feats, cols


#: Centres that moved less than this have settled.
SETTLED = 1e-8


def _distance(cols: list[str], center: list[float]) -> Column:
    return F.sqrt(sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, center)))


def _assign(df: DataFrame, cols: list[str], centers: list[list[float]]) -> DataFrame:
    """Nearest centre per row (lowest index on ties), computed with literal centres."""
    dists = [_distance(cols, c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return df.withColumn("segment", best).withColumn("distance", best_d)


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Five segments of persons by Lloyd's k-means on standardised log RFM values.

    Centres start from Spark ML's k-means|| and are refined until they stay in
    place, so every person is nearest to the mean of its own segment. Every step
    lowers the total squared distance, so the refinement ends. Segments are numbered by ascending mean monetary value.
    """
    feats, cols = _standardised_features(rfm)
    checkpoint_dir(rfm.sparkSession)
    feats = feats.checkpoint(eager=True)
    distinct_points = feats.select(*cols).distinct().limit(k).count()
    k = max(1, min(k, distinct_points))
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", initMode="k-means||").fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]

    while True:
        assigned = _assign(feats, cols, centers)
        means = {
            r["segment"]: [r[c] for c in cols]
            for r in assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        }
        new_centers = []
        for i, c in enumerate(centers):
            if i in means:
                new_centers.append([float(x) for x in means[i]])
            else:
                # An empty segment restarts at the point farthest from its centre.
                far = assigned.orderBy(F.col("distance").desc(), "customer_unique_id").select(*cols).first()
                new_centers.append([float(x) for x in far])
        moved = max(abs(a - b) for c0, c1 in zip(centers, new_centers) for a, b in zip(c0, c1))
        centers = new_centers
        # Sums of doubles differ by their last digits from run to run.
        if moved < SETTLED:
            break

    assigned = _assign(feats, cols, centers)
    order = (
        assigned.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("m", "segment").select("segment").collect()
    )
    renumber = {r["segment"]: i for i, r in enumerate(order)}
    mapping = F.create_map(*[x for old, new in renumber.items() for x in (F.lit(old), F.lit(new))])
    return assigned.select("customer_unique_id", mapping[F.col("segment")].cast("int").alias("segment"), "distance")


# ---------------------------------------------------------------------------
# Order features known at purchase time


def order_purchase_features(
    facts: DataFrame,
    clean_orders: DataFrame,
    clean_customers: DataFrame,
    clean_geolocation: DataFrame,
    clean_order_items: DataFrame,
    clean_products: DataFrame,
    seller_dimension: DataFrame,
) -> DataFrame:
    """One row per fact row with features known when the order is placed.

    Customer state and zip area, coordinates, seller count and states,
    item count, price, freight, weight and volume totals, main category,
    seller-to-customer distance, purchase calendar and the promised delivery
    days. Approval, carrier and delivery times are never used.
    """
    first_customer = (
        clean_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    geo = clean_geolocation.select("zip_code", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    cust = clean_customers.select(
        "customer_id", F.upper("state").alias("c_state"), F.substring("zip_code", 1, 2).alias("c_zip2"), "zip_code"
    ).join(geo, "zip_code", "left")
    sellers = seller_dimension.select(
        "seller_id", F.col("state").alias("s_state"), F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng")
    )
    cust_points = first_customer.join(cust, "customer_id", "left")
    prods = (
        clean_products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_name").alias("category_name"), F.max("weight_g").alias("weight_g"))
    )
    lines = (
        clean_order_items.where(F.col("order_id").isNotNull())
        .join(prods, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .join(cust_points.select("order_id", "c_lat", "c_lng"), "order_id", "left")
        .withColumn("dist", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")))
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum("weight_g").alias("weight_sum"),
        F.max("dist").alias("max_dist"),
        F.avg("dist").alias("avg_dist"),
        F.min("s_state").alias("s_state"),
        F.min("category_name").alias("category"),
    )
    rows = facts.join(cust_points, "order_id", "left").join(per_order, "order_id", "left")
    return rows.select(
        "*",
        F.month("purchased_at").alias("p_month"),
        F.dayofweek("purchased_at").alias("p_dow"),
        F.hour("purchased_at").alias("p_hour"),
    )


NUMERIC_FEATURES = [
    "estimated_delivery_time_days",
    "n_items",
    "n_sellers",
    "price_sum",
    "freight_sum",
    "weight_sum",
    "max_dist",
    "avg_dist",
    "c_lat",
    "c_lng",
    "p_month",
    "p_dow",
    "p_hour",
]
CATEGORICAL_FEATURES = ["c_state", "s_state", "category"]


def _tabular_stages(numeric: list[str], categorical: list[str]):
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"{c}_s", outputCol=f"{c}_i", handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=[f"{c}_n" for c in numeric] + [f"{c}_i" for c in categorical],
            outputCol="features",
            handleInvalid="keep",
        )
    )
    return stages


def _boosted(kind, train: DataFrame, **settings) -> PipelineModel:
    """Boosted trees over the purchase features.

    Every tenth order is left out of the fit, and trees are added as long as
    they lower the error on those. Bins follow the longest category list.
    """
    encoder = Pipeline(stages=_tabular_stages(NUMERIC_FEATURES, CATEGORICAL_FEATURES)).fit(train)
    categories = max(len(stage.labels) for stage in encoder.stages if isinstance(stage, StringIndexerModel))
    encoded = encoder.transform(train).select(
        "features", "label", (F.pmod(F.xxhash64("order_id"), F.lit(10)) == 0).alias("left_out")
    )
    trees = kind(
        labelCol="label",
        featuresCol="features",
        validationIndicatorCol="left_out",
        maxIter=60,
        maxDepth=5,
        maxBins=max(128, categories + 2),
        seed=11,
        **settings,
    )
    return PipelineModel(stages=[encoder, trees.fit(encoded)])


def _prepare(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    out = df
    for c in numeric:
        v = F.col(c).cast("double")
        out = out.withColumn(f"{c}_n", F.when(v.isNull() | F.isnan(v), F.lit(-1.0)).otherwise(v))
    for c in categorical:
        out = out.withColumn(f"{c}_s", F.coalesce(F.col(c).cast("string"), F.lit("?")))
    return out


def late_delivery_model(features: DataFrame) -> DataFrame:
    """Probability that a delivered order arrives after its estimate, for orders after the cut-off."""
    ex = features.where(
        (F.col("status") == "delivered")
        & F.col("purchased_at").isNotNull()
        & F.col("delivered_at").isNotNull()
        & F.col("estimated_delivery_at").isNotNull()
    ).withColumn("label", (F.col("delivered_at") > F.col("estimated_delivery_at")).cast("double"))
    ex = _prepare(ex, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    train = ex.where(F.col("purchased_at") < _cutoff())
    score = ex.where(F.col("purchased_at") >= _cutoff())
    model = _boosted(GBTClassifier, train)
    return model.transform(score).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability")
    )


def delivery_days_model(features: DataFrame) -> DataFrame:
    """Whole days from purchase to delivery, predicted for orders after the cut-off."""
    ex = features.where(
        (F.col("status") == "delivered") & (F.col("actual_delivery_time_days") >= 0)
    ).withColumn("label", F.col("actual_delivery_time_days").cast("double"))
    ex = _prepare(ex, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    train = ex.where(F.col("purchased_at") < _cutoff())
    score = ex.where(F.col("purchased_at") >= _cutoff())
    model = _boosted(GBTRegressor, train, lossType="absolute")
    return model.transform(score).select("order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


def low_review_model(clean_reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Probability that a review scores 1 or 2, from its text and the order's delivery outcome."""
    reviews = clean_reviews.where(
        F.col("score").isNotNull() & F.col("created_at").isNotNull() & F.col("order_id").isNotNull()
    ).select("review_id", "order_id", "score", "created_at", "comment_title", "comment_message")
    orders = facts.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "purchased_at",
        "delivered_at",
        "estimated_delivery_at",
        "actual_delivery_time_days",
        "estimated_delivery_time_days",
        "total_order_value",
        "total_payment_value",
        "total_items_count",
    )
    pairs = reviews.join(orders, "order_id", "inner")
    late_days = elapsed_days(F.col("estimated_delivery_at"), F.col("delivered_at"))
    ex = pairs.select(
        "*",
        (F.col("score") <= 2).cast("double").alias("label"),
        F.concat_ws(" ", F.coalesce("comment_title", F.lit("")), F.coalesce("comment_message", F.lit(""))).alias("text"),
        late_days.alias("late_days"),
        (F.col("delivered_at") > F.col("estimated_delivery_at")).cast("double").alias("is_late"),
        F.col("delivered_at").isNull().cast("double").alias("not_delivered"),
        F.col("comment_message").isNull().cast("double").alias("no_message"),
    )
    numeric = [
        "late_days",
        "is_late",
        "not_delivered",
        "no_message",
        "actual_delivery_time_days",
        "estimated_delivery_time_days",
        "total_order_value",
        "total_payment_value",
        "total_items_count",
    ]
    ex = _prepare(ex, numeric, [])
    train = ex.where(F.col("created_at") < _cutoff())
    score = ex.where(F.col("created_at") >= _cutoff())
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="\\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 15),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", *[f"{c}_n" for c in numeric]], outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ]
    # The fitted model keeps its training summary, and with it the session, which
    # can't be sent to tasks once a job has observed row counts. A saved model has none.
    path = f"{checkpoint_dir(train.sparkSession)}/low-review-model-{uuid4().hex}"
    Pipeline(stages=stages).fit(train).save(path)
    return PipelineModel.load(path).transform(score).select(
        "review_id", "order_id", vector_to_array("probability")[1].alias("low_score_probability")
    )


# ---------------------------------------------------------------------------
# Demand forecast per category


def daily_category_items(clean_order_items: DataFrame, clean_products: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Items sold per category and UTC purchase date (earliest purchase of the order).

    A product listed several times counts under its first category by name.
    """
    categories = (
        clean_products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_name").alias("category_name"))
    )
    days = (
        clean_orders.where(F.col("order_id").isNotNull() & F.col("purchased_at").isNotNull())
        .groupBy("order_id")
        .agg(F.to_date(F.min("purchased_at")).alias("day"))
    )
    return (
        clean_order_items.join(days, "order_id", "inner")
        .join(categories, "product_id", "left")
        .groupBy(F.coalesce("category_name", F.lit("(none)")).alias("category_name"), "day")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def category_demand_forecast(daily: DataFrame, horizon_days: int = 28, half_life_days: float = 28.0) -> DataFrame:
    """Daily items per category for ``horizon_days`` after the last sales day.

    Each forecast is the category's mean daily items over the whole history
    (days without sales count as 0) times its weekday profile. A day weighs half
    as much as one ``half_life_days`` later. The profile (the weekday's mean over the
    overall mean) is shrunk half-way toward 1, since recent weeks hold only a few
    days of each weekday. The table has one row per category and day,
    bounded by the calendar.
    """
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return daily.select(
            "category_name", F.col("day").alias("forecast_date"), F.col("items").cast("double").alias("predicted_items")
        ).limit(0)
    cats = daily.select("category_name").distinct()
    grid = (
        cats.select("category_name", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
        .join(daily, ["category_name", "day"], "left")
        .select("category_name", "day", F.coalesce(F.col("items"), F.lit(0)).cast("double").alias("items"))
    )
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(last_day), "day") / F.lit(half_life_days))
    mean = F.sum(weight * F.col("items")) / F.sum(weight)
    level = grid.groupBy("category_name").agg(mean.alias("level"))
    by_dow = grid.groupBy("category_name", F.dayofweek("day").alias("dow")).agg(mean.alias("dow_mean"))
    profile = by_dow.join(level, "category_name").select(
        "category_name",
        "dow",
        "level",
        F.when(F.col("level") > 0, (F.col("dow_mean") / F.col("level") + 1.0) / 2.0)
        .otherwise(F.lit(1.0))
        .alias("factor"),
    )
    future = F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon_days))
    plan = cats.select("category_name", F.explode(future).alias("forecast_date")).withColumn(
        "dow", F.dayofweek("forecast_date")
    )
    return plan.join(profile, ["category_name", "dow"], "left").select(
        "category_name",
        "forecast_date",
        F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)).alias("predicted_items"),
    )


# ---------------------------------------------------------------------------
# Category recommendations from co-purchases


def person_categories(facts: DataFrame, clean_orders: DataFrame, items_with_products: DataFrame) -> DataFrame:
    """Distinct (person, category) pairs of purchased lines."""
    orders = facts.where(F.col("customer_unique_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "customer_unique_id"
    ).distinct()
    lines = items_with_products.where(F.col("category_name").isNotNull()).select("order_id", "category_name")
    return lines.join(orders, "order_id", "inner").select("customer_unique_id", "category_name").distinct()


def category_recommendations(person_cats: DataFrame, top: int = 5) -> DataFrame:
    """Up to ``top`` categories per person that they have not bought yet.

    A category scores, for a person, the sum over the person's categories of
    the lift-free co-purchase rate P(candidate | bought category) across all
    persons, plus a small popularity term that ranks candidates for persons
    whose categories have no co-purchases. The score depends only on what a person
    bought, so categories are counted and ranked once for each distinct set of bought
    categories, and every person gets the ranking of their set.
    """
    persons = person_cats.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category_name")).alias("owned"))
    checkpoint_dir(person_cats.sparkSession)
    # Far fewer rows than persons, and read several times below.
    sets = persons.groupBy("owned").agg(F.count(F.lit(1)).alias("persons")).checkpoint(eager=True)
    n_persons = sets.agg(F.sum("persons")).first()[0] or 1
    bought = sets.select("owned", "persons", F.explode("owned").alias("bought"))
    bought_counts = bought.groupBy("bought").agg(F.sum("persons").alias("n_bought"))
    popularity = bought_counts.select(
        F.col("bought").alias("candidate"), (F.col("n_bought") / F.lit(float(n_persons))).alias("popularity")
    )
    co = (
        bought.select("bought", "persons", F.explode("owned").alias("candidate"))
        .where(F.col("bought") != F.col("candidate"))
        .groupBy("bought", "candidate")
        .agg(F.sum("persons").alias("both"))
    )
    rates = co.join(bought_counts, "bought").select(
        "bought", "candidate", (F.col("both") / F.col("n_bought")).alias("rate")
    )
    scored = bought.join(rates, "bought").select("owned", "candidate", "rate")
    # Among the ``top`` + n most popular categories, a person who owns n lacks at least ``top``.
    popular = popularity.select(
        "candidate", F.row_number().over(Window.orderBy(F.col("popularity").desc(), "candidate")).alias("place")
    )
    fallback = (
        sets.select("owned", F.explode(F.sequence(F.lit(1), F.size("owned") + top)).alias("place"))
        .join(popular, "place")
        .select("owned", "candidate", F.lit(0.0).alias("rate"))
    )
    candidates = (
        scored.unionByName(fallback)
        .where(~F.array_contains("owned", F.col("candidate")))
        .groupBy("owned", "candidate")
        .agg(F.sum("rate").alias("co_score"))
        .join(popularity, "candidate")
        .withColumn("score", F.col("co_score") + F.lit(0.001) * F.col("popularity"))
    )
    rank = F.row_number().over(Window.partitionBy("owned").orderBy(F.col("score").desc(), F.col("candidate")))
    ranked = (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .groupBy("owned")
        .agg(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), F.col("candidate").alias("category_name"), "score")).alias("ranked"))
    )
    return persons.join(ranked, "owned").select("customer_unique_id", F.inline("ranked"))
