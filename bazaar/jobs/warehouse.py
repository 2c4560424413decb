"""Jobs that build and store the warehouse models one at a time.

Cleaned tables go to the ``silver`` layer, dimensions and the fact to
``gold``; the four intermediate results are session views. Each job returns
what it stored (or the view).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.jobs.context import JobContext
from bazaar.plans import marts, views
from bazaar.session import prepare
from bazaar.sources.catalog import Lake, count_rows


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records deduplicated to one per customer id (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.customers, "silver", "clean_customers")


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The northernmost point per zip prefix (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.geolocation, "silver", "clean_geolocation")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders under warehouse names (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.orders, "silver", "clean_orders")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with rounded line totals (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.items, "silver", "clean_order_items")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with lower-case method (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.payments, "silver", "clean_payments")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with trimmed text (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.reviews, "silver", "clean_reviews")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with tidy category names (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.products, "silver", "clean_products")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with normalised city and state (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.sellers, "silver", "clean_sellers")


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records with zip coordinates (view)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.view(ctx.locations, "customer_locations")


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product category and weight (view)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.view(ctx.items_with_products, "items_with_products")


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order payment summary with the main method (view)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.view(marts.payments_per_order(ctx.payments), "payments_per_order")


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known customers with place and delivery days (view)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.view(ctx.orders_enriched, "orders_enriched")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person at their latest address (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.customer_dimension, "gold", "customer_dimension")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with package volume (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.product_dimension, "gold", "product_dimension")


def seller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with zip coordinates (stored)."""
    ctx = JobContext(spark, data_dir)
    return ctx.lake.store(ctx.seller_dimension, "gold", "seller_dimension")


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact, one row per order row (stored partitioned by purchase day)."""
    ctx = JobContext(spark, data_dir)
    return store_facts(ctx).select(*marts.FACT_COLUMNS)


FACT_LAYOUT = {"partition_by": ["purchase_date"], "sort_within": ["status", "customer_unique_id"], "find_by": ["customer_unique_id"]}


def with_purchase_date(facts: DataFrame) -> DataFrame:
    """The fact with its partition key: the UTC calendar date of the purchase."""
    return facts.withColumn("purchase_date", F.to_date("purchased_at"))


def store_facts(ctx: JobContext) -> DataFrame:
    """Store the fact the way the warehouse keeps it and return the stored table.

    Partitioned by purchase day (rows without a purchase time share one NULL
    partition) and sorted by status then person within each day, so filters
    on the day prune partitions and filters on status or person skip row
    groups; Bloom filters tell which of them can hold a person.
    """
    return ctx.lake.store(with_purchase_date(ctx.facts), "gold", "order_facts", **FACT_LAYOUT)


def partitioned_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact partitioned by purchase day, sorted by status then person, and read it back."""
    return store_facts(JobContext(spark, data_dir))


def person_orders(spark: SparkSession, data_dir: str, person: str) -> DataFrame:
    """All stored fact rows of one ``customer_unique_id``, compared exactly; none if the id doesn't occur.

    Reads the fact as :func:`order_facts` last stored it and fails if it never has. Row groups
    that can't hold the person are skipped.
    """
    prepare(spark)
    facts = Lake.for_input(spark, data_dir).latest("gold", "order_facts")
    if facts is None:
        raise ValueError(f"no stored order fact for {data_dir}: run order_facts first")
    return facts.where(F.col("customer_unique_id") == person).select(*marts.FACT_COLUMNS)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every model from bronze and report the row count of each.

    The eight cleaned tables are stored first and the later models read the
    stored copies, so each bronze table is scanned once; the fact is stored
    partitioned by purchase day and sorted by status then person.
    """
    from bazaar.plans import silver

    ctx = JobContext(spark, data_dir)
    lake, b = ctx.lake, ctx.bronze
    counts: list[tuple[str, int]] = []

    def stored(df: DataFrame, layer: str, name: str, **layout) -> DataFrame:
        table, n = lake.store_counted(df, layer, name, **layout)
        counts.append((name, n))
        return table

    def view(df: DataFrame, name: str) -> DataFrame:
        v = lake.view(df, name)
        counts.append((name, count_rows(v)))
        return v

    customers = stored(silver.clean_customers(b.customers), "silver", "clean_customers")
    geolocation = stored(silver.clean_geolocation(b.geolocation), "silver", "clean_geolocation")
    orders = stored(silver.clean_orders(b.orders), "silver", "clean_orders")
    items = stored(silver.clean_order_items(b.order_items), "silver", "clean_order_items")
    payments = stored(silver.clean_payments(b.order_payments), "silver", "clean_payments")
    stored(silver.clean_reviews(b.order_reviews), "silver", "clean_reviews")
    products = stored(silver.clean_products(b.products), "silver", "clean_products")
    sellers = stored(silver.clean_sellers(b.sellers), "silver", "clean_sellers")

    locations = view(marts.customer_locations(customers, geolocation), "customer_locations")
    view(marts.items_with_products(items, products), "items_with_products")
    view(marts.payments_per_order(payments), "payments_per_order")
    view(marts.orders_enriched(orders, locations), "orders_enriched")

    stored(marts.customer_dimension(customers, b.orders, geolocation), "gold", "customer_dimension")
    stored(marts.product_dimension(products), "gold", "product_dimension")
    stored(marts.seller_dimension(sellers, geolocation), "gold", "seller_dimension")
    facts = marts.order_facts(orders, customers, items, payments)
    stored(with_purchase_date(facts), "gold", "order_facts", **FACT_LAYOUT)
    return spark.createDataFrame(counts, "model string, row_count bigint")


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each person's address records, merged into the stored table.

    The first run stores the history; later runs derive the versions again
    and merge them in (new versions appended, previous current versions
    closed, unchanged persons untouched). The merged history becomes a new
    version of the table: a run that stops half-way leaves the one before in place.
    """
    from bazaar.plans.customers import address_versions
    from bazaar.plans.incremental import merge_address_history

    ctx = JobContext(spark, data_dir)
    current = address_versions(ctx.customers, ctx.bronze.orders)
    merged = merge_address_history(ctx.lake.latest("gold", "customer_address_history"), current)
    return ctx.lake.store(merged, "gold", "customer_address_history")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the four intermediate results as lasting catalog views, and count their rows in another session.

    The cleaned tables that they read are stored first. Running it again replaces both.
    """
    ctx = JobContext(spark, data_dir)
    tables = {"clean_customers": ctx.customers, "clean_geolocation": ctx.geolocation, "clean_orders": ctx.orders, "clean_order_items": ctx.items, "clean_payments": ctx.payments, "clean_products": ctx.products}
    for name, table in tables.items():
        ctx.lake.store(table, "silver", name)
    published = {name: ctx.lake.publish(name, query) for name, query in views.VIEWS.items()}
    reader = prepare(spark.newSession())
    counts = [(name, count_rows(reader.table(view))) for name, view in published.items()]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
