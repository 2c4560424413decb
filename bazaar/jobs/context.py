"""What every job needs: a UTC session, the bronze tables and a lake."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar import session as bsession
from bazaar.plans import marts, silver
from bazaar.sources.bronze import Bronze
from bazaar.sources.catalog import Lake


@dataclass
class JobContext:
    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        bsession.prepare(self.spark)
        self.bronze = Bronze(self.spark, self.data_dir)
        self.lake = Lake.for_input(self.spark, self.data_dir)

    # Cleaned tables, computed lazily from bronze (not stored).
    @cached_property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.bronze.customers)

    @cached_property
    def geolocation(self) -> DataFrame:
        return silver.clean_geolocation(self.bronze.geolocation)

    @cached_property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self.bronze.orders)

    @cached_property
    def items(self) -> DataFrame:
        return silver.clean_order_items(self.bronze.order_items)

    @cached_property
    def payments(self) -> DataFrame:
        return silver.clean_payments(self.bronze.order_payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return silver.clean_reviews(self.bronze.order_reviews)

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.bronze.products)

    @cached_property
    def sellers(self) -> DataFrame:
        return silver.clean_sellers(self.bronze.sellers)

    # Intermediate results, lazily composed.
    @cached_property
    def locations(self) -> DataFrame:
        return marts.customer_locations(self.customers, self.geolocation)

    @cached_property
    def items_with_products(self) -> DataFrame:
        return marts.items_with_products(self.items, self.products)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return marts.orders_enriched(self.orders, self.locations)

    @cached_property
    def facts(self) -> DataFrame:
        return marts.order_facts(self.orders, self.customers, self.items, self.payments)

    @cached_property
    def facts_checkpoint(self) -> DataFrame:
        """The fact materialised once in the cluster's checkpoint folder.

        Reports that scan the fact several times (or iterate over it) read
        this copy instead of recomputing the joins, and its lineage is cut.
        """
        bsession.checkpoint_dir(self.spark)
        return self.facts.checkpoint(eager=True)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return marts.customer_dimension(self.customers, self.bronze.orders, self.geolocation)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return marts.product_dimension(self.products)

    @cached_property
    def seller_dimension(self) -> DataFrame:
        return marts.seller_dimension(self.sellers, self.geolocation)
