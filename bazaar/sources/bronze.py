"""Readers for the typed bronze tables.

A bronze folder holds one Parquet table per export, named ``bronze_<table>``.
Parquet files written without a zone load as ``timestamp_ntz``; the reader
casts them to session timestamps (UTC), projects the declared columns in
declared order, and leaves everything else to Catalyst: a job that uses two
columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.schemas import bronze_schema


def bronze_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/bronze_{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto the declared schema of ``name``, casting types."""
    schema = bronze_schema(name)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``bronze_<name>`` from ``folder`` with the declared schema."""
    return conform(spark.read.parquet(bronze_path(folder, name)), name)


class Bronze:
    """The eight bronze tables of one folder, read lazily on attribute access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_bronze(self.spark, self.folder, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")
