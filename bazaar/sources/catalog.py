"""Stored tables, views and catalog registration.

A :class:`Lake` is a root folder with one sub folder per layer (``bronze``,
``silver``, ``gold``, ``quarantine``). Tables are plain Parquet folders,
registered in the session catalog as external tables named
``<prefix><layer>.<name>``; views are session views named
``<prefix><name>``. Every write goes to a new folder, and the catalog entry
then moves to it: jobs that store the same table side by side don't disturb
each other, and a frame returned earlier can still be read. Folders of earlier
writes stay until the lake's owner removes them.
"""

from __future__ import annotations

import threading
import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar import session as bsession

_catalog_changes = threading.Lock()


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def version_path(folder: str) -> str:
    """A new folder in ``folder``. Names follow the order of time, so the newest version can be told by them alone."""
    return f"{folder.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` that hold a finished write, by name."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())
    return [f"{path}/{name}" for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run, such as a staging folder."""
    fs, jpath = _jvm_path(spark, path)
    fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the Hadoop file system (overwrites)."""
    fs, jpath = _jvm_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def register_table(spark: SparkSession, table: str, path: str, partitioned: bool = False) -> None:
    """Expose a Parquet folder as a catalog table, in place of an existing entry.

    The tables are external, so the files of a replaced entry stay. Partitioned tables have their
    partitions recovered into the catalog, so later reads use the catalog's
    partition list instead of listing the folders.
    """
    database = table.split(".")[0] if "." in table else None
    with _catalog_changes:
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        if partitioned:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def count_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    find_by: Sequence[str] = (),
    mode: str = "overwrite",
    observation: Observation | None = None,
    replace_partitions_only: bool = False,
    compression: str | None = None,
) -> None:
    """Write ``df`` as Parquet, optionally partitioned and sorted within files.

    For a partitioned write the rows are brought together by partition, and adaptive execution
    spreads a large one over several tasks by its measured size; each task writes
    files sorted by ``sort_within``. With ``replace_partitions_only`` an overwrite
    replaces just the partitions the rows belong to. Columns in ``find_by`` get Bloom filters, so that a search for
    one value skips the row groups without it.
    """
    if partition_by:
        keys = [*partition_by, *sort_within]
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*keys)
    elif sort_within:
        df = df.sortWithinPartitions(*sort_within)
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("n"))
    writer = df.write.mode(mode).format("parquet")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if find_by:
        # Filters sized by the values they hold; the default is a megabyte each.
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if replace_partitions_only:
        # Overwrite only the partitions present in ``df``; others stay as they are.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


class Lake:
    """Layered table storage under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_input(cls, spark: SparkSession, input_folder: str) -> "Lake":
        """A lake of its own for one input folder, under the session's lake root."""
        return cls(spark, bsession.lake_root(spark, input_folder), prefix=bsession.scope_key(input_folder) + "_")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"

    def view_name(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def store(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        find_by: Sequence[str] = (),
        observation: Observation | None = None,
    ) -> DataFrame:
        """Replace table ``layer.name`` with ``df`` and return the rows as stored."""
        path = version_path(self.path(layer, name))
        write_parquet(df, path, partition_by=partition_by, sort_within=sort_within, find_by=find_by, observation=observation)
        register_table(self.spark, self.table_name(layer, name), path, partitioned=bool(partition_by))
        columns = [c for c in df.columns if c not in partition_by] + list(partition_by)
        return self.spark.read.schema(StructType([df.schema[c] for c in columns])).parquet(path)

    def store_counted(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        find_by: Sequence[str] = (),
    ) -> tuple[DataFrame, int]:
        """Like :meth:`store`, also returning the number of rows written.

        The count is observed while writing, so the table is not read again.
        """
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        stored = self.store(df, layer, name, partition_by=partition_by, sort_within=sort_within, find_by=find_by, observation=obs)
        return stored, int(obs.get["n"])

    def latest(self, layer: str, name: str) -> DataFrame | None:
        """The newest finished version in storage, whatever this session's catalog knows; None if there is none."""
        versions = complete_folders(self.spark, self.path(layer, name))
        return self.spark.read.parquet(versions[-1]) if versions else None

    def publish(self, name: str, query: str) -> str:
        """Define or redefine a lasting catalog view; returns its full name.

        ``query`` names stored tables as ``{layer}.table``, for example ``{silver}.clean_orders``. The view
        looks them up whenever it is read, so it follows tables that are replaced.
        """
        view = f"{self.prefix}views.{name}"
        layers = {layer: f"{self.prefix}{layer}" for layer in ("bronze", "silver", "gold")}
        with _catalog_changes:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}views")
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query.format(**layers)}")
        return view

    def view(self, df: DataFrame, name: str) -> DataFrame:
        """Name ``df`` as a session view without storing rows."""
        view = self.view_name(name)
        df.createOrReplaceTempView(view)
        return self.spark.table(view)

    def read(self, layer: str, name: str) -> DataFrame:
        """The latest stored version of a table."""
        return self.spark.table(self.table_name(layer, name))
