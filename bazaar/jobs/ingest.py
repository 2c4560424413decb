"""Ingest jobs: landing CSV lines to typed bronze tables, with a quarantine.

:func:`load_all` is the restartable all-table load. For each table it writes
the typed rows (declared schema only) to ``bronze/<table>`` and the dropped
lines to ``quarantine/<table>``, registers the bronze folder as a catalog
table, and finally writes a small commit marker with the counts. The lines are
read and parsed once for all tables; the parsed rows wait in a staging folder,
split by table, until each table has taken its own. A run has a
``run_id``; calling :func:`load_all` again with the same id resumes it: tables
whose marker carries that id are skipped, every other table is rewritten in
full, to a new folder, whatever the interrupted run left.

Counts come from :class:`pyspark.sql.Observation` on the writes themselves,
so no table is scanned twice just to count it.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar import session as bsession
from bazaar.plans import order_exports
from bazaar.sources import landing
from bazaar.sources.catalog import Lake, complete_folders, path_exists, read_text, remove_folder, version_path, write_parquet, write_text
from bazaar.sources.records import join_records
from bazaar.sources.schemas import TABLE_NAMES, bronze_schema

COUNT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("data_lines", LongType()),
        StructField("rows_kept", LongType()),
        StructField("rows_rejected", LongType()),
    ]
)


def landing_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/landing_lines.parquet"


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(landing_path(data_dir))


def landing_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """The landing tables with lines of ``table``: the shared one, and ``landing_<table>`` where there is one."""
    own = f"{data_dir.rstrip('/')}/landing_{table}.parquet"
    return [landing_path(data_dir), *([own] if path_exists(spark, own) else [])]


def _marker_path(lake: Lake, table: str) -> str:
    return f"{lake.root}/bronze/_commits/{table}.json"


def stage_lines(lines: DataFrame, folder: str, tables: tuple[str, ...]) -> DataFrame:
    """Parse the lines of ``tables`` once into ``folder``, split by table and by kept or rejected."""
    parsed = landing.parse_lines(lines, tables).withColumn("kept", F.col("reason").isNull())
    parsed = parsed.withColumn("line", F.when(~F.col("kept"), F.col("line")))
    parsed.write.partitionBy("table_name", "kept").parquet(folder)
    return lines.sparkSession.read.schema(parsed.schema).parquet(folder)


def load_table(staged: DataFrame, lake: Lake, table: str, run_id: str) -> tuple[int, int]:
    """Write bronze and quarantine output of one table from its staged rows; return (kept, rejected)."""
    _, n_kept = lake.store_counted(landing.typed_rows(staged.where("kept"), table), "bronze", table)
    rejected = staged.where((F.col("table_name") == table) & ~F.col("kept")).select(*landing.LINE_COLUMNS, "table_name", "reason", F.col("line").alias("record"))
    _, n_rej = lake.store_counted(rejected, "quarantine", table)
    marker = {"run_id": run_id, "table": table, "rows_kept": n_kept, "rows_rejected": n_rej}
    write_text(lake.spark, _marker_path(lake, table), json.dumps(marker))
    return n_kept, n_rej


def committed(lake: Lake, table: str, run_id: str) -> dict | None:
    """The commit marker of ``table`` if it was written by run ``run_id``."""
    text = read_text(lake.spark, _marker_path(lake, table))
    if not text:
        return None
    marker = json.loads(text)
    return marker if marker.get("run_id") == run_id else None


def load_all(
    lines: DataFrame,
    lake: Lake,
    *,
    run_id: str | None = None,
    tables: tuple[str, ...] = TABLE_NAMES,
    parallelism: int = 4,
) -> DataFrame:
    """Load every table of ``tables``; resume run ``run_id`` if it was interrupted.

    Returns one row per table: ``table_name, data_lines, rows_kept,
    rows_rejected``. The independent table loads are submitted as concurrent
    Spark jobs so small tables do not leave the cluster idle.
    """
    for t in tables:
        bronze_schema(t)
    run_id = run_id or uuid.uuid4().hex
    found = {t: committed(lake, t, run_id) for t in tables}
    counts = {t: (marker["rows_kept"], marker["rows_rejected"]) for t, marker in found.items() if marker}
    open_tables = tuple(t for t in tables if t not in counts)
    if open_tables:
        folder = version_path(lake.path("staging", "lines"))
        staged = stage_lines(lines, folder, open_tables)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            loaded = pool.map(lambda t: load_table(staged, lake, t, run_id), open_tables)
            counts |= dict(zip(open_tables, loaded))
        remove_folder(lake.spark, folder)
    rows = [(t, sum(counts[t]), *counts[t]) for t in tables]
    return lines.sparkSession.createDataFrame(rows, COUNT_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs over a data folder holding landing_lines.parquet


def ingest_table(spark: SparkSession, data_dir: str, table: str = "orders") -> DataFrame:
    """Typed rows of one table with their line ids; also stores the bronze table.

    An unknown table name raises ``ValueError`` before anything is read.
    """
    bronze_schema(table)
    bsession.prepare(spark)
    lake = Lake.for_input(spark, data_dir)
    lines = spark.read.parquet(*landing_paths(spark, data_dir, table))
    rows = landing.ingest_table(lines, table)
    columns = [f.name for f in bronze_schema(table).fields]
    lake.store(rows.select(*columns), "bronze", table)
    return rows


def ingest_multiline(spark: SparkSession, data_dir: str, table: str = "order_reviews") -> DataFrame:
    """Typed rows of one table, with records whose quoted text runs over several lines; also stores the bronze table."""
    bronze_schema(table)
    bsession.prepare(spark)
    lake = Lake.for_input(spark, data_dir)
    columns = [f.name for f in bronze_schema(table).fields]
    parsed = landing.parse_table_lines(join_records(read_landing(spark, data_dir), table), table, carry=("line_count",))
    rows = parsed.where("reason is null").select(*landing.LINE_COLUMNS, "line_count", *columns)
    lake.store(rows.select(*columns), "bronze", table)
    return rows


def _order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    bsession.prepare(spark)
    return landing.ingest_table(spark.read.parquet(*landing_paths(spark, data_dir, "orders")), "orders")


def merge_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order exports at hand into the stored current orders: one row per order, the latest export winning.

    Exports may come late, again, or a few at a time: the table ends up the same.
    """
    rows = _order_exports(spark, data_dir)
    lake = Lake.for_input(spark, data_dir)
    state = order_exports.merge_exports(lake.latest("silver", "current_orders"), rows)
    return order_exports.current_orders(lake.store(state, "silver", "current_orders"))


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each order from one export to the next, for systems that follow the changes."""
    return order_exports.order_changes(_order_exports(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped landing line of all eight tables, stored as the quarantine table."""
    bsession.prepare(spark)
    lake = Lake.for_input(spark, data_dir)
    lines = read_landing(spark, data_dir)
    return lake.store(landing.rejected_rows(lines), "quarantine", "rejected_rows")


def load_csv_exports(spark: SparkSession, path: str, table: str, output: str) -> DataFrame:
    """Load the CSV export files of one table into typed Parquet in ``output``, by the rules of :func:`ingest_table`.

    ``path`` is a file, a folder or a pattern. Every load writes a folder of its own in ``output``; the
    newest one holds the table, and :func:`read_loaded` finds it. An unknown table name fails before anything is read.
    """
    columns = [f.name for f in bronze_schema(table).fields]
    bsession.prepare(spark)
    rows = landing.ingest_table(landing.export_lines(spark, path, table), table).select(*columns)
    write_parquet(rows, version_path(output))
    return read_loaded(spark, table, output)


def read_loaded(spark: SparkSession, table: str, output: str) -> DataFrame:
    """The rows of the latest finished load into ``output``."""
    return spark.read.schema(bronze_schema(table)).parquet(complete_folders(spark, output)[-1])


def ingest_csv(spark: SparkSession, data_dir: str, table: str = "orders") -> DataFrame:
    """Load the CSV export files of one table, ``<data_dir>/<table>/*.csv``, and store kept rows and rejects."""
    bronze_schema(table)
    bsession.prepare(spark)
    lake = Lake.for_input(spark, data_dir)
    kept, rejected = landing.read_csv_exports(spark, f"{data_dir.rstrip('/')}/{table}", table)
    lake.store(rejected, "quarantine", table)
    return lake.store(kept, "bronze", table)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables to bronze, register them, and report row counts."""
    bsession.prepare(spark)
    lake = Lake.for_input(spark, data_dir)
    return load_all(read_landing(spark, data_dir), lake)
