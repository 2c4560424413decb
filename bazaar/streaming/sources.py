"""Stream sources over Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder (or glob) for new files. A table stored as a
    single Parquet file is turned into a one-file glob, so the same job runs
    over a folder that keeps receiving files and over a single export.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local) and not any(ch in path for ch in "*?["):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of the Parquet files under ``path`` as an unbounded stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
