"""Stable shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. When a
shard is appended, only the documents that move into it change their place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import stored
from bazaar.llm.text import mix

#: Rows that one task numbers within a shard, about.
BLOCK_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to ``shards`` - 1 of each 64-bit key."""
    state = mix(keys.astype(np.uint64))
    shard = np.zeros(len(keys), np.int64)
    jump = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = np.minimum((shard[moving] + 1) * step, shards).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shard and place of every row: ``id_column, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 length plus 1 (a null text has none),
    ``slot`` numbers the rows of a shard from 0 without gaps, ``grown_shard``
    is the shard if there were one more. Rows with equal ids share a shard; a
    row without id is placed by its text's CRC-32.
    """

    @F.pandas_udf("shard int, grown_shard int")
    def places(keys: pd.Series) -> pd.DataFrame:
        keys = keys.to_numpy().astype(np.int64).view(np.uint64)
        return pd.DataFrame({"shard": jump_hash(keys, shards).astype("int32"), "grown_shard": jump_hash(keys, shards + 1).astype("int32")})

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("crc"))
    rows = stored(rows.withColumn("place", places(F.coalesce("id", "crc"))).select("id", "size", "crc", "place.*"))
    blocks = rows.count() // BLOCK_ROWS + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "crc"), F.lit(blocks)))
    counts = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "crc", "size"))
    return (
        rows.withColumn("place", place)
        .join(offsets, ["shard", "block"])
        .select(
            F.col("id").alias(id_column),
            "size",
            F.col("crc").alias("text_crc32"),
            F.lit("key").alias("law"),
            "shard",
            (F.col("offset") + F.col("place") - 1).alias("slot"),
            "grown_shard",
        )
    )
