"""From raw documents to a sharded training mix.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
the columns it was given; the last one adds the shards. :func:`run` writes the
result of every stage as Parquet and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.components import stored
from bazaar.llm.decontaminate import benchmark_matches
from bazaar.llm.language import UNDETERMINED, identify_languages, learn_languages
from bazaar.llm.mixing import mix_sources
from bazaar.llm.near_copies import near_copies
from bazaar.llm.shards import assign_shards
from bazaar.session import checkpoint_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that the stages read. A stage never sees the others under their own names.
READ = ("doc_id", "text", "lang", "source")


def returning_columns(stage: Stage) -> Stage:
    """The stage with every column handed back as it came, even one named like a result of an operator."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [name if name in READ else f"_column_{k}" for k, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).toDF(*docs.columns)

    return apart


@returning_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without letters go."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


@returning_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; documents without id all stay."""
    kept = stored(near_copies(docs, shingle_words=5).where("kept").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows")))
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    repeated = kept.where("_rows > 1 and _id is not null")
    if repeated.isEmpty():
        return docs.join(kept, same_id, "left_semi")
    # Rows that share the id of a kept document are copies of it.
    single = docs.join(kept.where("_rows = 1 or _id is null"), same_id, "left_semi")
    return single.unionAll(docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id"]))


@returning_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item; null and wordless texts share none."""
    found = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("n_hit = 0").select(*docs.columns)


@returning_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's share of the mix asks for, up to twice.

    Rows without source form a source of their own, and equal rows get equal copies.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).agg(F.max("copies").alias("_copies"))
    chosen = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and place of every document of the mix; copies of one id share a shard, rows without id go by their text."""
    return assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_by_source),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what they write stays in the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        path = f"{written}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
