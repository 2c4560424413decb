"""The operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.decontaminate import benchmark_matches
from bazaar.llm.divergence import source_divergence
from bazaar.llm.infilling import fill_in_middle, restored
from bazaar.llm.language import identify_languages, learn_languages
from bazaar.llm.licenses import license_notices
from bazaar.llm.mixing import mix_sources
from bazaar.llm.near_copies import near_copies
from bazaar.llm.neighbours import nearest_vectors
from bazaar.llm.passages import remove_repeated_passages
from bazaar.llm.quality import learn_quality, score_quality
from bazaar.llm.repeats import remove_repeats
from bazaar.llm.scoring import score_documents
from bazaar.llm.shards import assign_shards


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_copies(_table(spark, folder, "documents"), shingle_words=4)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt to eight shards, with the places they take if a ninth is added."""
    return assign_shards(_table(spark, folder, "documents"), shards=8)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per document for a mix half as large again, sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.drop("text_hash")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a licence notice, with the licence."""
    return license_notices(_table(spark, folder, "documents"))


def _remainder(column: str, divisor: int) -> Column:
    """Deals ids to folds: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False)))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False)))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs.where("not held_out"), labels)
    scored = score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words they share with benchmark items in runs of ten or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, _table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again anywhere."""
    found = remove_repeats(_table(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a language model of six sevenths of them."""
    docs = _table(spark, folder, "documents").withColumn("trains", F.coalesce(_remainder("doc_id", 7) != 2, F.lit(True)))
    scored = score_documents(docs, "trains")
    return scored.withColumn("held_out", ~F.col("trains")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, and the text rebuilt from it."""
    made = fill_in_middle(_table(spark, folder, "documents"), percent=90, suffix_first_percent=20, seed=1)
    rebuilt = restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence(_table(spark, folder, "documents"), least_docs=3, top_terms=200)


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier document has."""
    found = remove_repeated_passages(_table(spark, folder, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
