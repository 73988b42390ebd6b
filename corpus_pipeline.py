"""From raw documents to packed training sequences, one written stage after the other.

Ids may be NULL or shared: stages tell documents apart by id and text together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import decontaminate, jaccard_join, language_id, packing, queries, substring_dedup
from martflow.session import new_work_dir


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` that only rows of equal id and text share."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents whose ``lang`` is missing; those without any letter go.

    Languages given by the source stay as they are. Where no document names its
    language there is nothing to learn from, and all ``lang`` stay NULL.
    """
    network = language_id.learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs, network, into="found_language")
    return (
        found.where(F.col("found_language.lang_pred") != language_id.UNKNOWN)
        .withColumn("lang", F.coalesce("lang", "found_language.lang_pred"))
        .select(docs.columns)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Documents without an id come last, and rows of equal id and text count as one.
    """
    linked = jaccard_join.link_similar(keyed(docs), id_col="row_key")
    groups = linked.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("component_id"))
    ids = keyed(docs).groupBy("row_key").agg(F.min("doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return keyed(docs).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that documents repeat; documents of which nothing is left go.

    No two rows may have equal id and text, as ``one_of_each_group`` leaves them.
    """
    kept = substring_dedup.remove_repeats(keyed(docs), id_col="row_key").where("n_words = 0 or n_removed < n_words")
    text = kept.select(F.col("doc_id").alias("row_key"), F.col("kept_text").alias("text"))
    joined = keyed(docs).drop("text").join(text, "row_key")
    return joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, but for items so short that prose holds them by chance."""
    found = decontaminate.find_items(keyed(docs), queries.table(spark, sf_dir, "benchmark"), id_col="row_key")
    leaks = found.where(F.col("item_words") >= decontaminate.SHORTEST).select(F.col("doc_id").alias("row_key")).distinct()
    return keyed(docs).join(leaks, "row_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_repeats", without_repeats),
    ("without_benchmark", without_benchmark),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written and read back before the next."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
