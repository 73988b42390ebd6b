"""Ready-made jobs over a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``.

Each takes the session and the folder and runs one operator, with production
parameters, over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import (
    chat,
    decontaminate,
    language_id,
    license_scan,
    line_quality,
    packing,
    quality_rules,
    substring_dedup,
    token_alignment,
    warc,
)
from martflow.llm.learning import held_out
from martflow.session import new_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rule_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the rule table keeps, with the counts behind the verdict."""
    return quality_rules.apply_rules(table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = table(spark, root, "documents")
    found = language_id.identify(documents, language_id.learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones."""
    documents = table(spark, root, "documents")
    field = line_quality.learn_quality(documents, table(spark, root, "labels"))
    return line_quality.score_quality(documents, field).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 35-word passages that the corpus repeats."""
    return substring_dedup.remove_repeats(table(spark, root, "documents")).drop("kept_text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2,048."""
    return packing.pack(table(spark, root, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or edited."""
    return decontaminate.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives written to the shared folder."""
    path = new_work_dir(spark, "warc")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation as read back from its training sequence."""
    return chat.read_chats(chat.format_chats(conversations, tokenizer_path()), tokenizer_path())


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and which tokens go together."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(table(spark, root, "documents"), tokenizer_path(), pieces)
