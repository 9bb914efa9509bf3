"""The text operators over the tables of a data folder, one function per job."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.bpe import decode, encode
from tidewire.llm.collocations import collocations
from tidewire.llm.containment import contained_items
from tidewire.llm.html_text import extract_main_text
from tidewire.llm.language import identify_languages, train_language_model
from tidewire.llm.line_dedup import drop_repeated_lines
from tidewire.llm.mixing import mix_sources
from tidewire.llm.near_duplicates import near_duplicates
from tidewire.llm.quality import judge_quality
from tidewire.llm.samples import bounded_sample, held_out
from tidewire.llm.suffix_dedup import drop_repeated_strings
from tidewire.llm.token_alignment import align_tokens
from tidewire.llm.toxicity import TRAINING_ROWS, score_toxicity, train_toxicity_model
from tidewire.llm.urls import judge_urls
from tidewire.sources.tables import table_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-copies in ``documents`` and keep one of each group."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that several ``documents`` share, keeping one copy."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all long strings that occur more than once in ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``benchmark`` items inside ``documents``."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return contained_items(docs, items)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of ``documents`` by weighted heuristic rules."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``documents`` to token ids and decode them again."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    counted = encode(docs).select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(
        F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return decode(counted).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of ``documents`` with a model learned from three
    quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out("doc_id", 4, 2))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model, with_spans=False).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of ``documents`` with a model learned from the
    labelled ones among two thirds of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out("doc_id", 3, 1))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").filter("toxic IS NOT NULL")
    chosen = bounded_sample(labels.filter(~held_out("doc_id", 3, 1)), "doc_id", TRAINING_ROWS)
    model = train_toxicity_model(docs.join(F.broadcast(chosen), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the urls of ``pages``."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of ``pages``."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens that two tokenizers make of ``documents``."""
    documents, _ = align_tokens(spark.read.parquet(table_path(data_dir, "documents")))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of ``documents``, by language."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of ``documents``, which weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source")
    names = sorted((row.source for row in docs.select("source").distinct().collect()), key=lambda name: (name is None, name or ""))
    documents, _ = mix_sources(docs, dict(zip(names, cycle((5, 2, 1)))))
    return documents.select("doc_id", "size", "source_size", "target", "taken")
