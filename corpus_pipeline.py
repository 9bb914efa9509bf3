"""Turns a table of raw documents into token ids ready for training.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.bpe import decode, encode
from tidewire.llm.containment import contained_items
from tidewire.llm.language import UNKNOWN, identify_languages, train_language_model
from tidewire.llm.line_dedup import drop_repeated_lines
from tidewire.llm.near_duplicates import near_duplicates
from tidewire.session import materialize
from tidewire.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letter; fill in missing ``lang``.  Where
    no document has a ``lang`` to learn from, it stays null."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.select(*COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs.select(*COLUMNS), model, with_spans=False)
    return judged.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents share in one of them only."""
    return drop_repeated_lines(docs.select(*COLUMNS)).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    copies = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    found = materialize(contained_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again."""
    decoded = decode(encode(docs.select(*COLUMNS)))
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
