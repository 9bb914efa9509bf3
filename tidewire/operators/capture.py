"""Capture lines as frames: per-line classification, per-file counters and
envelopes chosen by earliest receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.operators import metrics
from tidewire.operators.classify import classify
from tidewire.operators.dedup import keep_first
from tidewire.operators.envelopes import envelopes, is_landable
from tidewire.schemas import ENVELOPE_COLUMNS

BYTE_ORDER_MARK = "\ufeff"


def line_text(line: F.Column, line_no: F.Column) -> F.Column:
    """The frame text of a line: one trailing carriage return removed, and on
    line 1 a leading byte-order mark; nothing else is altered."""
    text = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify capture lines; ``received_at`` is the file's modification time."""
    framed = lines.select(
        "path", "line_no", F.col("modified_at").alias("received_at"),
        line_text(F.col("line"), F.col("line_no")).alias("value"),
    )
    return classify(framed)


def line_statuses(classified: DataFrame) -> DataFrame:
    return classified.select("path", "line_no", "received_at", "stream", "stream_type", "status", "errors")


def file_counters(classified: DataFrame) -> DataFrame:
    """The ingestion counters of each file."""
    return classified.groupBy("path").agg(*metrics.counter_aggs())


def capture_envelopes(classified: DataFrame, schema_version: str = V.DEFAULT_SCHEMA_VERSION,
                      source: str = V.DEFAULT_SOURCE) -> DataFrame:
    """One landable envelope per event id: earliest receipt, then lowest path,
    then lowest line number."""
    env = envelopes(classified, schema_version, source, keep=("path", "line_no"))
    kept = keep_first(env, "event_id", ["ingested_at", "path", "line_no"])
    return kept.filter(is_landable()).select(*ENVELOPE_COLUMNS)


def capture_rejects(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reasons, raw text and receipt hour."""
    return classified.filter(F.col("status") != "accepted").select(
        "path", "line_no", "received_at", "stream", "status", "errors", F.col("value").alias("raw"),
        V.hour_key(F.col("received_at")).alias("ingest_hour"),
    )
