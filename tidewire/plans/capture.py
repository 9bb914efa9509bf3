"""Jobs over captured JSON Lines files below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions import values as V
from tidewire.operators import capture
from tidewire.plans.landing import DEFAULT_PREFIX
from tidewire.schemas import ENVELOPE
from tidewire.session import materialize, work_dir
from tidewire.sinks.json_lines import read_hourly, write_hourly
from tidewire.sources.capture_files import read_capture_files
from tidewire.sources.tables import spread


def capture_file_frames(spark: SparkSession, capture_root: str) -> DataFrame:
    """Every line of every capture file, classified as a frame."""
    return capture.line_statuses(capture.classify_lines(spread(read_capture_files(spark, capture_root))))


def capture_file_ingest(spark: SparkSession, capture_root: str) -> DataFrame:
    """Ingestion counters per capture file."""
    return capture.file_counters(capture.classify_lines(spread(read_capture_files(spark, capture_root))))


def capture_event_landing(spark: SparkSession, capture_root: str, base_dir: str | None = None,
                          rejected_dir: str | None = None, prefix: str = DEFAULT_PREFIX,
                          schema_version: str = V.DEFAULT_SCHEMA_VERSION,
                          source: str = V.DEFAULT_SOURCE) -> DataFrame:
    """Land deduplicated envelopes from capture files as hourly JSON Lines and
    set rejected lines aside; returns the landed records."""
    base_dir = base_dir or work_dir(spark, "capture-landing")
    rejected_dir = rejected_dir or f"{base_dir.rstrip('/')}/rejected"
    classified = materialize(capture.classify_lines(spread(read_capture_files(spark, capture_root))))
    events_path = f"{base_dir.rstrip('/')}/{prefix}"
    write_hourly(capture.capture_envelopes(classified, schema_version, source), events_path)
    write_hourly(capture.capture_rejects(classified), rejected_dir)
    return read_hourly(spark, events_path, ENVELOPE)
