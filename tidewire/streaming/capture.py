"""Streaming ingestion of capture files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import capture
from tidewire.session import prepare, work_dir
from tidewire.sources.capture_files import capture_lines, number_lines
from tidewire.streaming.common import StreamReport, run

COUNTER_COLUMNS = ["path", "received", "processed", "agg_trades", "book_tickers", "failed", "undecodable"]


def capture_ingest_stream(spark: SparkSession, capture_root: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int = 100) -> StreamReport:
    """Per-file counters of new capture files, in modification-time order.

    All splits of a file are read in one micro-batch, so its counters need no
    state across batches: each batch aggregates its own files and writes them
    to ``out_dir/batch_id=N`` (rewritten if the batch is replayed).  The file
    source's checkpoint records which files were taken, so a restart counts
    every file once.
    """
    prepare(spark)
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = capture_lines(reader, capture_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = capture.file_counters(capture.classify_lines(number_lines(batch)))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    query = (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    report = StreamReport([out_dir], [checkpoint])
    run(query, report, "capture")
    return report


def stream_capture_ingest(spark: SparkSession, capture_root: str) -> DataFrame:
    """Stream every capture file below ``capture_root``; return per-file counters."""
    base = work_dir(spark, "stream-capture")
    capture_ingest_stream(spark, capture_root, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*COUNTER_COLUMNS)
