"""Sources, de-duplication of stored copies and query running helpers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.schemas import FRAMES
from tidewire.session import prepare
from tidewire.sinks.json_lines import HOUR_COLUMN


@dataclass
class StreamReport:
    """What a streaming run wrote and what it dropped as late."""
    output_paths: list[str]
    checkpoints: list[str]
    rows_dropped_late: dict[str, int] = field(default_factory=dict)
    batches: int = 0  # micro-batches that read input rows


#: Parquet bytes that one micro-batch reads of a backlog.
BATCH_BYTES = 256 << 20
#: Files that one micro-batch writes for an hour, at most.
HOUR_WRITERS = 4


def frame_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames arriving as Parquet files, oldest file first, ``max_files_per_trigger``
    files per micro-batch.  Without it a micro-batch takes ``BATCH_BYTES``: each one is
    planned anew, which for a backlog of small files costs more than reading them.
    ``source`` is a folder of files or one file."""
    prepare(spark)
    # Keys seen so far can outgrow memory, so their store keeps them on disk.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # A pattern, since the file source takes a plain path for a folder only.
    source = source.rstrip("/")
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    frames = spark.readStream.schema(FRAMES).option(*limit).parquet(f"{source[:-1]}[{source[-1]}]")
    # A batch may be a single file with a single row group, which one core would read and classify
    # alone.  Frames are dealt out by the event number in their text, so copies of an event stay in order.
    number = F.regexp_extract("value", '"(?:a|u|agg_trade_id|update_id)" *: *"?([0-9]+)', 1)
    return frames.repartition(2 * spark.sparkContext.defaultParallelism, F.when(number != "", number).otherwise(F.col("value")))


def distinct_seq(df: DataFrame) -> DataFrame:
    """Drop stored copies of a frame across micro-batches, whatever the order in
    which they arrive.  Every seq stays in the state store."""
    return df.dropDuplicates(["seq"])


def gather_hours(df: DataFrame, key: str) -> DataFrame:
    """Bring the rows of an hour together before they are written by hour, in
    ``HOUR_WRITERS`` tasks by ``key``.  Otherwise every task of a micro-batch writes a
    small file for every hour that it meets."""
    return df.repartition(HOUR_COLUMN, F.pmod(F.xxhash64(key), F.lit(HOUR_WRITERS)))


def run(query: StreamingQuery, report: StreamReport, name: str) -> None:
    """Wait for an ``availableNow`` query and add its progress to ``report``.

    A query keeps its latest progress entries only, so they are gathered while
    it runs."""
    entries = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        entries.update((progress["batchId"], progress) for progress in query.recentProgress)
    if query.exception() is not None:
        raise query.exception()
    dropped = 0
    for progress in entries.values():
        if progress.get("numInputRows", 0):
            report.batches += 1
        for op in progress.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    report.rows_dropped_late[name] = report.rows_dropped_late.get(name, 0) + dropped
