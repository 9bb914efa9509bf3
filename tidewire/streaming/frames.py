"""Streaming ingestion of frames: running counters, event de-duplication,
hourly landing of envelopes and of rejected frames."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.functions.durations import spark_interval
from tidewire.operators import metrics
from tidewire.operators.classify import classify
from tidewire.operators.envelopes import envelopes, is_landable
from tidewire.operators.guard import reject_future_trades
from tidewire.operators.typed import one_per_seq, rejected, with_event_fields
from tidewire.plans.landing import DEFAULT_PREFIX
from tidewire.schemas import ENVELOPE, ENVELOPE_COLUMNS, REJECT
from tidewire.session import materialize, work_dir
from tidewire.sinks.json_lines import HOUR_COLUMN, TIMESTAMP_FORMAT, read_hourly
from tidewire.sources.tables import table_path
from tidewire.streaming.common import StreamReport, distinct_seq, frame_stream, gather_hours, run

log = logging.getLogger(__name__)

ROUTED = ("aggTrade", "bookTicker")
DEDUP_COLUMNS = ["event_id", "seq", "event_type", "partition_key", "occurred_at",
                 "ingested_at", "payload", "ingest_hour"]


def running_counters(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = 1) -> StreamReport:
    """Keep ingestion totals across micro-batches; after every batch the
    complete totals row is written to ``out_dir/batch_id=N`` (rewritten if the
    batch is replayed after a failure, so a restart never double-counts).

    The state is a bitmap of the seqs seen per outcome, about a bit per frame, so
    a stored copy changes nothing, whenever it comes."""
    frames = classify(frame_stream(spark, source, max_files_per_trigger))
    seen = frames.groupBy(F.bitmap_bucket_number("seq").alias("bucket"), "status", "route").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("seqs"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = F.bitmap_count("seqs")
        totals = batch.agg(*[F.coalesce(F.sum(flag * counted), F.lit(0)).cast("bigint").alias(name) for name, flag in metrics.counter_flags().items()])
        totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    query = (seen.writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    report = StreamReport([out_dir], [checkpoint])
    run(query, report, "counters")
    return report


def latest_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals row of the latest completed batch."""
    rows = spark.read.parquet(out_dir)
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id").select(*metrics.COUNTER_COLUMNS)


def stream_ingest_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running ingestion totals over the frame table read as a stream."""
    base = work_dir(spark, "stream-counters")
    out_dir, checkpoint = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    running_counters(spark, table_path(data_dir, "frames"), out_dir, checkpoint, max_files_per_trigger)
    return latest_counters(spark, out_dir)


def heartbeat_stream(spark: SparkSession, source: str, log_dir: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> StreamReport:
    """Append the service's heartbeats to ``log_dir/heartbeats`` while frames
    arrive in seq order.

    Each batch goes on from the counters and the last seq that the batch before it
    left in ``log_dir/counters``, so neither a restart nor a replayed batch changes
    a heartbeat.  A frame at or below the last seq is a stored copy.
    """
    frames = with_event_fields(classify(frame_stream(spark, source, max_files_per_trigger)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = lambda name, number: f"{log_dir}/{name}/batch_id={number}"
        before = spark.read.parquet(folder("counters", batch_id - 1)).first().asDict() if batch_id else {}
        new = one_per_seq(batch) if before.get("last_seq") is None else one_per_seq(batch.filter(F.col("seq") > before["last_seq"]))
        new = materialize(new)
        metrics.heartbeats(new, before=before).write.mode("overwrite").parquet(folder("heartbeats", batch_id))
        counters = new.agg(*metrics.counter_aggs(), F.max("seq").alias("last_seq"))
        counters.select(*[(F.col(name) + before.get(name, 0)).alias(name) for name in metrics.COUNTER_COLUMNS],
                        F.coalesce("last_seq", F.lit(before.get("last_seq")).cast("bigint")).alias("last_seq")
                        ).write.mode("overwrite").parquet(folder("counters", batch_id))

    query = (frames.select("seq", "status", "route", "symbol", "dedup_key").writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    report = StreamReport([f"{log_dir}/heartbeats"], [checkpoint])
    run(query, report, "heartbeats")
    return report


def stream_ingest_heartbeats(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The heartbeat log of the frame table read as a stream."""
    base = work_dir(spark, "stream-heartbeats")
    log_dir = log_dir or f"{base}/log"
    heartbeat_stream(spark, table_path(data_dir, "frames"), log_dir, checkpoint or f"{base}/checkpoint", max_files_per_trigger)
    return spark.read.parquet(f"{log_dir}/heartbeats").drop("batch_id")


def deduplicated_events(frames: DataFrame, event_type: str, delay: str,
                        schema_version: str, source: str, max_ahead: str | None = None) -> DataFrame:
    """Envelopes of one event type, late copies dropped, one per event id.

    With ``max_ahead``, trades too far ahead of their receipt are left out
    before the watermark sees them.

    Trades use their trade time; every copy of a trade carries the same time,
    so once the watermark passes it a copy can only arrive late, and the id's
    state can be dropped (``dropDuplicatesWithinWatermark``).  Quotes have no
    time of their own and use their receipt time, which differs between
    copies, so their ids stay in state.  The two types run as separate queries
    so quote receipt times never make trades late.
    """
    env = envelopes(reject_future_trades(classify(frames), max_ahead), schema_version, source).filter(F.col("event_type") == event_type)
    env = env.withWatermark("occurred_at", spark_interval(delay))
    if event_type == "aggTrade":
        return env.dropDuplicatesWithinWatermark(["event_id"])
    return env.dropDuplicates(["event_id"])


def dedup_streams(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                  delay: str = "10 minutes", schema_version: str = V.DEFAULT_SCHEMA_VERSION,
                  source_name: str = V.DEFAULT_SOURCE, max_files_per_trigger: int | None = 1,
                  max_ahead: str | None = None) -> StreamReport:
    """Deduplicated envelopes as Parquet, one query and checkpoint per event type."""
    report = StreamReport([], [])
    for event_type in ROUTED:
        frames = frame_stream(spark, source, max_files_per_trigger)
        events = deduplicated_events(frames, event_type, delay, schema_version, source_name, max_ahead).select(*DEDUP_COLUMNS)
        path, cp = f"{out_dir}/{event_type}", f"{checkpoint_dir}/{event_type}"
        query = (events.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", cp).trigger(availableNow=True).start(path))
        report.output_paths.append(path)
        report.checkpoints.append(cp)
        run(query, report, event_type)
    log.info("rows dropped as late: %s", report.rows_dropped_late)
    return report


def stream_dedup_events(spark: SparkSession, data_dir: str, delay: str = "10 minutes",
                        schema_version: str = V.DEFAULT_SCHEMA_VERSION, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, max_ahead: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming replay-safe deduplication over the frame table read as a stream."""
    base = work_dir(spark, "stream-dedup")
    report = dedup_streams(spark, table_path(data_dir, "frames"), out_dir or f"{base}/out", checkpoint_dir or f"{base}/checkpoint",
                           delay, schema_version, max_files_per_trigger=max_files_per_trigger, max_ahead=max_ahead)
    parts = [spark.read.parquet(p) for p in report.output_paths]
    return parts[0].unionByName(parts[1]).select(*DEDUP_COLUMNS)


def hourly_landing_streams(spark: SparkSession, source: str, base_dir: str, checkpoint_dir: str,
                           prefix: str = DEFAULT_PREFIX, delay: str = "10 minutes",
                           schema_version: str = V.DEFAULT_SCHEMA_VERSION,
                           source_name: str = V.DEFAULT_SOURCE,
                           max_files_per_trigger: int | None = 1, max_ahead: str | None = None) -> StreamReport:
    """Land deduplicated, landable envelopes as hourly JSON Lines while frames
    arrive: ``base_dir/prefix/<event type>/ingest_hour=...``, one file sink and
    one checkpoint per event type."""
    report = StreamReport([], [])
    for event_type in ROUTED:
        frames = frame_stream(spark, source, max_files_per_trigger)
        events = deduplicated_events(frames, event_type, delay, schema_version, source_name, max_ahead)
        events = gather_hours(events.filter(is_landable()).select(*ENVELOPE_COLUMNS), "event_id")
        path, cp = f"{base_dir.rstrip('/')}/{prefix}/{event_type}", f"{checkpoint_dir}/{event_type}"
        query = (events.writeStream.format("json").outputMode("append")
                 .partitionBy(HOUR_COLUMN).option("timestampFormat", TIMESTAMP_FORMAT)
                 .option("checkpointLocation", cp).trigger(availableNow=True).start(path))
        report.output_paths.append(path)
        report.checkpoints.append(cp)
        run(query, report, event_type)
    log.info("rows dropped as late: %s", report.rows_dropped_late)
    return report


def read_landed_streams(spark: SparkSession, report: StreamReport) -> DataFrame:
    parts = [read_hourly(spark, p, ENVELOPE) for p in report.output_paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_hourly_landing(spark: SparkSession, data_dir: str, base_dir: str | None = None, prefix: str = DEFAULT_PREFIX,
                          schema_version: str = V.DEFAULT_SCHEMA_VERSION, source: str = V.DEFAULT_SOURCE,
                          delay: str = "10 minutes", checkpoint_dir: str | None = None,
                          max_ahead: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming landing job over the frame table read as a stream.  Run
    again with the same folders, it goes on where it stopped."""
    base = work_dir(spark, "stream-landing")
    report = hourly_landing_streams(spark, table_path(data_dir, "frames"), base_dir or f"{base}/store",
                                    checkpoint_dir or f"{base}/checkpoint", prefix, delay, schema_version, source,
                                    max_files_per_trigger, max_ahead)
    return read_landed_streams(spark, report)


def guarded_stream_landing(spark: SparkSession, data_dir: str, base_dir: str | None = None, rejected_dir: str | None = None,
                           prefix: str = DEFAULT_PREFIX, schema_version: str = V.DEFAULT_SCHEMA_VERSION,
                           source: str = V.DEFAULT_SOURCE, delay: str = "10 minutes", checkpoint_dir: str | None = None,
                           max_ahead: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming landing job with trades from the future rejected, so that
    one wrong clock cannot make later trades late."""
    base = work_dir(spark, "guarded-landing")
    checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    rejected_landing_stream(spark, table_path(data_dir, "frames"), rejected_dir or f"{base}/rejected",
                            f"{checkpoint_dir}/rejected", max_files_per_trigger, max_ahead)
    return stream_hourly_landing(spark, data_dir, base_dir or f"{base}/store", prefix, schema_version, source, delay,
                                 checkpoint_dir, max_ahead, max_files_per_trigger)


def rejected_landing_stream(spark: SparkSession, source: str, rejected_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1, max_ahead: str | None = None) -> StreamReport:
    """Every rejected frame, once per seq, as hourly JSON Lines."""
    frames = frame_stream(spark, source, max_files_per_trigger)
    rej = distinct_seq(rejected(reject_future_trades(classify(frames), max_ahead)))
    rej = rej.select(*[c for c in REJECT.fieldNames() if c != HOUR_COLUMN],
                     V.hour_key(F.col("received_at")).alias(HOUR_COLUMN))
    query = (gather_hours(rej, "seq").writeStream.format("json").outputMode("append")
             .partitionBy(HOUR_COLUMN).option("timestampFormat", TIMESTAMP_FORMAT)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(rejected_dir))
    report = StreamReport([rejected_dir], [checkpoint])
    run(query, report, "rejected")
    return report


def stream_rejected_landing(spark: SparkSession, data_dir: str, rejected_dir: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming rejected-record sink over the frame table read as a stream."""
    base = work_dir(spark, "stream-rejected")
    rejected_dir = rejected_dir or f"{base}/rejected"
    rejected_landing_stream(spark, table_path(data_dir, "frames"), rejected_dir, checkpoint or f"{base}/checkpoint", max_files_per_trigger)
    return read_hourly(spark, rejected_dir, REJECT)
