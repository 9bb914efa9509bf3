"""Laws that hold on the sample tables: counter identities, a partition of
frames into outcomes, idempotent deduplication, partitioning invariance."""

import pytest
from pyspark.sql import functions as F

from tidewire.operators.classify import classify
from tidewire.operators.dedup import dedup_events
from tidewire.operators.envelopes import envelopes
from tidewire.plans import frames as fr
from tidewire.sources.tables import read_frames, table_path


@pytest.fixture(scope="module")
def frames(spark, small_dir):
    return read_frames(spark, table_path(small_dir, "frames")).cache()


def test_counter_identities(spark, small_dir):
    c = fr.ingest_counters(spark, small_dir).first()
    assert c.received == c.processed + c.failed + c.undecodable
    assert c.processed == c.agg_trades + c.book_tickers
    hourly = fr.hourly_ingest_counters(spark, small_dir).agg(
        *[F.sum(k).alias(k) for k in ("received", "processed", "failed", "undecodable")]).first()
    assert (hourly.received, hourly.processed, hourly.failed, hourly.undecodable) == (
        c.received, c.processed, c.failed, c.undecodable)


def test_outcomes_partition_the_frames(spark, small_dir, frames):
    seqs = {r.seq for r in frames.select("seq").distinct().collect()}
    trades = {r.seq for r in fr.accepted_trades(spark, small_dir).collect()}
    quotes = {r.seq for r in fr.accepted_quotes(spark, small_dir).collect()}
    rejected = {r.seq for r in fr.rejected_frames(spark, small_dir).collect()}
    assert not (trades & quotes) and not (trades & rejected) and not (quotes & rejected)
    assert trades | quotes | rejected == seqs


def test_dedup_is_idempotent(frames):
    once = dedup_events(envelopes(classify(frames)))
    twice = dedup_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("event_id").distinct().count()


def test_dedup_keeps_the_lowest_seq(frames):
    env = envelopes(classify(frames)).cache()
    lowest = {r.event_id: r.seq for r in env.groupBy("event_id").agg(F.min("seq").alias("seq")).collect()}
    kept = {r.event_id: r.seq for r in dedup_events(env).collect()}
    assert kept == lowest


def test_heartbeat_window_is_partitioned_by_range(spark, small_dir):
    plan = fr.ingest_heartbeats(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.split("\n") if "Window [" in line and "seq" in line]
    assert windows, plan[:500]
    # the running window over frames partitions by seq range; only the small
    # table of range totals is ordered as a whole
    assert all("windowspecdefinition(_range" in w for w in windows)
    assert "PythonUDF" not in plan
