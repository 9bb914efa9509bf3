"""Laws of the report jobs on the smallest sample folder."""

import pytest
from pyspark.sql import functions as F

from tidewire.plans import frames as fr


def test_accepted_by_symbol_adds_up(spark, small_dir):
    rows = fr.accepted_by_symbol(spark, small_dir).collect()
    counters = fr.ingest_counters(spark, small_dir).first()
    assert sum(r.accepted for r in rows) == counters.processed
    assert all(r.redelivered == r.accepted - r.events >= 0 for r in rows)
    assert sum(r.events for r in rows) == fr.dedup_events(spark, small_dir).count()


def test_notional_by_symbol_matches_deduplicated_trades(spark, small_dir):
    by_symbol = {r.symbol: r for r in fr.notional_by_symbol(spark, small_dir).collect()}
    hourly = fr.hourly_trade_volume(spark, small_dir).groupBy("symbol").agg(
        F.sum("trades").alias("trades"), F.sum("notional").alias("notional")).collect()
    for r in hourly:
        assert by_symbol[r.symbol].trades == r.trades
        assert by_symbol[r.symbol].notional == r.notional
    assert all(r.notional > 0 for r in by_symbol.values())


def test_replay_report(spark, small_dir):
    rows = fr.replay_report(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.copies >= 2 and r.first_seq < r.last_seq
        assert r.max_gap_ms >= 0 and r.first_received_at <= r.last_received_at


def test_latency_percentiles_are_ordered(spark, small_dir):
    for r in fr.latency_percentiles(spark, small_dir).collect():
        assert r.p50_ms <= r.p90_ms <= r.p99_ms <= r.max_ms
        assert r.trades > 0


def test_approx_distinct_within_bound(spark, small_dir):
    approx = {r.ingest_hour: r for r in fr.approx_distinct_events_by_hour(spark, small_dir).collect()}
    exact = fr.event_envelopes(spark, small_dir).groupBy("ingest_hour").agg(
        F.countDistinct("event_id").alias("events"), F.countDistinct("partition_key").alias("symbols")).collect()
    for r in exact:
        a = approx[r.ingest_hour]
        assert abs(a.approx_events - r.events) <= 0.05 * r.events and a.approx_events <= a.frames
        assert abs(a.approx_symbols - r.symbols) <= 0.05 * r.symbols


@pytest.mark.parametrize("job, columns, key", [
    (fr.missing_trade_ranges, "symbol first_missing_id last_missing_id missing time_before time_after", ["symbol", "first_missing_id"]),
    (fr.approx_distinct_events_by_hour, "ingest_hour frames approx_events approx_symbols", ["ingest_hour"]),
])
def test_columns_and_keys(spark, small_dir, job, columns, key):
    rows = job(spark, small_dir)
    assert rows.columns == columns.split()
    found = rows.select(*key).collect()
    assert found and len(set(found)) == len(found)


def test_missing_trades_and_trades_fill_the_id_range(spark, small_dir):
    missing = {r.symbol: r.n for r in fr.missing_trade_ranges(spark, small_dir).groupBy("symbol").agg(F.sum("missing").alias("n")).collect()}
    spans = fr.hourly_trade_volume(spark, small_dir).groupBy("symbol").agg(
        F.sum("trades").alias("trades"), F.min("first_trade_id").alias("low"), F.max("last_trade_id").alias("high")).collect()
    for r in spans:
        assert r.trades + missing.get(r.symbol, 0) == r.high - r.low + 1


def test_volume_reports_do_not_shuffle_payloads(spark, small_dir):
    for job in (fr.notional_by_symbol, fr.hourly_trade_volume, fr.latency_percentiles):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        kept = [line for line in plan.splitlines() if "min(struct(" in line]
        assert kept and not any("payload" in line for line in kept)


def test_stream_preview_is_the_first_frames(spark, small_dir):
    rows = fr.stream_preview(spark, small_dir).collect()
    assert [r.seq for r in rows] == sorted(r.seq for r in rows) and len(rows) <= 5
    assert all('"zepusdt@aggTrade"' in r.value for r in rows)


def test_sketches_of_larger_hours_are_within_bound(spark, data_root):
    sample = f"{data_root}/sf0.01"
    approx = {r.ingest_hour: r for r in fr.approx_distinct_events_by_hour(spark, sample).collect()}
    exact = fr.event_envelopes(spark, sample).groupBy("ingest_hour").agg(
        F.countDistinct("event_id").alias("events")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[r.ingest_hour].approx_events - r.events) <= 0.05 * r.events
