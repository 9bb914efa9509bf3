"""Jobs over the frame table: decode, route, validate, envelope, deduplicate,
count and report.

Every job classifies frames in one narrow stage (``operators.classify``) and
then reduces to one row per ``seq`` as late as possible, on the narrowest
projection the job needs, because copies of a stored frame share a seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.functions.durations import to_micros
from tidewire.functions.jsonio import canonical_json
from tidewire.operators import metrics
from tidewire.operators.classify import classify, decode_frames
from tidewire.operators.dedup import dedup_events as _dedup_events
from tidewire.operators.dedup import keep_first
from tidewire.operators.envelopes import envelope_violations as _violations
from tidewire.operators.envelopes import envelopes
from tidewire.operators.ordered import running
from tidewire.operators.quoted_market import hourly_spread, trades_beside_quotes
from tidewire.operators.typed import (
    accepted_quotes as _quotes,
    accepted_trades as _trades,
    one_per_seq,
    quote_values as _quote_values,
    rejected,
    trade_values as _trade_values,
    with_event_fields,
)
from tidewire.session import materialize
from tidewire.sources.tables import read_frames, table_path

DEDUP_COLUMNS = ["event_id", "seq", "event_type", "partition_key", "occurred_at",
                 "ingested_at", "payload", "ingest_hour"]


def frames_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames(spark, table_path(data_dir, "frames"))


def classified_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(frames_of(spark, data_dir))


# -- decode, route, validate -------------------------------------------------

def frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: is its text one JSON object with a usable stream field?"""
    return one_per_seq(decode_frames(frames_of(spark, data_dir)).select("seq", "received_at", "decode"))


def frame_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decodable frame: stream name, stream type, route and payload JSON."""
    d = decode_frames(frames_of(spark, data_dir)).filter(F.col("decode") == "ok")
    return one_per_seq(d.select("seq", "stream", "stream_type", "route", F.to_json("payload").alias("payload")))


def classify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: ingestion status and the contract violations behind it."""
    c = classified_of(spark, data_dir)
    return one_per_seq(c.select("seq", "received_at", "stream", "stream_type", "status", "errors"))


def accepted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades of every accepted aggTrade frame (redeliveries stay)."""
    return one_per_seq(_trades(classified_of(spark, data_dir)))


def accepted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed best bid/ask quotes of every accepted bookTicker frame."""
    return one_per_seq(_quotes(classified_of(spark, data_dir)))


def trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade time, exact notional and replay key of each accepted trade."""
    return one_per_seq(_trade_values(_trades(classified_of(spark, data_dir))))


def quote_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, mid price, replay key and crossed flag of each accepted quote."""
    return one_per_seq(_quote_values(_quotes(classified_of(spark, data_dir))))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation-failure log: every frame not accepted, with reasons and raw text."""
    return one_per_seq(rejected(classified_of(spark, data_dir)))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed frames per status, route and field error."""
    c = classified_of(spark, data_dir).filter(F.col("status") != "accepted")
    per_seq = one_per_seq(c.select("seq", "status", "route", "errors"))
    entries = per_seq.select(
        "seq", "status", "route",
        F.explode_outer(F.when(F.col("status") == "invalid_payload", F.array_distinct("errors"))).alias("error"),
    )
    return entries.groupBy("status", "route", "error").agg(F.count("*").cast("bigint").alias("frames"))


# -- counters ----------------------------------------------------------------

def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over the frame table: received, accepted per type, failed, undecodable."""
    c = classified_of(spark, data_dir)
    return metrics.counters(one_per_seq(c.select("seq", "status", "route")))


def ingest_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counters at every 100th accepted frame in seq order."""
    frames = frames_of(spark, data_dir)
    c = with_event_fields(classify(frames))
    return metrics.heartbeats(one_per_seq(c.select("seq", "status", "route", "symbol", "dedup_key")))


def last_accepted_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and replay key of the accepted frame with the largest seq."""
    c = with_event_fields(classified_of(spark, data_dir))
    return metrics.last_accepted(c.select("seq", "status", "route", "symbol", "dedup_key"))


def hourly_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters per UTC receipt hour, plus the events whose kept copy arrived then."""
    c = with_event_fields(classified_of(spark, data_dir))
    event_id = V.event_id(F.col("route"), F.col("dedup_key"), V.DEFAULT_SCHEMA_VERSION)
    per_seq = materialize(one_per_seq(c.select(
        "seq", V.hour_key(F.col("received_at")).alias("ingest_hour"), "status", "route",
        F.when(F.col("status") == "accepted", event_id).alias("event_id"))))
    # Both aggregates read the one materialized per-seq table, so frames are classified once.
    hourly = per_seq.groupBy("ingest_hour").agg(*metrics.counter_aggs())
    first = keep_first(per_seq.filter(F.col("event_id").isNotNull()).select("event_id", "seq", "ingest_hour"),
                       "event_id", ["seq"])
    kept = first.groupBy("ingest_hour").agg(F.count("*").cast("bigint").alias("events"))
    return hourly.join(kept, "ingest_hour", "left").select(
        "ingest_hour", *metrics.COUNTER_COLUMNS, F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


# -- envelopes and deduplication --------------------------------------------

def event_envelopes(spark: SparkSession, data_dir: str, schema_version: str = V.DEFAULT_SCHEMA_VERSION,
                    source: str = V.DEFAULT_SOURCE) -> DataFrame:
    """Every accepted frame in its versioned envelope with a deterministic id."""
    return one_per_seq(envelopes(classified_of(spark, data_dir), schema_version, source))


def envelope_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events whose envelope cannot be landed, with the broken rule."""
    found = _violations(envelopes(classified_of(spark, data_dir)))
    return found.dropDuplicates(["seq", "reason"])


def dedup_events(spark: SparkSession, data_dir: str, schema_version: str = V.DEFAULT_SCHEMA_VERSION) -> DataFrame:
    """One envelope per event id: the earliest-received copy."""
    env = envelopes(classified_of(spark, data_dir), schema_version)
    return _dedup_events(env).select(*DEDUP_COLUMNS)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted trade: trade time minus receipt time, and its negation."""
    t = _trades(classified_of(spark, data_dir))
    lag = V.lag_ms(V.trade_time(F.col("trade_time_ms")), F.col("received_at"))
    return one_per_seq(t.select("seq", "symbol", lag.alias("ingest_lag_ms"), (-lag).alias("latency_ms")))


def stream_preview(spark: SparkSession, data_dir: str, stream: str = "zepusdt@aggTrade", n: int = 5) -> DataFrame:
    """The first ``n`` frames of one stream by seq, unvalidated."""
    d = decode_frames(frames_of(spark, data_dir)).filter(F.col("stream") == stream)
    return one_per_seq(d.select("seq", "received_at", "value")).orderBy("seq").limit(n)


# -- reports -----------------------------------------------------------------

def _deduped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept copy of every trade event, with its trade values."""
    c = classified_of(spark, data_dir).filter(F.col("route") == "aggTrade")
    env = envelopes(c, keep=("seq", "received_at", "trade"))
    kept = _dedup_events(env.select("event_id", "seq", "received_at", "partition_key", "occurred_at", "trade"))
    trade = F.col("trade")
    return kept.select(
        "event_id", "seq", "received_at",
        F.col("partition_key").alias("symbol"),
        trade.getField("agg_trade_id").alias("agg_trade_id"),
        trade.getField("price").alias("price"),
        trade.getField("quantity").alias("quantity"),
        V.notional(trade.getField("price"), trade.getField("quantity")).alias("notional"),
        F.col("occurred_at").alias("trade_time"),
    )


def _deduped_events(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    """Kept copy of every event of the given routes, with its typed values."""
    c = classified_of(spark, data_dir).filter(F.col("route").isin(*routes))
    env = envelopes(c, keep=("seq", "received_at", "trade", "quote"))
    kept = _dedup_events(env.select("event_id", "seq", "received_at", "partition_key", "trade", "quote"))
    return kept.select(F.col("partition_key").alias("symbol"), "received_at", "trade", "quote")


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade beside the best bid and ask that stood when it happened, and
    whether its price lies outside them."""
    return trades_beside_quotes(_deduped_events(spark, data_dir, "aggTrade", "bookTicker"))


def hourly_quoted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity per symbol and hour: spread and mid price, weighted by how long
    each quote stood."""
    quotes = _deduped_events(spark, data_dir, "bookTicker")
    return hourly_spread(quotes.select("symbol", "received_at", "quote.update_id", "quote.bid_price", "quote.ask_price"))


def accepted_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted frames and distinct events per route and symbol."""
    env = one_per_seq(envelopes(classified_of(spark, data_dir)).select("seq", "event_type", "partition_key", "event_id"))
    out = env.groupBy(F.col("event_type").alias("route"), F.col("partition_key").alias("symbol")).agg(
        F.count("*").cast("bigint").alias("accepted"),
        F.countDistinct("event_id").cast("bigint").alias("events"),
    )
    return out.withColumn("redelivered", F.col("accepted") - F.col("events"))


def failures_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown-stream and invalid-payload frames per exact stream name."""
    c = classified_of(spark, data_dir).filter(F.col("status").isin("unknown_stream", "invalid_payload"))
    per_seq = one_per_seq(c.select("seq", "stream", "status"))
    return per_seq.groupBy("stream").agg(
        F.count_if(F.col("status") == "unknown_stream").cast("bigint").alias("unknown_stream"),
        F.count_if(F.col("status") == "invalid_payload").cast("bigint").alias("invalid_payload"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def notional_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact traded quantity and notional per symbol over deduplicated trades."""
    t = _deduped_trades(spark, data_dir)
    return t.groupBy("symbol").agg(
        F.count("*").cast("bigint").alias("trades"),
        F.sum("quantity").cast("decimal(38,8)").alias("quantity"),
        F.sum("notional").cast("decimal(38,16)").alias("notional"),
    )


def hourly_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and trade-time hour: count, quantity, notional, price and id range."""
    t = _deduped_trades(spark, data_dir)
    return t.groupBy("symbol", F.date_trunc("hour", "trade_time").alias("trade_hour")).agg(
        F.count("*").cast("bigint").alias("trades"),
        F.sum("quantity").cast("decimal(38,8)").alias("quantity"),
        F.sum("notional").cast("decimal(38,16)").alias("notional"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.min("agg_trade_id").alias("first_trade_id"),
        F.max("agg_trade_id").alias("last_trade_id"),
    )


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once: copies, first/last arrival, gap, same payload."""
    env = one_per_seq(envelopes(classified_of(spark, data_dir)).select(
        "seq", "event_id", "event_type", "ingested_at", F.xxhash64(canonical_json("payload")).alias("payload")))
    rep = env.groupBy("event_id").agg(
        F.first("event_type").alias("event_type"),
        F.count("*").cast("bigint").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ingested_at").alias("first_received_at"),
        F.max("ingested_at").alias("last_received_at"),
        (F.min("payload") == F.max("payload")).alias("same_payload"),
    ).filter(F.col("copies") > 1)
    return rep.select(
        "event_id", "event_type", "copies", "first_seq", "last_seq", "first_received_at", "last_received_at",
        V.millis_between(F.col("last_received_at"), F.col("first_received_at")).alias("max_gap_ms"),
        "same_payload",
    )


def quote_update_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies of quotes whose update id does not rise above all earlier
    update ids of their symbol (in seq order)."""
    frames = frames_of(spark, data_dir)
    q = _quote_values(_quotes(classify(frames)))
    first = keep_first(q.select("dedup_key", "seq", "symbol", "update_id"), "dedup_key", ["seq"])
    prior = running(first, "seq", {"prior_max_update_id": ("max", F.col("update_id"))},
                    by=("symbol",), inclusive=False)
    return prior.filter(F.col("update_id") <= F.col("prior_max_update_id")).select(
        "seq", "symbol", "update_id", "prior_max_update_id")


def crossed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted quotes with the ask below the bid (kept, flagged)."""
    q = _quotes(classified_of(spark, data_dir))
    spread = V.spread(F.col("bid_price"), F.col("ask_price"))
    crossed = q.filter(spread < 0).select("seq", "symbol", "update_id", "bid_price", "ask_price", spread.alias("spread"))
    return one_per_seq(crossed)


def latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency quantiles per symbol over the kept copy of each trade."""
    t = _deduped_trades(spark, data_dir)
    latency = -V.lag_ms(F.col("trade_time"), F.col("received_at"))
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("symbol").agg(
        F.count("*").cast("bigint").alias("trades"), q.alias("q"), F.max(latency).alias("max_ms"))
    return out.select("symbol", "trades", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                      F.col("q")[2].alias("p99_ms"), "max_ms")


def approx_distinct_events_by_hour(spark: SparkSession, data_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Accepted frames per receipt hour with approximate distinct events and symbols.

    HyperLogLog sketches merge on the map side, so no ids are shuffled; they
    are exact for hours of few events.
    """
    env = one_per_seq(envelopes(classified_of(spark, data_dir)).select("seq", "ingest_hour", "event_id", "partition_key"))
    distinct = lambda column: F.least(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(sketch_bits))), F.count("*")).cast("bigint")
    return env.groupBy("ingest_hour").agg(
        F.count("*").cast("bigint").alias("frames"), distinct("event_id").alias("approx_events"),
        distinct("partition_key").alias("approx_symbols"))


def missing_trade_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trade ids that the feed never delivered, to backfill."""
    ids = _deduped_trades(spark, data_dir).select("symbol", "agg_trade_id", "trade_time")
    gaps = running(ids, "agg_trade_id", {"before": ("max", F.struct("agg_trade_id", "trade_time"))}, by=("symbol",), inclusive=False)
    below = F.col("before.agg_trade_id")
    wide = F.col("agg_trade_id").cast("decimal(20,0)") - below.cast("decimal(20,0)") - 1
    return gaps.filter(wide > 0).select(
        "symbol", (below + 1).alias("first_missing_id"), (F.col("agg_trade_id") - 1).alias("last_missing_id"),
        wide.cast("decimal(20,0)").alias("missing"), F.col("before.trade_time").alias("time_before"), F.col("trade_time").alias("time_after"))


def late_trades(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Trades behind an event-time watermark defined over arrival (seq) order."""
    frames = frames_of(spark, data_dir)
    t = one_per_seq(_trade_values(_trades(classify(frames))).select("seq", "symbol", "trade_time"))
    prior = running(t, "seq", {"_prior": ("max", F.col("trade_time"))}, inclusive=False)
    watermark = F.timestamp_micros(F.unix_micros("_prior") - F.lit(to_micros(delay)))
    out = prior.select("seq", "symbol", "trade_time", watermark.alias("watermark"))
    return out.filter(F.col("trade_time") < F.col("watermark")).select(
        "seq", "symbol", "trade_time", "watermark",
        V.millis_between(F.col("watermark"), F.col("trade_time")).alias("behind_ms"),
    )


def future_trade_guard(spark: SparkSession, data_dir: str, max_ahead: str = "1 hour") -> DataFrame:
    """Accepted trades whose trade time lies more than ``max_ahead`` after receipt."""
    t = _trades(classified_of(spark, data_dir))
    trade_time = V.trade_time(F.col("trade_time_ms"))
    ahead_us = F.unix_micros(trade_time) - F.unix_micros("received_at")
    found = t.filter(ahead_us > F.lit(to_micros(max_ahead))).select(
        "seq", "symbol", trade_time.alias("trade_time"), "received_at",
        V.millis_between(trade_time, F.col("received_at")).alias("ahead_ms"),
    )
    return one_per_seq(found)
