"""Maintenance of a landed envelope store: audits, compaction, re-keying,
reconciliation with new frames and replay-safe merging."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.functions.coerce import check_fields
from tidewire.functions.sqltext import SqlChain
from tidewire.functions.contracts import QUOTE, TRADE
from tidewire.operators.dedup import keep_first
from tidewire.schemas import ENVELOPE_COLUMNS

_SEMVER = re.compile(r"\d+\.\d+\.\d+")


def duplicates(store: DataFrame) -> DataFrame:
    """Event ids stored in more than one row: copies, exact copies, first/last landing.

    Rows are first reduced to distinct rows with a count (map-side combined), so
    an id stored many times costs little in the shuffle.
    """
    distinct_rows = store.groupBy(*ENVELOPE_COLUMNS).agg(F.count("*").alias("_n"))
    per_id = distinct_rows.groupBy("event_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count("*").cast("bigint").alias("_distinct"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_id.filter(F.col("copies") > 1).select(
        "event_id", "copies", (F.col("copies") - F.col("_distinct")).alias("exact_copies"),
        "first_ingested_at", "last_ingested_at",
    )


def compact(store: DataFrame) -> DataFrame:
    """One row per event id: the earliest-landed copy, all columns unchanged."""
    return keep_first(store.select(*ENVELOPE_COLUMNS), "event_id", ["ingested_at"])


def rekey(store: DataFrame, target_version: str) -> DataFrame:
    """The id each landed event gets under ``target_version``.

    The replay key is rebuilt from the envelope: partition key, ':' and the
    payload's event number (``a`` of a trade, ``u`` of a quote, read with the
    contract's integer rules).  Rows already at the target keep their id.
    """
    if not _SEMVER.fullmatch(target_version):
        raise ValueError("target_version must be MAJOR.MINOR.PATCH")
    one = store.dropDuplicates(["event_id"]).select(
        "event_id", "event_type", "schema_version", "partition_key",
        F.try_parse_json("payload").alias("_payload"),
    )
    trade_id = [f for f in TRADE if f.column == "agg_trade_id"]
    quote_id = [f for f in QUOTE if f.column == "update_id"]
    chain = SqlChain(one)
    check_fields(chain, "_payload", trade_id, "_t_", "event_type = 'aggTrade'")
    check_fields(chain, "_payload", quote_id, "_q_", "event_type = 'bookTicker'")
    one = chain.build()
    key = V.dedup_key(F.col("partition_key"), F.coalesce("_t_value.agg_trade_id", "_q_value.update_id"))
    new_id = F.when(F.col("schema_version") == target_version, F.col("event_id")).otherwise(
        V.event_id(F.col("event_type"), key, target_version))
    return one.select("event_id", "event_type", "schema_version", key.alias("dedup_key"), new_id.alias("new_event_id"))


def reconcile(store: DataFrame, produced: DataFrame, schema_version: str) -> DataFrame:
    """Per ingest hour: ids landed, ids produced by the frames, and their overlap."""
    landed = store.filter(F.col("schema_version") == schema_version).select(
        "ingest_hour", "event_id").distinct().withColumn("_l", F.lit(1))
    made = produced.select("ingest_hour", "event_id").distinct().withColumn("_p", F.lit(1))
    both = landed.join(made, ["ingest_hour", "event_id"], "full_outer")
    return both.groupBy("ingest_hour").agg(
        F.count("_l").cast("bigint").alias("landed_ids"),
        F.count("_p").cast("bigint").alias("produced_ids"),
        F.count_if(F.col("_l").isNotNull() & F.col("_p").isNotNull()).cast("bigint").alias("both"),
        F.count_if(F.col("_p").isNull()).cast("bigint").alias("only_landed"),
        F.count_if(F.col("_l").isNull()).cast("bigint").alias("only_produced"),
    )


def merge(store: DataFrame, new_events: DataFrame) -> DataFrame:
    """The store plus every new event whose id it lacks; stored rows never change."""
    existing = store.select("event_id").distinct()
    added = new_events.select(*ENVELOPE_COLUMNS).join(existing, "event_id", "left_anti")
    return store.select(*ENVELOPE_COLUMNS).unionByName(added.select(*ENVELOPE_COLUMNS))
