"""Landed-store jobs: audits against DuckDB, compaction and merge laws."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewire.operators import landed
from tidewire.sources.tables import read_landed_table, table_path


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def duck(sample_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW landed_events AS SELECT * FROM '{sample_dir}/landed_events.parquet'")
    return con.sql(sql).df()


def normalised(pdf, key):
    pdf = pdf.copy()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pd.to_datetime(pdf[c], utc=True).dt.tz_localize(None)
    return pdf.sort_values(key).reset_index(drop=True)


def test_compaction_is_idempotent(spark, sample_dir):
    store = read_landed_table(spark, table_path(sample_dir, "landed_events"))
    once = landed.compact(store)
    assert once.count() == store.select("event_id").distinct().count()
    assert sorted(once.collect()) == sorted(landed.compact(once).collect())
    earliest = store.groupBy("event_id").agg(F.min("ingested_at").alias("t"))
    assert once.join(earliest, "event_id").filter(F.col("t") != F.col("ingested_at")).count() == 0


def test_merge_adds_nothing_twice(spark, sample_dir):
    store = read_landed_table(spark, table_path(sample_dir, "landed_events"))
    new = store.filter(F.col("schema_version") == "1.0.0").limit(50).withColumn("payload", F.lit("{}"))
    merged = landed.merge(store, new)
    assert merged.count() == store.count()
    assert landed.merge(merged, new).count() == merged.count()
