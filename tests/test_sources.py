"""Frames stored in one row group are classified by several tasks."""

import os

import pytest
from pyspark.sql import functions as F

from tidewire.sources.tables import read_frames
from tidewire.streaming.common import frame_stream


@pytest.fixture
def one_row_group(spark, tmp_path):
    frames = spark.range(20_000).select(F.col("id").alias("seq"), F.timestamp_seconds("id").alias("received_at"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    frames.coalesce(1).write.parquet(f"{tmp_path}/frames")
    return next(f"{tmp_path}/frames/{name}" for name in os.listdir(tmp_path / "frames") if name.endswith(".parquet"))


def test_a_table_cut_into_empty_splits_is_spread(spark, one_row_group):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", os.path.getsize(one_row_group) // 5)
    try:
        busy = read_frames(spark, one_row_group).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(busy) >= spark.sparkContext.defaultParallelism
    assert sum(row["count"] for row in busy) == 20_000


def test_a_batch_of_one_file_is_spread(spark, one_row_group, tmp_path):
    busy = []
    query = (frame_stream(spark, one_row_group).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{tmp_path}/checkpoint")
             .foreachBatch(lambda batch, _: busy.extend(batch.groupBy(F.spark_partition_id()).count().collect())).start())
    query.awaitTermination()
    assert len(busy) >= spark.sparkContext.defaultParallelism
    assert sum(row["count"] for row in busy) == 20_000
