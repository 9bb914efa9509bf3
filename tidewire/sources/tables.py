"""Readers for stored inputs: frame tables, capture-line tables, the landed
envelope store and subscription settings.  Every reader applies a fixed
schema, so nothing is inferred and column pruning reaches the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.schemas import CAPTURE_LINES, ENVELOPE, FEED_CONFIGS, FRAMES
from tidewire.session import prepare


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an input evenly over all cores, unless it has far more splits.

    Frame classification is CPU-bound (JSON parsing).  A split of a Parquet file
    only holds rows if a row group starts in it, so an input cut into one split per
    core may still keep a single core busy.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < 4 * cores:
        return df.repartition(4 * cores)
    return df


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Frames ``(seq, received_at, value)`` stored as Parquet."""
    prepare(spark)
    return spread(spark.read.schema(FRAMES).parquet(path))


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """Capture lines ``(path, line_no, modified_at, line)`` stored as Parquet."""
    prepare(spark)
    return spread(spark.read.schema(CAPTURE_LINES).parquet(path))


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed envelope store kept as a Parquet table."""
    prepare(spark)
    return spark.read.schema(ENVELOPE).parquet(path)


def read_feed_configs(spark: SparkSession, path: str) -> DataFrame:
    """Subscription settings, one row per configuration."""
    prepare(spark)
    return spark.read.schema(FEED_CONFIGS).parquet(path)
