"""Captured JSON Lines files as line tables.

Files are read as text, which Spark splits, so a file of any size is read by many
tasks.  A line's number is its place in its split plus the number of lines in the
file's earlier splits.  The receipt time of every line is the file's modification
time from the file metadata.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.session import prepare

CAPTURE_GLOB = "*.jsonl"


def _relative(root: str) -> F.Column:
    """File path relative to ``root`` (URI scheme and prefix removed)."""
    base = F.lit(root.rstrip("/").split("://", 1)[-1].removeprefix("file:") + "/")
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(full, F.instr(full, base) + F.length(base), F.length(full))


def capture_lines(reader, root: str) -> DataFrame:
    """``(path, split, modified_at, line)`` of the capture files under ``root``, from
    a batch or streaming reader; ``split`` is the first byte of the line's split.

    A final newline ends the last line rather than starting an empty one; a
    last line cut off without a newline is still a line.
    """
    raw = (reader.format("text").option("lineSep", "\n")
           .option("recursiveFileLookup", True).option("pathGlobFilter", CAPTURE_GLOB).load(root))
    return raw.select(
        _relative(root).alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Capture lines with their 1-based number: ``(path, line_no, modified_at, line)``.

    One task reads a split, in order, so ids that rise within a task number its
    lines.  Only the splits' line counts, a row each, are put in order per file.
    """
    placed = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(splits, ["path", "split"]).select("path", (F.col("_id") + F.col("_shift")).alias("line_no"), "modified_at", "line")


def read_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.jsonl`` file below ``root``, with its file's
    modification time: ``(path, line_no, modified_at, line)``."""
    prepare(spark)
    return number_lines(capture_lines(spark.read, root))
