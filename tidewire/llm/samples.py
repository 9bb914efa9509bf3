"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose ids have the smallest hashes.  The
    hashes alone are ranked, so no other row's text leaves its executor."""
    place = F.xxhash64(id_column)
    bound = rows.select(place.alias("place")).orderBy("place").limit(size).agg(F.max("place")).first()[0]
    return rows.filter(place <= F.lit(bound).cast("long")).limit(size)
