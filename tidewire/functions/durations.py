"""Durations given as text ('10 minutes'), seconds or ``timedelta``."""

from __future__ import annotations

import re
from datetime import timedelta

_UNITS = {
    "us": 1, "microsecond": 1, "ms": 1_000, "millisecond": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000,
    "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000,
}


def to_micros(duration: str | int | float | timedelta) -> int:
    """Length of a duration in microseconds."""
    if isinstance(duration, timedelta):
        return int(duration / timedelta(microseconds=1))
    if isinstance(duration, (int, float)):
        return int(duration * 1_000_000)
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+?)s?\s*", duration)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(float(match.group(1)) * _UNITS[match.group(2).lower()])


def spark_interval(duration: str | int | float | timedelta) -> str:
    """The duration as text Spark's ``withWatermark`` accepts."""
    return f"{to_micros(duration)} microseconds"
