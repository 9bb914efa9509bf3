"""Running aggregates in order without a single-partition window.

A window ordered over a whole table (or over one hot symbol) runs in one task.
Instead the rows fall into ranges of the ordering column, bounded by its
quantiles, so the ranges hold about as many rows each whatever the gaps between
values, and there are as many as the session has shuffle partitions:

1. each row gets the number of its range;
2. per range (and group), a total is aggregated -- a small table;
3. a window over that small table gives each range the total of all earlier
   ranges (its offset);
4. the offsets are joined back, and a window inside each range adds the
   running value within the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import materialize


def place_among(bounds: list[int], value: Column) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) < value, at + step).otherwise(at))


def range_number(df: DataFrame, order: str) -> Column:
    """The range that a row's ``order`` value falls into, counted from 0.  Equal
    values share a range.  Only the bounds, one per shuffle partition, reach the
    driver."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(order, shares, max(10_000, 20 * ranges))).first()[0] if shares else None
    return place_among(sorted(set(bounds or ())), F.col(order))


def running(
    df: DataFrame,
    order: str | list[str],
    measures: dict[str, tuple[str, Column]],
    by: tuple[str, ...] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per measure: its running ``sum`` or ``max`` over rows of
    the same ``by`` group in ``order``: an integral column, and more columns to
    settle its ties.  ``by`` columns are not null.

    ``inclusive`` counts the current row; otherwise only rows before it.
    A running max over no rows is null; a running sum over no rows is 0.
    ``df`` is read for the bounds and then by two branches (range totals and the
    final window), so it is materialized in the shared checkpoint folder.
    """
    by, columns = list(by), df.columns
    order = [order] if isinstance(order, str) else list(order)
    staged = materialize(df)
    staged = staged.select("*", range_number(staged, order[0]).alias("_range"),
                           *[expr.alias(f"_m_{name}") for name, (_, expr) in measures.items()])

    agg = {"sum": F.sum, "max": F.max}
    totals = staged.groupBy(*by, "_range").agg(
        *[agg[kind](f"_m_{name}").alias(f"_t_{name}") for name, (kind, _) in measures.items()]
    )
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_range",
        *[agg[kind](f"_t_{name}").over(before).alias(f"_o_{name}") for name, (kind, _) in measures.items()],
    )
    joined = staged.join(offsets, [*by, "_range"], "left")

    end = 0 if inclusive else -1
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = []
    for name, (kind, _) in measures.items():
        inner = agg[kind](f"_m_{name}").over(within)
        offset = F.col(f"_o_{name}")
        if kind == "sum":
            out.append((F.coalesce(offset, F.lit(0)) + F.coalesce(inner, F.lit(0))).alias(name))
        else:
            out.append(F.greatest(offset, inner).alias(name))
    return joined.select(*[F.col(c) for c in columns], *out)
