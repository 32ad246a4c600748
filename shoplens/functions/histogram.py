"""Explicit-bucket histograms and the quantile rule used by dashboards and alerts.

Quantile rule: ``rank = q * total``; in the first bucket whose cumulative
count reaches the rank return ``lo + (hi - lo) * (rank - below) / in_bucket``
with the first ``lo`` equal to 0; a rank in the +Inf bucket returns the last
finite bound; an empty histogram gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bucket bounds in seconds for latency histograms (14 bounds, then +Inf).
SECONDS_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
# The same bounds in milliseconds, used by the span metrics table.
MS_BOUNDS = [5.0, 10.0, 25.0, 50.0, 75.0, 100.0, 250.0, 500.0, 750.0, 1000.0, 2500.0, 5000.0, 7500.0, 10000.0]


def cumulative_counts(values: Column, bounds: list[float]) -> list[Column]:
    """Aggregate columns counting values ``<= b`` for each bound, then all rows.

    These are plain partial aggregates, so Spark combines them map-side.
    """
    cols = [F.count_if(values <= F.lit(b)) for b in bounds]
    cols.append(F.count(F.lit(1)))
    return cols


def cumulate(arr: Column) -> Column:
    """Running sum of an array (per-bucket counts to cumulative counts)."""
    return F.transform(
        arr,
        lambda _x, i: F.aggregate(F.slice(arr, 1, i + 1), F.lit(0).cast("bigint"),
                                  lambda acc, y: acc + y.cast("bigint")),
    )


def quantile(cum: Column, bounds: Column, q: float, inf_value: Column | None = None) -> Column:
    """Histogram quantile from cumulative counts (one more than ``bounds``).

    ``cum`` holds cumulative counts per bound with the +Inf count last;
    ``bounds`` holds the finite upper bounds in ascending order.
    """
    n_bounds = F.size(bounds)
    total = F.get(cum, F.size(cum) - 1)
    rank = F.lit(float(q)) * total
    idx = F.array_position(F.transform(cum, lambda c: c.cast("double") >= rank), True)
    first = idx == F.lit(1)
    hi = F.get(bounds, (idx - 1).cast("int"))
    lo = F.when(first, F.lit(0.0)).otherwise(F.get(bounds, (idx - 2).cast("int")))
    below = F.when(first, F.lit(0)).otherwise(F.get(cum, (idx - 2).cast("int")))
    in_bucket = F.get(cum, (idx - 1).cast("int")) - below
    interpolated = lo + (hi - lo) * F.try_divide(rank - below, in_bucket.cast("double"))
    last = F.get(bounds, n_bounds - 1) if inf_value is None else inf_value
    return (
        F.when(total.isNull() | (total <= 0), F.lit(None).cast("double"))
        .when(idx > n_bounds, last.cast("double"))
        .otherwise(interpolated)
    )


def bounds_literal(bounds: list[float]) -> Column:
    return F.array(*[F.lit(float(b)) for b in bounds])


def band(values: Column, bounds: list[float]) -> Column:
    """Smallest bound at or above the value, else +Infinity."""
    expr = F.lit(float("inf"))
    for b in reversed(bounds):
        expr = F.when(values <= F.lit(float(b)), F.lit(float(b))).otherwise(expr)
    return expr
