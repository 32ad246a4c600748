"""Metric series identity and value hygiene."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(labels="labels") -> Column:
    """Label set as ``(key, value)`` pairs sorted by key.

    Labels arrive in any key order; sorting the entries makes equal label
    sets equal keys, so key order can never split a series.
    """
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(col))


def series_labels(series="series") -> Column:
    """The label map back from a series key."""
    col = F.col(series) if isinstance(series, str) else series
    return F.map_from_entries(col)


def render_series(series="series") -> Column:
    """``k=v,k=v`` text of a series key, for stable tie-breaking."""
    col = F.col(series) if isinstance(series, str) else series
    return F.array_join(F.transform(col, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def usable(value="value") -> Column:
    """A sample value that is neither null nor NaN."""
    col = F.col(value) if isinstance(value, str) else value
    return col.isNotNull() & ~F.isnan(col)


def label(name: str, labels="labels", missing=None) -> Column:
    """A label's value; ``missing`` stands in for an absent label."""
    col = F.col(labels) if isinstance(labels, str) else labels
    value = F.try_element_at(col, F.lit(name))
    return value if missing is None else F.coalesce(value, F.lit(missing))
