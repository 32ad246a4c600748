"""Latency summaries by service and minute, kept as quantile sketches that merge.

Percentiles of any range of whole minutes come from the summaries alone, so
spans are read once, when their summary is written. A sketch holds a bounded
number of durations however many spans it stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import HOUR, MINUTE, bucket, duration_ms, ns_bucket
from shoplens.operators.traces import dedupe_spans

# Ranks are off by less than 0.4 % of the spans at this size.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def minute_summaries(spans: DataFrame) -> DataFrame:
    """(service_name, minute, n, max_ms, sketch) of span durations; a null service is a group."""
    timed = dedupe_spans(spans).select("service_name", ns_bucket("start_ns", MINUTE).alias("minute"), duration_ms().alias("ms"))
    return timed.groupBy("service_name", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.max("ms").alias("max_ms"), F.kll_sketch_agg_double("ms", SKETCH_SIZE).alias("sketch"))


def merged(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Summaries of the same shape over larger groups."""
    return summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.max("max_ms").alias("max_ms"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def with_percentiles(summaries: DataFrame) -> DataFrame:
    """The sketch replaced by percentiles, each a duration that occurred."""
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return summaries.select(*[c for c in summaries.columns if c not in ("sketch", "max_ms")], *quantiles, "max_ms")


def range_percentiles(summaries: DataFrame, start: Column, end: Column) -> DataFrame:
    """Percentiles by service over the minutes from ``start`` to before ``end``."""
    return with_percentiles(merged(summaries.where((F.col("minute") >= start) & (F.col("minute") < end)), "service_name"))


def trailing_percentiles(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Percentiles by service and hour over the ``hours`` that end with it, from the service's first hour to its last."""
    hourly = merged(summaries, "service_name", bucket("minute", HOUR).alias("hour"))
    last = summaries.groupBy(F.col("service_name").alias("_service")).agg(F.max("minute").alias("_last"))
    reach = F.explode(F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda k: F.col("hour") + F.make_dt_interval(F.lit(0), k)))
    spread = hourly.select("service_name", reach.alias("hour"), "n", "max_ms", "sketch")
    known = spread.join(last, F.col("service_name").eqNullSafe(F.col("_service")) & (F.col("hour") <= F.col("_last")), "left_semi")
    return with_percentiles(merged(known, "service_name", "hour"))
