"""Percentiles from stored summaries against the ranks of all durations."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from shoplens.operators import latency_summaries as LS
from shoplens.operators.traces import dedupe_spans
from shoplens.plans import traces
from shoplens.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


def check(row, durations):
    durations = sorted(durations)
    assert (row.n, row.max_ms) == (len(durations), durations[-1])
    for name, q in LS.QUANTILES.items():
        rank, value = ceil(q * len(durations)), row[name]
        first, last = bisect_left(durations, value) + 1, bisect_right(durations, value)
        assert first <= last and first - 0.01 * row.n <= rank <= last + 0.01 * row.n


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_ranks_are_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    spans = read_table(spark, folder, "spans")
    timed = dedupe_spans(spans).select("service_name", F.timestamp_micros(F.expr("start_ns div 1000")).alias("at"), ((F.col("end_ns") - F.col("start_ns")) / 1e6).alias("ms")).collect()
    by_service = defaultdict(list)
    for r in timed:
        by_service[r.service_name].append((r.at, r.ms))
    found = {(r.service_name, r.hour): r for r in traces.latency_trailing_day(spark, folder).collect()}
    expected = set()
    for service, rows in by_service.items():
        hour, last = (f(at for at, _ in rows).replace(minute=0, second=0, microsecond=0) for f in (min, max))
        while hour <= last:
            held = [ms for at, ms in rows if hour - 23 * HOUR <= at < hour + HOUR]
            if held:
                expected.add((service, hour))
                check(found[service, hour], held)
            hour += HOUR
    assert found.keys() == expected
    start, end = dt.datetime(2026, 3, 3, 10, 7), dt.datetime(2026, 3, 4, 3, 52)
    for r in LS.range_percentiles(LS.minute_summaries(spans), F.lit(start), F.lit(end)).collect():
        check(r, [ms for at, ms in by_service[r.service_name] if start <= at < end])
