"""Exact quantiles compared with a sort-and-scan replay, across sketch accuracies."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shoplens.functions.quantiles import exact_quantiles

QUANTILES = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}


def _replay(values, q):
    """Smallest non-null value whose share of values at or below it (nulls first) is at least q."""
    ordered = sorted(values, key=lambda x: (x is not None, x if x is not None else 0.0))
    n = len(ordered)
    for k, x in enumerate(ordered, start=1):
        if x is not None and k / n >= q:
            return x
    return None


def _rows():
    rng = random.Random(3)
    rows = [("hot", float(rng.randrange(0, 5000)) / 7.0) for _ in range(6000)]
    rows += [("hot", None) for _ in range(40)]
    rows += [("ties", 1.0)] * 50 + [("ties", 2.0)] * 3
    rows += [("nulls", None)] * 30 + [("nulls", 5.0), ("nulls", 6.0)]
    rows += [("one", 42.0), (None, 3.0), (None, 1.0), (None, None), ("neg", -2.5), ("neg", -0.5), ("neg", 0.0)]
    rows += [("allnull", None), ("allnull", None)]
    return rows


@pytest.mark.parametrize("accuracy", [5, 100, 100_000])
def test_exact_quantiles_match_replay(spark, accuracy):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: tuple(r[name] for name in QUANTILES)
           for r in exact_quantiles(df, ["g"], "v", QUANTILES, accuracy).collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    expected = {g: tuple(_replay(vs, q) for q in QUANTILES.values()) for g, vs in by.items()}
    assert got == expected
    assert got["allnull"] == (None,) * len(QUANTILES)


def test_exact_quantiles_two_keys(spark):
    rows = [(s, w, float(d)) for s in ("a", "b") for w in range(3) for d in range(w * 10 + 5)]
    df = spark.createDataFrame(rows, "s string, w int, d double")
    got = {(r.s, r.w): r.p for r in exact_quantiles(df, ["s", "w"], "d", {"p": 0.9}, 50).collect()}
    by = defaultdict(list)
    for s, w, d in rows:
        by[(s, w)].append(d)
    assert got == {k: _replay(vs, 0.9) for k, vs in by.items()}


def test_exact_quantiles_sketch_every_group_once(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    plan = exact_quantiles(df, ["g"], "v", QUANTILES)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("percentile_approx(") == 1
