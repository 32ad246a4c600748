"""Rules over many subjects against a walk through every minute, and holds just missed and just met."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from shoplens.operators import alert_rules as R
from shoplens.sources.cluster import k8s_object_flatten

START = dt.datetime(2026, 3, 2)
MINUTE = dt.timedelta(minutes=1)


def walk(measures, conditions):
    """State changes by visiting every step of every subject."""
    values = {(m, s, t): v for m, s, t, v in measures if v is not None}
    out = []
    for rule in {c.rule for c in conditions}:
        mine = [c for c in conditions if c.rule == rule]
        step = dt.timedelta(seconds=mine[0].step)
        breach = {}
        for subject, t in {(s, t) for m, s, t in values if m in {c.measure for c in mine}}:
            found = [values.get((c.measure, subject, t)) for c in mine]
            if None not in found:
                breach[subject, t] = all((c.above is None or v > c.above) and (c.below is None or v < c.below) for c, v in zip(mine, found, strict=True))
        times = [t for _, t in breach]
        first, last = min(times, default=START), max(times, default=START)
        for subject in {s for s, _ in breach}:
            t, state, since = first, "Normal", None
            while t <= last:
                broken = breach.get((subject, t))
                since = (since or t) if broken else None
                new = "NoData" if broken is None else "Normal" if not broken else "Firing" if t - since >= mine[0].hold * step else "Pending"
                if new != state:
                    out.append((rule, subject, t, state, new))
                t, state = t + step, new
    return sorted(out)


def test_changes_match_a_walk(spark):
    pick = random.Random(4)
    # Made-up measures with gaps, for subjects that live for different spans of time.
    rows = []
    for subject in range(12):
        first, last = sorted(pick.sample(range(90), 2))
        for n in range(first, last + 1):
            rows += [(m, f"pod {subject}", START + n * MINUTE, pick.choice([0.1, 0.5, 1.0, 1.0, 1.0, None])) for m in ("a", "b") if pick.random() < 0.9]
    rules = [R.Condition("high", "a", above=0.5, hold=2), R.Condition("at once", "b", above=0.5), R.Condition("middle", "a", above=0.2, below=0.8, hold=1),
             R.Condition("both", "a", above=0.2, hold=3), R.Condition("both", "b", below=1.5, hold=3)]
    table = spark.createDataFrame(rows, "measure string, subject string, t timestamp, value double")
    assert sorted(map(tuple, R.rule_changes(table, rules).collect())) == walk(rows, rules)
    assert R.rule_changes(table.limit(0), rules).count() == 0


@pytest.mark.parametrize(("steps", "fires"), [(2, False), (3, True)])
@pytest.mark.parametrize("rule", [c for c in R.POD_RULES + R.SHOP_RULES if c.hold == 2], ids=lambda c: c.rule)
def test_breach_just_short_of_and_at_its_hold(spark, rule, steps, fires):
    rows = [(rule.measure, "x", START + n * MINUTE, rule.above + (1.0 if 1 <= n <= steps else -1.0)) for n in range(6)]
    found = R.rule_changes(spark.createDataFrame(rows, "measure string, subject string, t timestamp, value double"), [rule]).collect()
    assert ("Firing" in {r.to_state for r in found}) == fires


def test_growth_alert_over_hours_holds_and_lapses(spark):
    # Made-up growth: too fast in the second, third and fourth hour, and no measure in the sixth.
    rule = R.Condition("growth", "growth per hour", above=10, hold=2, step=3600)
    rows = [(rule.measure, "shop", START + n * 60 * MINUTE, value) for n, value in ((0, 1.0), (1, 20.0), (2, 20.0), (3, 20.0), (4, 1.0), (6, 20.0))]
    found = R.rule_changes(spark.createDataFrame(rows, "measure string, subject string, t timestamp, value double"), [rule])
    assert [(r.t.hour, r.from_state, r.to_state) for r in found.orderBy("t").collect()] == [
        (1, "Normal", "Pending"), (3, "Pending", "Firing"), (4, "Firing", "Normal"), (5, "Normal", "NoData"), (6, "NoData", "Pending")]


def plain_measures(points):
    """Pod measures by looking at each minute's window anew."""
    series, largest = defaultdict(dict), {}
    for p in points:
        if p.value is not None and not math.isnan(p.value) and p.labels.get("k8s_pod_name") is not None:
            key = (p.metric, tuple(sorted(p.labels.items())), p.ts)
            largest[key] = max(largest.get(key, p.value), p.value)
    for (metric, labels, ts), value in largest.items():
        series[metric, labels][ts] = value
    found = defaultdict(list)
    for (metric, labels), values in series.items():
        before = None
        for ts in sorted(values):
            value = values[ts]
            if metric.endswith("_total"):
                value, before, first = (value if before is not None and value < before else value - (before or 0)), value, before is None
                if first:
                    continue
            found[dict(labels)["k8s_pod_name"], metric, dict(labels).get("state")].append((ts, value))
    out = {}
    for pod in {k[0] for k in found}:
        for measure in {p.measure for p in R.POD_PARTS}:
            parts = [p for p in R.POD_PARTS if p.measure == measure]
            windows = defaultdict(dict)
            for i, part in enumerate(parts):
                for (owner, metric, state), values in found.items():
                    if owner == pod and metric == part.metric and part.state in (None, state):
                        for ts, value in values:
                            minute = ts.replace(second=0, microsecond=0)
                            for k in range(part.window):
                                windows[minute + (k + (ts != minute)) * MINUTE].setdefault(i, []).append(value)
            for t, held in windows.items():
                if len(held) == len(parts):
                    values = [(sum if p.metric.endswith("_total") else max)(held[i]) for i, p in enumerate(parts)]
                    over, under = (sum(v for p, v in zip(parts, values, strict=True) if getattr(p, side)) for side in ("over", "under"))
                    if not any(p.under for p in parts):
                        out[measure, pod, t] = over
                    elif under:
                        out[measure, pod, t] = over / under
    return out
