"""Label rules on metric points checked against a Python replay over rows built here."""

from __future__ import annotations

import datetime as dt
import re

from shoplens.operators.metrics import resource_promote, series_relabel

T = dt.datetime(2026, 3, 1, 12, 0, 0)

RULES = [
    {"action": "drop", "source_labels": ["__name__", "env"], "regex": "db_.*;test"},
    {"action": "keep", "source_labels": ["__name__"], "regex": "(span|db|container)_.*"},
    {"action": "replace", "source_labels": ["service_name"], "regex": "(.+)", "target_label": "service",
     "replacement": "$1"},
    {"action": "replace", "source_labels": ["zone"], "regex": "(.*)-[0-9]+", "target_label": "region",
     "replacement": "$1"},
    {"action": "replace", "source_labels": ["stale"], "regex": "(.*)", "target_label": "stale", "replacement": "$1"},
    {"action": "labelmap", "regex": "k8s_(.+)", "replacement": "$1"},
]

ROWS = [
    ("span_calls", {"service_name": "cart", "k8s_pod": "cart-1", "zone": "eu-3"}),
    ("span_calls", {"service_name": "", "stale": "", "k8s_": "x"}),
    ("db_rows", {"env": "test", "service_name": "pg"}),
    ("db_rows", {"env": "prod", "zone": "nozone", "region": "old"}),
    ("container_mem", None),
    ("container_mem", {"k8s_node": "n1", "node": "stale-node", "stale": "gone"}),
    ("process_cpu", {"service_name": "ad"}),
    ("spanish", {}),
]


def _replay(metric, labels):
    labels = dict(labels or {})
    for rule in RULES:
        regex = re.compile(rule["regex"])

        def source():
            return ";".join(metric if s == "__name__" else labels.get(s, "") for s in rule["source_labels"])

        if rule["action"] in ("keep", "drop"):
            hit = regex.fullmatch(source()) is not None
            if hit != (rule["action"] == "keep"):
                return None
        elif rule["action"] == "replace":
            m = regex.fullmatch(source())
            if m:
                value = m.expand(rule["replacement"].replace("$", "\\"))
                labels.pop(rule["target_label"], None)
                if value:
                    labels[rule["target_label"]] = value
        else:
            copied = {}
            for k, v in labels.items():
                m = regex.fullmatch(k)
                if m:
                    copied[m.expand(rule["replacement"].replace("$", "\\"))] = v
            labels = {**{k: v for k, v in labels.items() if k not in copied}, **copied}
    return labels


def test_relabel_matches_replay(spark):
    df = spark.createDataFrame([(m, lb, T, float(i)) for i, (m, lb) in enumerate(ROWS)],
                               "metric string, labels map<string,string>, ts timestamp, value double")
    got = {int(r.value): dict(r.labels) for r in series_relabel(df, RULES).collect()}
    expected = {}
    for i, (m, lb) in enumerate(ROWS):
        out = _replay(m, lb)
        if out is not None:
            expected[i] = out
    assert got == expected
    assert got[0] == {"service_name": "cart", "service": "cart", "k8s_pod": "cart-1", "pod": "cart-1",
                      "zone": "eu-3", "region": "eu"}
    assert "stale" not in got[1] and 2 not in got and got[4] == {}
    assert got[5]["node"] == "n1" and got[5]["stale"] == "gone"


def test_resource_promote_keeps_existing_labels_and_adds_suffixes(spark):
    # Made-up points: a label that shadows a resource attribute, a missing resource, already-suffixed names.
    rows = [
        ("calls", "counter", None, {"service_name": "mine"}, {"service.name": "cart", "k8s.pod.name": "p1"}),
        ("latency", "histogram", "s", None, {"k8s.pod.uid": "u1"}),
        ("heap", "gauge", "By", {}, None),
        ("requests_total", "counter", "ms", {}, {}),
        ("size_bytes", "gauge", "By", {"a": "b"}, {"other": "x"}),
    ]
    df = spark.createDataFrame(
        [(m, k, u, lb, res, T, float(i)) for i, (m, k, u, lb, res) in enumerate(rows)],
        "metric string, kind string, unit string, labels map<string,string>, resource map<string,string>, "
        "ts timestamp, value double")
    got = {int(r.value): (r.metric, dict(r.labels)) for r in resource_promote(df).collect()}
    assert got == {
        0: ("calls_total", {"service_name": "mine", "k8s_pod_name": "p1"}),
        1: ("latency_seconds", {"k8s_pod_uid": "u1"}),
        2: ("heap_bytes", {}),
        3: ("requests_total_milliseconds_total", {}),
        4: ("size_bytes", {"a": "b"}),
    }
