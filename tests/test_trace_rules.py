"""Trace rules and shop counters on hand-worked rows, made up for the test."""

from __future__ import annotations

import datetime as dt

from shoplens.operators.shop_counters import call_counters
from shoplens.operators.traces import trace_assert
from shoplens.sources.tables import SCHEMAS

SPANS = ("trace_id string, span_id string, parent_span_id string, name string, kind string, "
         "attributes map<string,string>")


def test_trace_rules(spark):
    spans = spark.createDataFrame([
        ("t1", "a", None, "POST /api/checkout", "SERVER", {"url.path": "/api/checkout"}),
        ("t1", "b", "a", "charge", "CLIENT", {"rpc.method": "Charge", "code": "0"}),
        ("t1", "b", "a", "charge", "CLIENT", {"rpc.method": "Charge", "code": "0"}),
        ("t1", "c", "a", "charge", "CLIENT", {"rpc.method": "Charge", "code": "13"}),
        ("t2", "a", None, "POST /api/checkout", "SERVER", {"url.path": "/api/checkout"}),
        ("t3", "a", None, "GET /", "SERVER", {"url.path": "/"}),
        ("t4", "b", "a", "no root", "SERVER", None)], SPANS)
    rules = spark.createDataFrame([
        ("all-charged", "/api/", {"rpc.method": "Charge"}, "code", None, "=", "0"),
        ("charged-twice", "/api/", {"rpc.method": "Charge", "kind": "CLIENT"}, None, None, ">=", "2"),
        ("no-mail", "/api/", {"rpc.method": "Mail"}, None, None, "=", "0"),
        ("in-dollars", "/api/", {}, None, "$.cost.currency", "=", "USD")], SCHEMAS["trace_rules"])
    orders = spark.createDataFrame([("t1", '{"cost": {"currency": "USD"}}'), ("t3", "{")], "trace_id string, value string")
    found = {(r.trace_id, r.rule_id): (r.matched, r.passed) for r in trace_assert(spans, rules, orders).collect()}
    assert found == {
        ("t1", "all-charged"): (2, False), ("t1", "charged-twice"): (2, True), ("t1", "no-mail"): (0, True),
        ("t1", "in-dollars"): (1, True),
        ("t2", "all-charged"): (0, False), ("t2", "charged-twice"): (0, False), ("t2", "no-mail"): (0, True)}


def test_call_counters(spark):
    at = dt.datetime(2026, 3, 2, 10, 30)
    calls = spark.createDataFrame([
        (1, at, "charge", True, "usd", None, None, None, None), (1, at, "charge", True, "usd", None, None, None, None),
        (2, at, "charge", True, "", None, None, None, None), (3, at, "charge", None, "USD", None, None, None, None),
        (4, at, "convert", True, "USD", None, None, None, None), (5, at, "convert", False, "USD", None, None, None, None),
        (6, at, "recommend", True, None, None, None, ["a", "b"], None), (7, at, "recommend", True, None, None, None, None, None),
        (8, at, "quote", True, None, None, None, None, 3), (9, at, "quote", True, None, None, None, None, None),
        (10, at, "ads", True, None, "TARGETED", "RANDOM", None, None)], SCHEMAS["shop_calls"])
    found = {(r["counter"], r["_d"]): r["value"] for r in call_counters(calls).collect()}
    assert found == {
        ("payments", '{"currency":"USD"}'): 1, ("payments", "{}"): 1, ("conversions", '{"currency":"USD"}'): 1,
        ("recommendation_requests", "{}"): 2, ("products_recommended", "{}"): 2, ("shipping_quotes", "{}"): 2,
        ("items_quoted", "{}"): 3, ("ad_requests", '{"request":"TARGETED","response":"RANDOM"}'): 1}
