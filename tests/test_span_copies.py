"""Reports that count a re-exported span once: what they return and what the de-duplication moves (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import re

from shoplens.operators import reports as R
from shoplens.operators import traces as TR
from shoplens.session import materialize

HOUR_NS = 3_600_000_000_000


def test_dns_error_rate_moves_a_flag_instead_of_texts(spark):
    http, lookup = {"http.request.method": "GET"}, "dial tcp: lookup cart: no such host"
    rows = [("t", "1", "web", lookup, 1, http), ("t", "1", "web", lookup, 1, http), ("t", "2", "web", None, 2, http),
            ("t", "3", "web", "", 3, {"rpc.system": "grpc", "error.message": lookup}), ("t", "4", "web", "", 4, http),
            ("t", "5", "web", lookup, 5, {}), ("t", "6", "web", lookup, 6, None), ("u", "1", None, None, 7, http)]
    spans = spark.createDataFrame(rows, "trace_id string, span_id string, service_name string, status_message string, "
                                        "start_ns bigint, attributes map<string,string>")
    rates = TR.dns_error_rate(spans, by=["service_name"])
    got = {r.service_name: (r.eligible, r.dns_errors, r.rate, r.partial) for r in rates.collect()}
    assert got == {"web": (4, 2, 0.5, True), None: (1, 0, 0.0, False)}
    plan = rates._jdf.queryExecution().optimizedPlan().toString()
    assert "first(start_ns" in plan and not re.search(r"first\((attributes|status_message)", plan)


def test_flag_impact_drops_copies_before_spans_meet_changes(spark, monkeypatch):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    day_ns = int(day.timestamp()) * 1_000_000_000
    both = {"on": "1", "off": "0"}
    changes = spark.createDataFrame(
        [(f, "ENABLED", v, both, day + dt.timedelta(hours=h)) for f, v, h in (("a", "off", 0), ("a", "on", 10), ("b", "off", 0), ("b", "on", 10.5))],
        "flag string, state string, default_variant string, variants map<string,string>, ts timestamp")
    rows = [("t", "1", "web", "OK", 10.25), ("t", "1", "web", "OK", 10.25), ("t", "2", "web", "ERROR", 9.25),
            ("t", "3", "web", "OK", 5.0), ("t", "4", None, "OK", 10.25), ("t", "5", "web", "OK", 11.5)]
    spans = spark.createDataFrame([(t, s, n, c, day_ns + int(h * HOUR_NS), day_ns + int(h * HOUR_NS) + 7_000_000) for t, s, n, c, h in rows],
                                  "trace_id string, span_id string, service_name string, status_code string, start_ns bigint, end_ns bigint")
    written = {}

    def keep(df, name):
        written[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(df, name)

    monkeypatch.setattr(R, "materialize", keep)
    got = {(r.flag, r.service): (r.spans_before, r.spans_after, r.error_rate_before, r.error_rate_after, r.p95_before, r.p95_after)
           for r in R.flag_impact(changes, spans).collect()}
    assert got == {("a", "web"): (1, 1, 1.0, 0.0, 7.0, 7.0), ("b", "web"): (1, 0, 0.0, None, 7.0, None)}
    assert re.search(r"Aggregate \[trace_id#\d+, span_id#\d+\]", written["flag-windows"])
