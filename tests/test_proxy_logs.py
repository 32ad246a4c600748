"""Proxy access-log parsing (golden lines) and route classification (first-match replay)."""

from __future__ import annotations

import datetime as dt

from shoplens.operators.logs import PROXY_ROUTES, route_classify

# Made-up access-log lines in the proxy's layout, plus a torn line and a line with an unreadable time.
LINES = [
    '[2026-03-01T12:00:00.123Z] "GET /api/products?currency=USD HTTP/1.1" 200 - via_upstream - "-" 0 1234 15 14 '
    '"10.0.0.1" "python-requests/2.31" "abc-123" "frontend-proxy:8080" "10.0.0.5:8080" frontend 10.0.0.5:40000 -',
    '[2026-03-01T12:00:02Z] "POST /api/cart HTTP/2" 503 UF upstream_reset - "connection refused" 120 0 3 - '
    '"-" "-" "req-2" "frontend-proxy:8080" "-" frontend',
    '[2026-03-01T12:00:03Z] "GET /',
    '[not-a-time] "GET /search?q=a?b HTTP/1.1" 404 - via_upstream - "-" 0 9 1 1 "-" "curl/8" "r4" "host" "up:1" fe',
    "",
]


def _first_match(path):
    if path is None:
        return None, None, None, None
    for i, (kind, match, cluster, redirect, rewrite) in enumerate(PROXY_ROUTES, start=1):
        if (kind == "exact" and path == match) or (kind == "prefix" and path.startswith(match)):
            return i, cluster, redirect, (rewrite + path[len(match):]) if rewrite is not None else path
    return None, None, None, path


def test_route_classify_matches_first_match_replay(spark):
    paths = ["/loadgen", "/loadgen/", "/loadgen/stats", "/loadgenx", "/otlp-http/v1/traces", "/jaeger",
             "/jaeger/ui/search", "/grafana", "/grafana/d/abc", "/images/products/x.jpg", "/flagservice/flags",
             "/feature", "/featureflags/edit", "/", "/api/cart", "", "loadgen", None, "/IMAGES/a.png"]
    df = spark.createDataFrame([("access.log", i, p) for i, p in enumerate(paths)],
                               "file string, line_no int, path string")
    got = {r.line_no: (r.route, r.cluster, r.redirect, r.rewritten_path) for r in route_classify(df).collect()}
    assert got == {i: _first_match(p) for i, p in enumerate(paths)}
    assert got[0] == (1, None, "/loadgen/", "/loadgen")
    assert got[9][1:] == ("image-provider", None, "/products/x.jpg")
