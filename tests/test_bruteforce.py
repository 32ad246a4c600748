"""Jobs compared with straightforward Python replays over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shoplens.operators import commerce as C
from shoplens.operators import traces as TR
from shoplens.sources.tables import read_table

TTL = dt.timedelta(minutes=60)


def _events(spark, folder):
    ev = read_table(spark, folder, "cart_events").dropDuplicates(["seq"]).collect()
    return sorted(ev, key=lambda r: r.seq)


def replay_cart(events, user, as_of):
    """The cart of ``user`` at ``as_of``, replaying writes one by one in sequence order."""
    lines: dict[str, list] = {}
    last = None
    for e in events:
        if e.user_id != user or e.ts > as_of:
            continue
        action = (e.action or "").strip().lower()
        if action not in ("add", "empty"):
            continue
        if last is not None and e.ts - last > TTL:
            lines = {}
        last = e.ts
        if action == "empty":
            lines = {}
        elif e.product_id is not None:
            pid = e.product_id.strip().upper()
            if pid not in lines:
                lines[pid] = [len(lines) + 1, 0, e.seq]
            lines[pid][1] += e.quantity or 0
    if last is None or as_of - last > TTL:
        return {}
    ordered = sorted(lines.items(), key=lambda kv: kv[1][2])
    return {pid: (i + 1, v[1]) for i, (pid, v) in enumerate(ordered)}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_cart_state_matches_replay(spark, odd_dir, small_dir, which):
    folder = odd_dir if which == "odd" else small_dir
    as_of = dt.datetime(2026, 3, 5, 12, 0, 0)
    events = _events(spark, folder)
    got = {(r.user_id, r.product_id): (r.position, r.quantity)
           for r in C.cart_state(read_table(spark, folder, "cart_events"), "2026-03-05 12:00:00").collect()}
    want = {}
    for user in {e.user_id for e in events}:
        for pid, v in replay_cart(events, user, as_of).items():
            want[(user, pid)] = v
    assert got == want


@pytest.mark.parametrize("which", ["odd", "small"])
def test_carts_at_request_time_match_replay(spark, odd_dir, small_dir, which):
    folder = odd_dir if which == "odd" else small_dir
    events = _events(spark, folder)
    requests = read_table(spark, folder, "checkout_requests").select("request_id", "user_id", "ts")
    got = defaultdict(dict)
    for r in C.carts_at(requests, read_table(spark, folder, "cart_events")).collect():
        got[r.request_id][r.product_id] = (r.position, r.quantity)
    for req in requests.collect():
        assert got.get(req.request_id, {}) == replay_cart(events, req.user_id, req.ts), req.request_id


def loop_states(grid, threshold, hold, keep):
    """Alert states by walking the evaluations one at a time."""
    out = []
    run_start = last_breach = None
    state = "Normal"
    for t, measure, has_data in grid:
        if not has_data:
            state, run_start, last_breach = "NoData", None, None
        elif measure is not None and measure > threshold:
            run_start = t if run_start is None else run_start
            firing = state == "Firing" or (t - run_start) >= hold
            state = "Firing" if firing else "Pending"
            last_breach = t
        else:
            run_start = None
            state = "Firing" if state == "Firing" and t - last_breach < keep else "Normal"
        out.append((t, state))
    return out


def test_trace_context_matches_walk(spark, odd_dir):
    spans = read_table(spark, odd_dir, "spans")
    rows = TR.dedupe_spans(spans).select("trace_id", "span_id", "parent_span_id", "attributes").collect()
    by_key = {(r.trace_id, r.span_id): r for r in rows}
    got = {(r.trace_id, r.span_id): (r.root_span_id, r.depth, r.session_id, r.synthetic)
           for r in TR.trace_context_inherit(spans).collect()}
    for key, r in by_key.items():
        depth, cur, sess, syn = 0, r, None, None
        while True:
            attrs = cur.attributes or {}
            sess = sess if sess is not None else attrs.get("session.id")
            syn = syn if syn is not None else attrs.get("synthetic_request")
            parent = by_key.get((cur.trace_id, cur.parent_span_id)) if cur.parent_span_id else None
            if parent is None:
                break
            cur, depth = parent, depth + 1
        assert got[key] == (cur.span_id, depth, sess, syn == "true"), key


def test_stream_span_metrics_equal_batch(spark, odd_dir):
    from shoplens.plans import streaming, traces
    def norm(df):
        return sorted(((tuple(r[:6]), round(r[6], 6), tuple(r[7])) for r in df.collect()), key=repr)
    assert norm(streaming.stream_span_metrics(spark, odd_dir)) == norm(traces.span_metrics(spark, odd_dir))


def test_stream_cart_state_equals_batch_at_latest_time(spark, odd_dir):
    from shoplens.plans import streaming
    ev = read_table(spark, odd_dir, "cart_events")
    latest = ev.agg(F.max("ts")).first()[0]
    batch = {tuple(r) for r in C.cart_state(ev, latest.isoformat(sep=" ")).collect()}
    stream = {tuple(r) for r in streaming.stream_cart_state(spark, odd_dir).collect()}
    assert stream == batch


def test_flag_asof_matches_scan(spark, odd_dir):
    from shoplens.plans import traces
    spans = TR.dedupe_spans(read_table(spark, odd_dir, "spans")).where(F.col("service_name") == "payments").collect()
    changes = [r for r in read_table(spark, odd_dir, "flag_changes").collect() if r.flag == "paymentFailure"]
    got = {(r.trace_id, r.span_id): r.value for r in traces.flag_asof(spark, odd_dir).collect()}
    for s in spans:
        start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=s.start_ns // 1000)
        live = [c for c in changes if c.ts <= start]
        want = "0"
        if live:
            best = max(live, key=lambda c: (c.ts, c.default_variant or "", c.state or ""))
            if best.state == "ENABLED" and best.default_variant in (best.variants or {}):
                want = best.variants[best.default_variant]
        assert got[(s.trace_id, s.span_id)] == want


def test_recommendations_properties(spark, odd_dir):
    from shoplens.plans import commerce
    catalog = {r.id for r in read_table(spark, odd_dir, "products").select("id").collect()}
    reqs = {(r.trace_id, r.span_id): r.param for r in
            C.requests_from_spans(read_table(spark, odd_dir, "spans"), "/api/recommendations", "productIds").collect()}
    first = {(r.trace_id, r.span_id): (list(r.recommended), r.n) for r in commerce.recommend_products(spark, odd_dir).collect()}
    again = {(r.trace_id, r.span_id): (list(r.recommended), r.n) for r in commerce.recommend_products(spark, odd_dir).collect()}
    assert first == again
    assert set(first) == {k for k, v in reqs.items() if v is not None}
    for key, (rec, n) in first.items():
        asked = {x.strip() for x in reqs[key].split(",")}
        assert len(rec) == len(set(rec)) == n
        assert set(rec) <= catalog - asked
        assert n == min(5, len(catalog - asked))


def test_ads_match_keys_in_order(spark, odd_dir):
    from shoplens.plans import commerce
    ads = sorted((r.category, r.ad_id) for r in read_table(spark, odd_dir, "ads").collect())
    all_ids = {a for _, a in ads}
    reqs = {(r.trace_id, r.span_id): r.param for r in
            C.requests_from_spans(read_table(spark, odd_dir, "spans"), "/api/data", "contextKeys").collect()}
    for r in commerce.ads_select(spark, odd_dir).collect():
        keys = [k for k in (reqs[(r.trace_id, r.span_id)] or "").split(",") if k]
        want = [a for k in keys for c, a in ads if c == k]
        assert r.request_type == ("TARGETED" if keys else "NOT_TARGETED")
        if want:
            assert (r.response_type, list(r.ads)) == ("TARGETED", want)
        else:
            assert r.response_type == "RANDOM" and r.n_ads == 2 and set(r.ads) <= all_ids


def _hist_quantile(cum, bounds, q):
    total = cum[-1]
    if not total:
        return None
    rank = q * total
    for i, c in enumerate(cum):
        if c >= rank:
            if i == len(bounds):
                return bounds[-1]
            lo = 0.0 if i == 0 else bounds[i - 1]
            below = 0 if i == 0 else cum[i - 1]
            return lo + (bounds[i] - lo) * (rank - below) / (c - below)
    return None


def test_histogram_quantile_and_mean_match_replay(spark, small_dir):
    from shoplens.plans import metrics
    pts = [r for r in read_table(spark, small_dir, "metric_points").collect()
           if r.metric == "span_duration_ms" and r.kind == "histogram"]
    series = defaultdict(dict)
    for p in pts:
        key = tuple(sorted(p.labels.items()))
        cand = (p["count"], p["sum"], list(p.bucket_counts), list(p.bounds))
        series[key][p.ts] = max(series[key].get(p.ts, cand), cand)
    buckets = defaultdict(lambda: defaultdict(int))
    sums = defaultdict(lambda: [0, 0.0])
    for key, by_ts in series.items():
        labels = dict(key)
        prev = None
        for ts in sorted(by_ts):
            cur = by_ts[ts]
            if prev is not None:
                reset = cur[0] < prev[0]
                d_counts = cur[2] if reset else [a - b for a, b in zip(cur[2], prev[2])]
                d_count = cur[0] if reset else cur[0] - prev[0]
                d_sum = cur[1] if reset else cur[1] - prev[1]
                hour = ts.replace(minute=0, second=0, microsecond=0)
                for le, n in zip(cur[3] + [float("inf")], d_counts):
                    buckets[(labels.get("service_name"), hour)][le] += n
                s = sums[(hour, labels.get("service_name"), labels.get("span_name"))]
                s[0] += d_count
                s[1] += d_sum
            prev = cur
    got = {(r.service_name, r.hour): r for r in metrics.histogram_quantile(spark, small_dir).collect()}
    assert set(got) == set(buckets)
    for key, per_le in buckets.items():
        les = sorted(per_le)
        cum, acc = [], 0
        for le in les:
            acc += per_le[le]
            cum.append(acc)
        finite = [le for le in les if le != float("inf")]
        row = got[key]
        assert row.total == cum[-1]
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99), ("p999", 0.999)):
            want = _hist_quantile(cum, finite, q)
            assert (row[name] is None and want is None) or abs(row[name] - want) < 1e-9, (key, name)
    mean = {(r.hour, r.service_name, r.span_name): r for r in metrics.mean_latency(spark, small_dir).collect()}
    assert set(mean) == set(sums)
    for key, (n, total) in sums.items():
        assert mean[key].count_increase == n
        assert (mean[key].mean is None) if n == 0 else abs(mean[key].mean - total / n) < 1e-9


def _decode(record):
    import json
    import re
    try:
        order = json.loads(bytes(record.value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        order = None
    ok = isinstance(order, dict) and bool(order.get("orderId"))
    tp = next((bytes(h.value).decode("utf-8", "replace") for h in (record.headers or []) if h.key == "traceparent"),
              None)
    m = re.fullmatch(r"00-([0-9a-fA-F]{32})-([0-9a-fA-F]{16})-([0-9a-fA-F]{2})", tp or "")
    return ok, (order if ok else None), (m.group(1).lower() if ok and m else None)
