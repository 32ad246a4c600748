"""Ledger operators checked against Python replays over small topic records built here.

The records are made up for the test: redeliveries, a product listed twice,
empty and missing item lists, arrival ties broken by partition, undecodable
payloads and a malformed trace header.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from shoplens.sources import orders as O

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
TRACE = "00-" + "ab" * 16 + "-" + "cd" * 8 + "-01"


def _order(oid, items, tracking, city="Springfield", ship_units=5):
    body = {"orderId": oid, "shippingTrackingId": tracking,
            "shippingCost": {"currencyCode": "USD", "units": ship_units, "nanos": 0},
            "shippingAddress": {"streetAddress": "1 Main St", "city": city, "state": "ST",
                                "country": "US", "zipCode": "00001"}}
    if items is not None:
        body["items"] = [{"item": {"productId": p, "quantity": q},
                          "cost": {"currencyCode": c, "units": u, "nanos": n}} for p, q, c, u, n in items]
    return json.dumps(body)


# (partition, offset, seconds after T0, value, traceparent)
RECORDS = [
    (0, 0, 10, _order("o1", [("A", 2, "USD", 1, 500_000_000), ("B", 1, "USD", 3, 0)], "T1"), TRACE),
    (0, 5, 20, _order("o1", [("A", 9, "USD", 7, 0)], "T1", city="Elsewhere"), TRACE),
    (1, 0, 15, _order("o2", [("C", 1, "EUR", 2, 0), ("C", 3, "EUR", 9, 0)], None), "not-a-traceparent"),
    (1, 1, 12, _order("o3", [], "T3"), TRACE),
    (1, 2, 13, _order("o4", None, "T4"), None),
    (0, 9, 30, _order("o5", [("D", 1, "USD", 0, 0)], "T5"), TRACE),
    (1, 3, 30, _order("o5", [("E", 1, "USD", 0, -1)], "T5b"), TRACE),
    (0, 10, 40, "not json at all", TRACE),
    (1, 4, 41, json.dumps({"orderId": "", "items": []}), TRACE),
    (1, 5, 42, _order("o6", [("F", 2, "USD", -1, 0)], "T6"), TRACE),
    (0, 11, 43, _order("o7", [("G", 1, "", 1, -5), ("H", 1, None, 0, 0), ("I", 1, "USD", 0, 1_000_000_000),
                              ("J", 1, "JPY", -2, -3)], "T7"), TRACE),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = []
    for part, off, secs, value, tp in RECORDS:
        headers = [("traceparent", tp.encode())] if tp is not None else []
        rows.append((None, value.encode(), "orders", part, off, T0 + dt.timedelta(seconds=secs), headers))
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "headers array<struct<key:string,value:binary>>")
    return O.order_ingest(spark.createDataFrame(rows, schema))


def _parsed():
    """(arrival, order dict) for every record that decodes to an order with an id."""
    out = []
    for part, off, secs, value, _ in RECORDS:
        try:
            order = json.loads(value)
        except ValueError:
            continue
        if isinstance(order, dict) and order.get("orderId"):
            out.append(((T0 + dt.timedelta(seconds=secs), part, off), order))
    return sorted(out, key=lambda x: x[0])


def _first():
    first = {}
    for arrival, order in _parsed():
        first.setdefault(order["orderId"], (arrival, order))
    return first


def test_rejects_and_trace_context(decoded):
    rows = {(r.partition, r.offset): r for r in decoded.collect()}
    assert not rows[(0, 10)].ok and rows[(0, 10)].error == "bad payload"
    assert not rows[(1, 4)].ok and rows[(1, 4)].order_id is None
    assert rows[(0, 0)].trace_id == "ab" * 16 and rows[(0, 0)].parent_span_id == "cd" * 8
    assert rows[(1, 0)].ok and rows[(1, 0)].trace_id is None
    assert rows[(1, 2)].ok and rows[(1, 2)].trace_id is None


def test_normalize_splits_every_record(decoded):
    got = sorted(((r.entity, r.order_id, r.product_id, r.quantity, r.tracking_id)
                  for r in O.order_normalize(decoded).collect()), key=str)
    expected = []
    for _, o in _parsed():
        expected.append(("order", o["orderId"], None, None, None))
        for i in o.get("items") or []:
            expected.append(("orderitem", o["orderId"], i["item"]["productId"], i["item"]["quantity"], None))
        expected.append(("shipping", o["orderId"], None, None, o.get("shippingTrackingId")))
    assert got == sorted(expected, key=str)


def _gaps_by_scan(rows):
    """Integrity problems by plain loops over (entity, order_id, product_id, tracking_id) rows."""
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    order_ids = {r[1] for r in by["order"] if r[1] is not None}
    item_ids = {r[1] for r in by["orderitem"] if r[1] is not None}
    ship_ids = {r[1] for r in by["shipping"] if r[1] is not None}
    out = []

    def counts(rs, key):
        c = defaultdict(int)
        for r in rs:
            c[key(r)] += 1
        return c

    per_order = counts(by["order"], lambda r: r[1])
    for oid, n in per_order.items():
        if oid is None or oid not in item_ids:
            out.append(("order_without_items", oid, n))
        if oid is None or oid not in ship_ids:
            out.append(("order_without_shipping", oid, n))
        if n > 1:
            out.append(("duplicate_order", oid, n))
    for entity, name in (("orderitem", "orphan_item"), ("shipping", "orphan_shipping")):
        for oid, n in counts([r for r in by[entity] if r[1] is None or r[1] not in order_ids], lambda r: r[1]).items():
            out.append((name, oid, n))
    for (oid, pid), n in counts(by["orderitem"], lambda r: (r[1], r[2])).items():
        if n > 1:
            out.append(("duplicate_item", "|".join(v for v in (oid, pid) if v is not None), n))
    for tid, n in counts([r for r in by["shipping"] if r[3] is not None], lambda r: r[3]).items():
        if n > 1:
            out.append(("duplicate_shipping", tid, n))
    return sorted(out, key=str)
