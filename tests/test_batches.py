"""Collector batches written by hand, with every type of value and lines that are no batches."""

from __future__ import annotations

import json

from shoplens.sources import batches


def test_typed_values_and_damaged_lines(spark, tmp_path):
    # Made-up spans; the second has nothing but its ids.
    values = {"text": {"stringValue": ""}, "number": {"intValue": "200"}, "plain number": {"intValue": 7}, "part": {"doubleValue": 0.5}, "yes": {"boolValue": True},
              "none": {}, "list": {"arrayValue": {"values": [{"intValue": "1"}, {"stringValue": "a"}]}},
              "map": {"kvlistValue": {"values": [{"key": "k", "value": {"stringValue": "v"}}]}}}
    spans = [{"traceId": "t", "spanId": "a", "name": "GET", "kind": "SPAN_KIND_SERVER", "startTimeUnixNano": "1772409600000000001",
              "endTimeUnixNano": "1772409600000000999", "status": {"code": "STATUS_CODE_OK"}, "attributes": [{"key": k, "value": v} for k, v in values.items()]},
             {"traceId": "t", "spanId": "b"}]
    batch = {"resourceSpans": [{"resource": {"attributes": [{"key": "service.name", "value": {"stringValue": "cart"}}]}, "scopeSpans": [{"spans": spans[:1]}]},
                               {"scopeSpans": [{"spans": spans[1:]}, {}]}, {}]}
    (tmp_path / "batches.json").write_text("\n".join([json.dumps(batch), json.dumps(batch)[:200], "", "{}", "[]"]))
    a, b = batches.read_spans(spark, str(tmp_path)).orderBy("span_id").collect()
    assert (a.kind, a.status_code, a.start_ns, a.end_ns, a.resource, a.parent_span_id) == (
        "SERVER", "OK", 1772409600000000001, 1772409600000000999, {"service.name": "cart"}, None)
    found = dict(a.attributes)
    assert json.loads(found.pop("list")) == values["list"]["arrayValue"]["values"] and json.loads(found.pop("map")) == values["map"]["kvlistValue"]["values"]
    assert found == {"text": "", "number": "200", "plain number": "7", "part": "0.5", "yes": "true", "none": None}
    assert (b.attributes, b.resource, b.events, b.name) == ({}, {}, [], None)
