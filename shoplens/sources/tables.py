"""Declared schemas of the shop's raw tables and a reader that uses them.

Reading with a declared schema keeps jobs independent of file inference and
lets the Parquet reader prune columns and push filters from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STRING_MAP = "map<string,string>"

SCHEMAS: dict[str, str] = {
    "spans": (
        "trace_id string, span_id string, parent_span_id string, service_name string, "
        "name string, kind string, status_code string, status_message string, "
        f"start_ns bigint, end_ns bigint, attributes {STRING_MAP}, resource {STRING_MAP}, "
        f"events array<struct<ts:timestamp,name:string,attributes:{STRING_MAP}>>"
    ),
    "metric_points": (
        f"metric string, kind string, unit string, labels {STRING_MAP}, resource {STRING_MAP}, "
        "ts timestamp, value double, bounds array<double>, bucket_counts array<bigint>, "
        "count bigint, sum double, "
        "exemplars array<struct<ts:timestamp,value:double,trace_id:string,span_id:string>>"
    ),
    "log_records": (
        "ts timestamp, observed_ts timestamp, service_name string, severity_text string, "
        "severity_number int, body string, trace_id string, span_id string, "
        f"attributes {STRING_MAP}, resource {STRING_MAP}"
    ),
    "log_lines": "file string, line_no bigint, value string",
    "cluster_objects": "ts timestamp, body string",
    "order_records": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, headers array<struct<key:string,value:binary>>"
    ),
    "cart_events": (
        "seq bigint, ts timestamp, user_id string, action string, product_id string, quantity int"
    ),
    "checkout_requests": (
        "request_id string, ts timestamp, user_id string, user_currency string, "
        "address struct<street_address:string,city:string,state:string,country:string,zip_code:string>, "
        "email string, "
        "credit_card struct<number:string,cvv:int,expiration_year:int,expiration_month:int>"
    ),
    "products": (
        "id string, name string, description string, picture string, "
        "price_currency_code string, price_units bigint, price_nanos int, "
        "categories array<string>, created_at timestamp, updated_at timestamp"
    ),
    "exchange_rates": "currency_code string, per_eur double",
    "ads": "ad_id bigint, category string, redirect_url string, text string",
    "flag_changes": (
        f"ts timestamp, flag string, state string, default_variant string, variants {STRING_MAP}"
    ),
    "shop_calls": (
        "call_id bigint, ts timestamp, operation string, ok boolean, currency_code string, "
        "ad_request_type string, ad_response_type string, product_ids array<string>, number_of_items bigint"
    ),
    "incident_spans": (
        "trace_id string, span_id string, parent_span_id string, service_name string, "
        "name string, kind string, status_code string, status_message string, "
        f"start_ns bigint, end_ns bigint, attributes {STRING_MAP}"
    ),
    "sample_arrivals": (
        f"arrival_id bigint, received_at timestamp, metric string, labels {STRING_MAP}, ts timestamp, value double"
    ),
    "trace_rules": (
        f"rule_id string, path string, selector {STRING_MAP}, attribute string, json_path string, "
        "op string, expected string"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).spans``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
