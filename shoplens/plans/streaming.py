"""Streaming jobs over a folder of tables, run over everything available and then stopped.

Outputs and checkpoints live in the session's shared output and checkpoint
folders, one per job and input folder, so running a job again resumes from
its checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.alerts import CART_HOLD_SECONDS, CART_KEEP_SECONDS, CART_LATENCY_METRIC, CART_LATENCY_THRESHOLD
from shoplens.session import job_path, stream_checkpoint
from shoplens.sources.tables import read_table
from shoplens.streaming import jobs as J
from shoplens.streaming.common import table_stream


def _paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    return job_path(spark, name, folder), stream_checkpoint(spark, name, folder)


def stream_order_count(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_order_count", folder)
    return J.stream_order_count(table_stream(spark, folder, "order_records"), out, ckpt)


def stream_order_ledger(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_order_ledger", folder)
    return J.stream_order_ledger(table_stream(spark, folder, "order_records"), out, ckpt)


def stream_span_metrics(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_span_metrics", folder)
    return J.stream_span_metrics(table_stream(spark, folder, "spans"), out, ckpt)


def stream_sliding_quantile(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_sliding_quantile", folder)
    return J.stream_sliding_quantile(table_stream(spark, folder, "spans"), out, ckpt)


def stream_late_samples(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_late_samples", folder)
    return J.stream_late_samples(table_stream(spark, folder, "metric_points"), out, ckpt)


def stream_alert_state(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_alert_state", folder)
    return J.stream_alert_state(table_stream(spark, folder, "metric_points"), CART_LATENCY_METRIC, out, ckpt,
                                CART_LATENCY_THRESHOLD, CART_HOLD_SECONDS, CART_KEEP_SECONDS)


def stream_cart_state(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_cart_state", folder)
    return J.stream_cart_state(table_stream(spark, folder, "cart_events"), out, ckpt)


def stream_catalog_enrich(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_catalog_enrich", folder)
    return J.stream_catalog_enrich(table_stream(spark, folder, "cart_events"),
                                   lambda: read_table(spark, folder, "products"), out, ckpt)
