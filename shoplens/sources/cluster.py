"""Cluster watch records: parse the JSON bodies of Event, Pod and Node objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TERMINATED = "struct<reason:string,exitCode:int>"
_CONTAINER = (
    "struct<name:string,restartCount:int,ready:boolean,"
    f"state:struct<running:struct<startedAt:string>,terminated:{_TERMINATED},waiting:struct<reason:string>>,"
    f"lastState:struct<running:struct<startedAt:string>,terminated:{_TERMINATED},waiting:struct<reason:string>>>"
)
WATCH_SCHEMA = (
    "struct<type:string,object:struct<kind:string,"
    "metadata:struct<name:string,namespace:string,uid:string,labels:map<string,string>>,"
    "reason:string,type:string,note:string,"
    "regarding:struct<kind:string,name:string,namespace:string,uid:string>,"
    "spec:struct<nodeName:string>,"
    f"status:struct<phase:string,podIP:string,containerStatuses:array<{_CONTAINER}>,"
    "conditions:array<struct<type:string,status:string>>>>>"
)


def parse_objects(objects: DataFrame) -> DataFrame:
    """Distinct watch records with ``parse_ok`` and the parsed object ``o``."""
    d = objects.dropDuplicates(["ts", "body"])
    valid = F.expr("try_parse_json(body)").isNotNull()
    return d.select("ts", valid.alias("parse_ok"),
                    F.when(valid, F.from_json("body", WATCH_SCHEMA)["object"]).alias("o"))


def _condition(conds, kind: str):
    return F.get(F.filter(conds, lambda c: c["type"] == F.lit(kind)), 0)["status"]


def k8s_object_flatten(objects: DataFrame) -> DataFrame:
    """Per-kind columns: one row per Event, one per Pod container, one per Node.

    Node conditions are found by type, in any order; a pod without container
    statuses gives one row with null container fields. Invalid JSON gives one
    row with ``parse_ok`` false.
    """
    p = parse_objects(objects)
    kind = F.col("o.kind")
    is_event = kind == "Event"
    is_pod = kind == "Pod"
    is_node = kind == "Node"
    exploded = p.select("*", F.explode_outer(F.when(is_pod, F.col("o.status.containerStatuses"))).alias("c"))
    state = F.when(F.col("c.state.running").isNotNull(), F.lit("Running")).otherwise(
        F.coalesce(F.col("c.state.terminated.reason"), F.col("c.state.waiting.reason")))
    conds = F.col("o.status.conditions")

    def when(cond, expr, dtype="string"):
        return F.when(F.coalesce(cond, F.lit(False)), expr).otherwise(F.lit(None)).cast(dtype)

    return exploded.select(
        "ts", "parse_ok", kind.alias("kind"),
        when(is_event, F.col("o.reason")).alias("reason"),
        when(is_event, F.col("o.type")).alias("event_type"),
        when(is_event, F.col("o.note")).alias("note"),
        F.when(is_event, F.col("o.regarding.name")).when(is_pod, F.col("o.metadata.name")).alias("pod"),
        F.when(is_event, F.coalesce(F.col("o.regarding.namespace"), F.col("o.metadata.namespace")))
        .when(is_pod, F.col("o.metadata.namespace")).alias("namespace"),
        when(is_pod, F.col("o.metadata.uid")).alias("uid"),
        when(is_pod, F.col("o.status.phase")).alias("phase"),
        when(is_pod, F.col("c.name")).alias("container"),
        when(is_pod, F.col("c.restartCount"), "int").alias("restarts"),
        when(is_pod, F.col("c.ready"), "boolean").alias("ready"),
        when(is_pod & F.col("c").isNotNull(), state).alias("state"),
        when(is_pod, F.col("c.lastState.terminated.reason")).alias("last_reason"),
        when(is_pod, F.col("c.lastState.terminated.exitCode"), "int").alias("last_exit_code"),
        when(is_node, F.col("o.metadata.name")).alias("node"),
        when(is_node, _condition(conds, "Ready")).alias("node_ready"),
        when(is_node, _condition(conds, "MemoryPressure")).alias("memory_pressure"),
        when(is_node, _condition(conds, "DiskPressure")).alias("disk_pressure"),
    )


def pod_versions(objects: DataFrame, workload_label: str = "app.kubernetes.io/name") -> DataFrame:
    """Pod records with an IP: ``(ip, ts, name, namespace, uid, workload, node)``."""
    p = parse_objects(objects).where(F.col("parse_ok") & (F.col("o.kind") == "Pod")
                                     & F.col("o.status.podIP").isNotNull())
    return p.select(F.col("o.status.podIP").alias("ip"), "ts", F.col("o.metadata.name").alias("name"),
                    F.col("o.metadata.namespace").alias("namespace"), F.col("o.metadata.uid").alias("uid"),
                    F.try_element_at(F.col("o.metadata.labels"), F.lit(workload_label)).alias("workload"),
                    F.col("o.spec.nodeName").alias("node")).distinct()
