"""Allow and block rules for URLs, joined by a sorted sweep.

A host is written as a key with its labels reversed, so a rule's host and all
its subdomains lie side by side: an interval. Intervals of different rules
are nested or apart. The starts and ends of the rules' intervals and the URLs
are sorted together; at each boundary the set of active rules is known, and a
URL takes the last boundary before it. Among the active rules the longest
whose path begins the URL's path decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import ascii_lower, packed, unpacked
from shoplens.session import materialize

AFTER_LABEL, PAST_LABELS = "\x01", "\x02"
RULE_SCHEMA = "verdict string, host string, path string"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*+)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from the last to the first, each ended by a character below all that hosts use."""
    return F.when(host == "", F.lit("")).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), AFTER_LABEL), F.lit(AFTER_LABEL)))


def boundaries(rules: DataFrame) -> DataFrame:
    """Where the set of active rules changes: a key, and the rules active from there on.

    Rules whose host encloses another's are found through the host's own
    suffixes, by an equality join.
    """
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict", "host", "path")
    by_host = rules.where(F.col("host") != "").groupBy("host").agg(F.collect_set(rule).alias("own"))
    parts = F.split("inner", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    chain = (by_host.select(F.col("host").alias("inner")).select("inner", F.explode(suffixes).alias("host"))
             .join(by_host, "host").groupBy("inner")
             .agg(F.flatten(F.collect_list("own")).alias("here"),
                  F.flatten(F.collect_list(F.when(F.col("host") != F.col("inner"), F.col("own")))).alias("outside")))
    key = host_key(F.col("inner"))
    return (chain.select(key.alias("key"), F.col("here").alias("active"))
            .unionByName(chain.select(F.regexp_replace(key, f"{AFTER_LABEL}$", PAST_LABELS).alias("key"),
                                      F.col("outside").alias("active"))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the deciding rule (or null) and the verdict.

    The columns given should be few and small: they are sorted with the rules.
    Null URLs and those without ``://`` have an empty host and path and get
    ``default``. A host with very many URLs is spread over the sorted
    partitions by its paths and row contents.
    """
    rows = pages.select(packed(pages), host_of(F.col(url)).alias("host"),
                        path_of(F.col(url)).alias("path"))
    marks = boundaries(rules)
    events = (rows.withColumn("key", host_key(F.col("host")))
              .unionByName(marks.withColumn("is_mark", F.lit(True)), allowMissingColumns=True)
              .withColumn("is_mark", F.coalesce("is_mark", F.lit(False))))
    order = [F.col("key"), F.col("is_mark").desc(), F.col("path"), F.xxhash64("row")]
    # Written once, so that the partition numbers stay what they are when a task runs again.
    swept = materialize(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "url-rules")
    # What is active when a partition begins: the last boundary of the partitions before it.
    marked = F.struct("key", "active")
    parts = swept.groupBy("part").agg(F.max(F.when(F.col("is_mark"), marked)).alias("last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.last("last", ignorenulls=True).over(before)["active"].alias("carried"))
    within = Window.partitionBy("part").orderBy("key", F.col("is_mark").desc()).rowsBetween(Window.unboundedPreceding, 0)
    active = (swept.withColumn("active", F.last("active", ignorenulls=True).over(within)).where(~F.col("is_mark"))
              .join(parts, "part").withColumn("active", F.coalesce("active", "carried")))
    fits = F.filter(F.coalesce("active", F.array().cast(swept.schema["active"].dataType)),
                    lambda r: F.startswith(F.col("path"), r["path"]))
    # The longest rule wins; of equally long ones the greater host, then block before allow.
    best = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["host"].alias("host"),
                                                            r["verdict"].alias("verdict"), r["rule"].alias("rule"))))
    return unpacked(active.withColumn("best", best), host=F.col("host"), path=F.col("path"), rule=F.col("best.rule"),
                    verdict=F.coalesce("best.verdict", F.lit(default)))
