"""Credentials in texts, found through an inverted index of trigrams.

Each rule's pattern yields a Boolean trigram query. The index holds, for the
trigrams that any rule asks for, the documents that contain them; postings
are intersected per document and only the documents that answer a rule's
query are tried with its pattern. Rules whose pattern has no mandatory
trigram are tried on every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import packed, unpacked
from shoplens.llm.spans import SPAN, find_spans, in_order
from shoplens.llm.trigrams import required, trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the check that a match must pass."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)


ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")

# The first three are the base rules; the others are published formats of well-known credentials.
RULES = (
    Rule("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def postings(rows: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index for ``grams``: a row (trigram, key) for each that a text holds, in any case."""
    held = F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(F.col("low"), g))
    return rows.select("key", F.lower("text").alias("low")).select(F.explode(held).alias("trigram"), "key")


def candidates(index: DataFrame, queries: dict[str, list[str]]) -> DataFrame:
    """Per key the kinds whose query its trigrams answer: all trigrams of any alternative."""
    def answered(literals: list[str]) -> Column:
        return reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, trigrams(x))), F.col("held"))) == 0
                                      for x in literals])

    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(answered(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``spans``: an array of (start, rank, end, kind).

    Rows that share an id, or have none, share their postings: each is then
    tried with the rules that any of them calls for, which changes no result.
    """
    queries = {r.kind: q for r in rules if (q := required(r.pattern))}
    grams = sorted({g for q in queries.values() for literal in q for g in trigrams(literal)})
    rows = docs.select(packed(docs, text), F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = candidates(postings(rows, grams), queries).withColumnRenamed("key", "found")
    joined = rows.join(wanted.hint("shuffle_hash"), F.col("key").eqNullSafe(F.col("found")), "left")

    def spans(rank: int, rule: Rule) -> Column:
        found = find_spans(F.col("text"), rule.pattern, rank, rule.kind, rule.keep)
        if rule.kind not in queries:
            return found
        return F.when(F.array_contains("kinds", rule.kind), found).otherwise(F.array().cast(f"array<{SPAN}>"))

    return unpacked(joined, spans=in_order(*[spans(i, r) for i, r in enumerate(rules)]))
