"""Character spans of pattern matches, found and applied with SQL functions only.

A span is a struct ``(start, rank, end, kind)`` in code points, end exclusive;
``rank`` orders kinds that start at the same place. Patterns must suit Java's
regular expressions and must not match the empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.columns import bind, running

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
FOUND = "struct<start:int,end:int,match:string,before:string>"
CONTEXT_CHARS = 40


def find_all(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start, end, the match, and the characters just before it."""
    def located(t: Column) -> Column:
        pairs = F.zip_with(F.split(t, pattern, -1), F.regexp_extract_all(t, F.lit(pattern), F.lit(0)),
                           lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        pairs = F.filter(pairs, lambda p: p["match"].isNotNull())

        def step(position: Column, p: Column) -> tuple[Column, Column]:
            begin = position + F.length(p["gap"])
            end = begin + F.length(p["match"])
            return end, F.struct(begin.alias("start"), end.alias("end"), p["match"].alias("match"),
                                 F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("before"))

        return bind(pairs, lambda found: running(found, F.lit(0), step, FOUND))

    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(pattern), bind(text, located)).otherwise(F.array().cast(f"array<{FOUND}>"))


def find_spans(text: Column, pattern: str, rank: int, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Spans of the matches whose text passes ``keep``."""
    good = F.filter(find_all(text, pattern), lambda m: F.coalesce(keep(m["match"]), F.lit(False)))
    return F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                m["end"].alias("end"), F.lit(kind).alias("kind")).cast(SPAN))


def in_order(*span_arrays: Column) -> Column:
    """One array of all spans by start, then rank."""
    return F.sort_array(F.concat(*span_arrays))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    piece = "struct<from:int,to:int,kind:string>"

    def step(position: Column, s: Column) -> tuple[Column, Column]:
        inside = s["start"] < position
        return (F.greatest(position, s["end"]),
                F.struct(position.alias("from"), F.when(inside, position).otherwise(s["start"]).alias("to"),
                         F.when(~inside, s["kind"]).alias("kind")))

    def build(t: Column) -> Column:
        pieces = F.transform(running(spans, F.lit(0), step, piece), lambda p: F.concat(
            F.substring(t, p["from"] + 1, p["to"] - p["from"]),
            F.coalesce(F.concat(F.lit("["), F.upper(p["kind"]), F.lit("]")), F.lit(""))))
        rest = F.substring(t, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(t))
        return F.concat(F.array_join(pieces, ""), rest)

    return F.when(F.size(spans) > 0, bind(text, build)).otherwise(text)
