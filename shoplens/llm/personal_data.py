"""Personal data in texts: four checked kinds, and identifiers found by their context.

The checked kinds (e-mail and IP addresses, card and phone numbers) have
patterns of their own. They also seed a search for identifiers that no
pattern describes: the word before a known entity and the word after it become
lexical patterns, whatever the entity looks like. Patterns and the instances
they stand beside form a graph; each round scores a pattern by its instances
and an instance by its patterns. Identifiers whose patterns end up trusted are
personal data too. Everything runs as SQL functions, joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import ascii_lower, packed, unpacked
from shoplens.llm.spans import CONTEXT_CHARS, SPAN, find_all, find_spans, in_order, mask
from shoplens.session import materialize

# The first character class is guarded so that a long run is tried once, not from each of its characters.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Identifiers have six digits or more, in one run of identifier characters or in groups like those of a phone number.
RUN = r"(?=(?:[A-Za-z@._%+-]*+[0-9]){6})[A-Za-z0-9@._%+-]++"
GROUPS = r"(?=\(?[0-9](?:[\x20().-]{0,2}[0-9]){5})\(?[0-9]++(?:[\x20().-]{1,2}[0-9]++)++"
IDENTIFIER = rf"(?<![A-Za-z0-9@._%+-])(?:{RUN}(?!\x20[0-9(])|{GROUPS}|{RUN})"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_ip(match: Column) -> Column:
    """Each part at most 255; leading zeros don't count."""
    return ~match.rlike(r"(^|\.)0*+([1-9][0-9]{3}|2[6-9][0-9]|25[6-9]|[3-9][0-9]{2})")


def is_card(match: Column) -> Column:
    number = digits(match)
    return F.when(F.length(number).between(12, 19), F.call_function("luhn_check", number)).otherwise(F.lit(False))


def checked_spans(text: Column) -> Column:
    """Spans of the four checked kinds; a match that fails its check is dropped."""
    return in_order(
        find_spans(text, EMAIL, 0, "email", lambda m: F.lit(True)),
        find_spans(text, IP, 1, "ip", is_ip),
        find_spans(text, CARD, 2, "card", is_card),
        find_spans(text, PHONE, 3, "phone", lambda m: F.length(digits(m)).between(9, 15)))


def candidates(text: Column, spans: Column) -> Column:
    """Checked spans, and identifiers that none of them covers, each with the words around it as patterns."""
    def described(m: Column, known: bool) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS)))
        after = F.substring(text, m["end"] + 1, F.lit(CONTEXT_CHARS))
        around = F.array(F.concat(F.lit("<"), ascii_lower(F.regexp_extract(before, r"([^\s]+)\s*$", 1))),
                         F.concat(F.lit(">"), ascii_lower(F.regexp_extract(after, r"^\s*([^\s]+)", 1))))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        F.xxhash64(F.substring(text, m["start"] + 1, m["end"] - m["start"])).alias("instance"),
                        F.filter(around, lambda p: F.length(p) > 1).alias("patterns"), F.lit(known).alias("known"))

    fresh = F.filter(find_all(text, IDENTIFIER), lambda m: ~F.exists(spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return F.concat(F.transform(spans, lambda m: described(m, True)), F.transform(fresh, lambda m: described(m, False)))


def scored_patterns(found: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 5) -> DataFrame:
    """(pattern, trust, backed): the mean score of a pattern's instances, and whether enough of them are trusted.

    ``found`` has a row per occurrence and pattern: pattern, instance, known.
    Seeds keep score 1. An unknown instance takes the mean of its patterns, a
    pattern the mean of its instances, so one chance meeting convinces nobody.
    Patterns with fewer than ``support`` different instances say nothing; one
    is backed by as many that are seeds or were trusted in an earlier round.
    """
    edges = found.groupBy("pattern", "instance").agg(F.max("known").alias("known"))
    common = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).select("pattern")
    edges = materialize(edges.join(common, "pattern"), "personal-data-patterns")
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for step in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"),
                                                 (F.count_if(F.col("score") >= least) >= support).alias("backed"))
        if step == rounds - 1:
            break
        linked = edges.join(patterns, "pattern")
        instances = linked.groupBy("instance").agg(F.when(F.max("known"), 1.0).otherwise(F.avg("trust")).alias("score"))
        scored = edges.join(instances, "instance")
    return patterns


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = False, least: float = 0.8) -> DataFrame:
    """``docs`` with ``checked``, the spans of the checked kinds, and ``spans``, those and the discovered ones.

    Each row is judged by itself, so ids may repeat or be null. Null text is
    empty and has no spans. The text is left out unless asked for.
    """
    checked = docs.select(packed(docs, *([] if keep_text else [text])), F.col(text).alias("text"),
                          checked_spans(F.col(text)).alias("checked"))
    marked = checked.select("row", "checked", candidates(F.col("text"), F.col("checked")).alias("near"))
    # Row numbers hold only once written: a recomputed partition could number its rows anew.
    marked = materialize(marked.withColumn("number", F.monotonically_increasing_id()), "personal-data")
    found = marked.where(F.size("near") > 0).select("number", F.explode("near").alias("n")).select(
        "number", "n.*", F.explode("n.patterns").alias("pattern"))
    discovered = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("id").alias("kind")).cast(SPAN)
    more = (found.where(~F.col("known")).join(scored_patterns(found, least=least), "pattern")
            .groupBy("number", "start", "end").agg(F.avg("trust").alias("trust"), F.max("backed").alias("backed"))
            .where((F.col("trust") >= least) & F.col("backed")).groupBy("number").agg(F.collect_list(discovered).alias("more")))
    spans = F.when(F.col("more").isNull(), F.col("checked")).otherwise(in_order(F.col("checked"), F.col("more")))
    return unpacked(marked.join(more, "number", "left"), checked=F.col("checked"), spans=spans)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets."""
    found = find_personal_data(docs.select(packed(docs), F.col(text).alias("text")), keep_text=True)
    masked = found.select(F.col("row").withField(f"`{text}`", mask(F.col("text"), F.col("spans"))).alias("row"))
    return unpacked(masked).select(*[F.col(f"`{c}`") for c in docs.columns])
