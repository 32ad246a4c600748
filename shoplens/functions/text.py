"""Text classification used by span and log operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that mark a name-resolution failure in error text (lower case).
DNS_PHRASES = ("no such host", "lookup ")
IPV4_PATTERN = r"(^|[^0-9])([0-9]{1,3}\.){3}[0-9]{1,3}([^0-9]|$)"

# Severity names after normalisation, and the spellings folded into them.
SEVERITY_NAMES = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
SEVERITY_ALIASES = {"WARNING": "WARN", "INFORMATION": "INFO"}
# Severity-number bands: 1-4 TRACE, 5-8 DEBUG, 9-12 INFO, 13-16 WARN, 17-20 ERROR, 21-24 FATAL.
SEVERITY_BANDS = [(1, 4, "TRACE"), (5, 8, "DEBUG"), (9, 12, "INFO"), (13, 16, "WARN"),
                  (17, 20, "ERROR"), (21, 24, "FATAL")]


def has_dns_wording(text: Column) -> Column:
    low = F.lower(text)
    cond = F.lit(False)
    for phrase in DNS_PHRASES:
        cond = cond | F.coalesce(low.contains(phrase), F.lit(False))
    return cond


def has_ipv4(text: Column) -> Column:
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def error_text(status_message="status_message", attributes="attributes") -> Column:
    """Span error text: the status message, else the ``error.message`` attribute."""
    return F.coalesce(F.col(status_message), F.try_element_at(F.col(attributes), F.lit("error.message")))


def normalize_severity(text: Column, number: Column) -> Column:
    t = F.upper(F.trim(text))
    named = F.lit(None).cast("string")
    for name in SEVERITY_NAMES:
        named = F.when(t == name, F.lit(name)).otherwise(named)
    for alias, name in SEVERITY_ALIASES.items():
        named = F.when(t == alias, F.lit(name)).otherwise(named)
    by_number = F.lit(None).cast("string")
    for lo, hi, name in reversed(SEVERITY_BANDS):
        by_number = F.when(number.between(lo, hi), F.lit(name)).otherwise(by_number)
    return F.coalesce(named, by_number)
