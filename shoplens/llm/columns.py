"""Column expressions shared by the text operators; all of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    A lambda variable holds the value; a plain reference could be inlined by
    the optimizer and recomputed for every element of an inner loop.
    """
    return F.transform(F.array(value), body)[0]


def packed(df: DataFrame, *without: str) -> Column:
    """The columns of ``df`` in one struct ``row``, so that no name in them meets a working column."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in without]).alias("row")


def unpacked(df: DataFrame, **new: Column) -> DataFrame:
    """The columns in ``row`` with ``new`` ones, which replace those of the same name."""
    kept = [F.col(f"row.`{c}`") for c in df.schema["row"].dataType.names if c not in new]
    return df.select(*kept, *[value.alias(name) for name, value in new.items()])


def words(text: Column) -> Column:
    """All words of the whole text; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, UPPER, UPPER.lower())


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]],
            out_type: str, block: int = 256) -> Column:
    """Array of what ``step(position, item)`` puts out, with a position carried from item to item.

    ``step`` returns the next position and the output. Growing an array copies
    it, so items are taken in blocks whose outputs are joined at the end: long
    texts with very many items stay far from quadratic cost.
    """
    blocks = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / block).cast("int")))
    blocks = F.coalesce(blocks, F.array().cast("array<int>"))

    def one(acc: Column, item: Column) -> Column:
        position, out = step(acc["position"], item)
        return F.struct(position.cast("int").alias("position"),
                        F.concat(acc["out"], F.array(out.cast(out_type))).alias("out"))

    def many(acc: Column, number: Column) -> Column:
        part = F.aggregate(F.slice(items, number * block + 1, F.lit(block)),
                           F.struct(acc["position"].alias("position"), F.array().cast(f"array<{out_type}>").alias("out")),
                           one)
        return bind(part, lambda p: F.struct(p["position"].alias("position"),
                                             F.concat(acc["out"], F.array(p["out"])).alias("out")))

    zero = F.struct(start.cast("int").alias("position"), F.array().cast(f"array<array<{out_type}>>").alias("out"))
    return F.flatten(F.aggregate(blocks, zero, many)["out"])
