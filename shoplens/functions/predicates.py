"""Filter conditions over columns and attributes.

A field is a column name or ``attributes.<key>`` / ``resource.<key>``. A
missing attribute satisfies only inequality: ``ne`` is true for it and every
other comparison is false. Comparisons are case-sensitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_FIELDS = ("attributes", "resource", "labels")


def field(name: str) -> Column:
    head, _, key = name.partition(".")
    if key and head in MAP_FIELDS:
        return F.try_element_at(F.col(head), F.lit(key))
    return F.col(name)


def _known(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def eq(name: str, value) -> Column:
    return _known(field(name) == F.lit(value))


def ne(name: str, value) -> Column:
    return F.coalesce(field(name) != F.lit(value), F.lit(True))


def gt(name: str, value) -> Column:
    return _known(field(name) > F.lit(value))


def ge(name: str, value) -> Column:
    return _known(field(name) >= F.lit(value))


def isin(name: str, values) -> Column:
    return _known(field(name).isin(*values))


def exists(name: str) -> Column:
    head, _, key = name.partition(".")
    if key and head in MAP_FIELDS:
        return _known(F.map_contains_key(F.col(head), F.lit(key)))
    return F.col(name).isNotNull()


def contains(name: str, text: str) -> Column:
    return _known(field(name).contains(text))


def starts_with(name: str, text: str) -> Column:
    return _known(field(name).startswith(text))


def not_(cond: Column) -> Column:
    return ~cond


def all_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a & b, conds)


def any_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, conds)
