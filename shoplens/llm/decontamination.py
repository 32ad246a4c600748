"""Benchmark items that reappear in documents, exactly or with a few edits.

An item may differ by ``errors`` edits. Cut into errors + 1 pieces, at least
one piece must survive unchanged wherever the item appears. All pieces are
searched for at once with one automaton; around each piece found, the edit
distance decides, computed 64 and more cells at a time on the bits of one
number (Myers). Items and texts are compared in lower case with single blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

# Edits per character of the item. Pieces are then about 14 characters long, which few texts hold by chance.
ERROR_RATE = 0.07
# Items are searched for in blocks of about this many characters, so what is broadcast stays small.
BLOCK_CHARS = 8_000_000
MATCH = StructType([StructField("item_id", LongType()), StructField("errors", IntegerType()),
                    StructField("end", LongType())])


def plain_text(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> Iterator[tuple[int, str]]:
    """The item cut into errors + 1 parts of nearly equal length, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


def best_match(item: str, text: str, start: int, stop: int) -> tuple[int, int]:
    """(fewest edits, end) over all places in ``text[start:stop]`` where the item may end."""
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = (score, start)
    for at in range(start, stop):
        equal = where.get(text[at], 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        score += bool(up & last) - bool(down & last)
        if score < best[0]:
            best = (score, at + 1)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best


Items = tuple[tuple[int, str, int], ...]


@lru_cache(maxsize=2)
def automaton(items: Items) -> ahocorasick.Automaton:
    """Finds the pieces of all items; each leads to (length, [(item number, place)])."""
    found: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item, errors) in enumerate(items):
        for place, piece in pieces(item, errors):
            found.setdefault(piece, []).append((number, place))
    machine = ahocorasick.Automaton()
    for piece, uses in found.items():
        machine.add_word(piece, (len(piece), uses))
    machine.make_automaton()
    return machine


def matches_in(text: str, items: Items, machine: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(item_id, edits, end) for each item that the text holds, at its best place."""
    best: dict[int, tuple[int, int]] = {}
    tried: dict[tuple[int, int], list[int]] = {}
    for last, (length, uses) in machine.iter(text):
        for number, place in uses:
            _, item, errors = items[number]
            begin = last + 1 - length - place
            # An appearance found again by another piece begins up to ``errors`` later; the window tried before covers it.
            block = begin // (errors + 1)
            near = tried.get((number, block), []) + tried.get((number, block - 1), [])
            if best.get(number, (1,))[0] == 0 or any(0 <= begin - t <= errors for t in near):
                continue
            if begin >= 0 and text.startswith(item, begin):
                best[number] = (0, begin + len(item))
                continue
            tried.setdefault((number, block), []).append(begin)
            found = best_match(item, text, max(0, begin - errors), min(len(text), begin + len(item) + 2 * errors))
            if found[0] <= errors and found < best.get(number, (errors + 1, 0)):
                best[number] = found
    return [(items[n][0], edits, end) for n, (edits, end) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, error_rate: float, block_chars: int) -> Iterator[Broadcast]:
    """The items in broadcast blocks of bounded size. Items without words are left out."""
    spark = benchmark.sparkSession
    rows = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    block: list[tuple[int, str, int]] = []
    size = 0
    for row in rows.toLocalIterator():
        if item := plain_text(row.text):
            block.append((row.item_id, item, int(len(item) * error_rate)))
            size += len(item)
        if size >= block_chars:
            yield spark.sparkContext.broadcast(tuple(block))
            block, size = [], 0
    if block:
        yield spark.sparkContext.broadcast(tuple(block))


def matches(benchmark: DataFrame, text: Column, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS) -> Column:
    """Column with the benchmark items that a text holds: array of (item_id, errors, end).

    ``end`` counts characters of the text in lower case with single blanks.
    Null and empty texts hold none. Every block of items is tried on every text.
    """
    def search(block: Broadcast) -> Column:
        def run(texts: pd.Series) -> pd.Series:
            machine = automaton(block.value)
            return pd.Series([matches_in(plain_text(t), block.value, machine) for t in texts])

        return F.pandas_udf(run, ArrayType(MATCH))(text)

    found = [search(block) for block in item_blocks(benchmark, error_rate, block_chars)]
    return F.concat(*found) if found else F.array().cast(ArrayType(MATCH))
