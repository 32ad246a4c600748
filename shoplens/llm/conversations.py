"""Repair of conversations whose turns are damaged: cheapest edits to a well-formed dialogue.

A dialogue is well formed if it is empty, or a system turn at most and then
pairs of user and assistant turns. Each conversation becomes a signature, one
letter a turn, that says all the edits depend on. Signatures are sorted from
their ends, which walks the automaton of their shared suffixes node by node:
the cheapest way on from a suffix is worked out once for each grammar state,
for all conversations that end alike, and only the path to the present
signature is held.

A conversation's turns are read in order as a sorted stream, never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.columns import BLANKS, WORD
from shoplens.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state after a turn whose role is made to fit.
FITTED = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# What comes after the last turn: cost and edit for each state.
END = ((0, ""), (2 * INSERT, "I"), (INSERT, "I"), (0, ""))
# Nulls come first.
IN_ORDER = ("conv_id", "turn", "role", "text")


def turns(rows: DataFrame) -> DataFrame:
    """The four columns of conversations, with one space for a null role or text."""
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def fault(text: Column, earlier: Column) -> Column:
    """The first fault of a turn: blank, duplicate (``earlier`` is true) or truncated; else null."""
    last = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    return F.when(~text.rlike(WORD), "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def each(sorted_rows: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Rows that ``make`` gives for the rows of one conversation, which come together and start with conv_id.

    ``columns`` are those after conv_id. Rows are read and written as a stream.
    """
    schema = StructType([sorted_rows.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for _, of_one in groupby(_rows(batches), itemgetter(0)) for row in make(of_one)), arrow)

    return sorted_rows.mapInArrow(run, schema)


def describe(of_one: Iterator[tuple]) -> Iterator[tuple]:
    """Turns in order, as (conv_id, turn, role's initial, fault), to one row: conv_id, gaps, faults by kind, illegal neighbours and signature.

    The signature has the initial of the role, x for an unknown one, in upper
    case for a truncated turn, and d for a turn that must go.
    """
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal, numbers, first, before, role_before = 0, 0, None, None, None
    signature = bytearray()
    for conv, turn, role, broken in of_one:
        if turn is not None and turn != before:
            first, before, numbers = turn if first is None else first, turn, numbers + 1
        illegal += role_before is not None and role_before + role not in ("su", "ua", "au")
        role_before = role
        if broken:
            counts[broken] += 1
        letter = role if role in ("s", "u", "a") else "x"
        signature += (letter if not broken else letter.upper() if broken == "truncated" else "d").encode()
    gaps = 0 if first is None else before - first + 1 - numbers
    yield conv, gaps, *counts.values(), illegal, signature.decode()


def one_more(after: tuple, turn: str) -> tuple:
    """Cheapest cost and its first edit for each state before ``turn``, given those after it.

    Of equally cheap edits the first in the alphabet is taken, which makes the
    whole list of edits the least.
    """
    role, extra = turn.lower(), TRUNCATED * turn.isupper()
    best = []
    for state in range(4):
        ways = [(DELETE + after[state][0], "D")]
        if turn != "d":
            ways.append((REROLE + extra + after[FITTED[state]][0], "R"))
            if (state, role) in KEPT:
                ways.append((extra + after[KEPT[state, role]][0], "K"))
        best.append(min(ways))
    for _ in range(3):
        best = [min(way, (INSERT + best[FITTED[state]][0], "I")) for state, way in enumerate(best)]
    return tuple(best)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """(signature, cost, edits) for signatures sorted by their reverse."""
    path, suffix = [END], ""
    for signature in signatures:
        turned = signature[::-1]
        shared = next((i for i, (x, y) in enumerate(zip(suffix, turned, strict=False)) if x != y), min(len(suffix), len(turned)))
        del path[shared + 1:]
        for turn in turned[shared:]:
            path.append(one_more(path[-1], turn))
        suffix = turned
        yield signature, path[-1][START][0], "".join(edit for edit, *_ in edits(signature, path))


def edits(signature: str, path: list[tuple]) -> Iterator[tuple[str, int]]:
    """The edits in order, each with the state after it."""
    state, left = START, len(signature)
    while edit := path[left][state][1]:
        if edit == "K":
            state = KEPT[state, signature[-left].lower()]
        elif edit != "D":
            state = FITTED[state]
        left -= edit != "I"
        yield edit, state


def judge(rows: DataFrame) -> DataFrame:
    """One row a conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by number, nulls first, ties by role and text. ``gaps`` are missing
    turn numbers, ``illegal`` neighbours that no dialogue has. ``audit`` has a
    letter for each edit: K keeps a turn, R changes its role, D deletes it, I
    inserts an empty one. No rows give no conversations.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = (turns(rows).repartition("conv_id").withColumn("earlier", F.row_number().over(same) > 1)
              .sortWithinPartitions(*IN_ORDER).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), fault(F.col("text"), F.col("earlier")).alias("fault")))
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
        yield from _batches(cheapest_edits(row[0] for row in _rows(batches)), schema)

    found = materialize(each(marked, describe, f"{', '.join(f'{c} long' for c in columns)}, signature string"), "conversations")
    ends = found.select("signature").distinct().withColumn("end", F.reverse("signature"))
    audits = ends.repartitionByRange("end").sortWithinPartitions("end").select("signature").mapInArrow(solved, "signature string, cost long, audit string")
    return found.join(audits, "signature").select("conv_id", *columns, "cost", "audit")


def repaired(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text) of conversations that ``judge`` has seen.

    A conversation's turns leave in order and together. One without any has a
    single row with null place, role and text.
    """
    plans = judged.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    conv, *order = IN_ORDER
    both = (plans.unionByName(turns(rows).withColumn("kind", F.lit(1))).repartition("conv_id")
            .sortWithinPartitions(conv, "kind", *order).select("conv_id", "role", "text"))

    def edited(of_one: Iterator[tuple]) -> Iterator[tuple]:
        conv, _, audit = next(of_one)
        state, place = START, 0
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(of_one)[1:]
            if edit == "D":
                continue
            state = KEPT[state, role[0]] if edit == "K" else FITTED[state]
            yield conv, place, role if edit == "K" else ROLE[state], text
            place += 1
        if not place:
            yield conv, None, None, None

    return each(both, edited, "place long, role string, text string")


def digests(repaired_turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of what ``repaired`` returns: lines of ``role:text``. Turns are hashed as they come."""
    def hashed(of_one: Iterator[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for conv, place, role, text in of_one:
            if place is not None:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv, digest.hexdigest()

    return each(repaired_turns, hashed, "sha256 string")
