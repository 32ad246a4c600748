"""Boolean trigram queries of regular expressions.

``required`` gives, for a pattern, alternatives of literal strings of which
every match holds one whole (in lower case). Their trigrams are the Boolean
query: any alternative, all of its trigrams. A pattern without a literal of
three characters has no such query and must be tried on every text.
"""

from __future__ import annotations

from re import _parser as syntax
from re._constants import BRANCH, IN, LITERAL, MAX_REPEAT, MIN_REPEAT, SUBPATTERN

MOST_ALTERNATIVES = 64


def required(pattern: str) -> list[str]:
    """The most selective set of alternatives; empty if there is none."""
    found = _walk(list(syntax.parse(pattern)))[1]
    return sorted(found) if found else []


def trigrams(literal: str) -> list[str]:
    return sorted({literal[i:i + 3] for i in range(len(literal) - 2)})


def _better(a: set[str] | None, b: set[str] | None) -> set[str] | None:
    usable = [s for s in (a, b) if s and min(map(len, s)) >= 3]
    return max(usable, key=lambda s: (min(map(len, s)), -len(s)), default=None)


def _walk(items: list) -> tuple[set[str] | None, set[str] | None]:
    """(all exact strings the items can match, if few; the best required alternatives)."""
    exact, run, best = {""}, {""}, None
    for item in items:
        own, inner = _one(item)
        best = _better(best, inner)
        joined = {a + b for a in run for b in own} if own is not None else None
        if joined is not None and len(joined) <= MOST_ALTERNATIVES:
            run = joined
            exact = {a + b for a in exact for b in own} if exact is not None else None
        else:
            best, exact = _better(best, run), None
            run = own if own is not None and len(own) <= MOST_ALTERNATIVES else {""}
    return exact, _better(best, run)


def _one(item) -> tuple[set[str] | None, set[str] | None]:
    kind, value = item
    if kind is LITERAL:
        return {chr(value).lower()}, None
    if kind is IN and all(k is LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, None
    if kind is SUBPATTERN:
        return _walk(list(value[-1]))
    if kind is BRANCH:
        parts = [_walk(list(p)) for p in value[1]]
        exact = set().union(*(p[0] for p in parts)) if all(p[0] is not None for p in parts) else None
        needs = [_better(p[0], p[1]) for p in parts]
        return exact, set().union(*needs) if all(needs) else None
    if kind in (MAX_REPEAT, MIN_REPEAT):
        least, most, inner = value
        exact, needs = _walk(list(inner))
        if (least, most) == (0, 1) and exact is not None:
            return exact | {""}, None
        if least == most and exact is not None and len(exact) == 1:
            return {next(iter(exact)) * int(least)}, None
        return None, _better(needs, exact) if least else None
    return None, None
