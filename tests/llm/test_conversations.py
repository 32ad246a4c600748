"""Conversation repair against a search over all lists of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from shoplens.llm import conversations

WORD = re.compile(r"[^\x20\x09-\x0D]")
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired lines) by the cheapest path through all edits."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        letters = WORD.findall(text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, lines
        if (i, last) in done:
            continue
        done.add((i, last))
        ways = [(5, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                ways += [(extra, "K", i + 1, role, text), *[(1 + extra, "R", i + 1, r, text) for r in ("user", "assistant")]]
        for price, edit, after, role, text in ways:
            if (last, role[:1]) in NEXT:
                heapq.heappush(queue, (cost + price, audit + edit, after, role[0], (*lines, f"{role}:{text}")))


def test_repairs_are_the_cheapest(spark):
    # Made-up conversations with all kinds of damage: nulls, repeats, blanks, cut texts, unknown roles and turns in disorder.
    pick = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "Well", " \n", "", None, "A é?  ", "One. Two"]
    rows = [(c, pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Number {n}.", "x")
            for c in [None, *range(400)] for n in range(pick.randint(1, 12))]
    rows += [(1000, n, ("user", "assistant")[n % 2], f"Turn {n}.", "x") for n in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    by_id = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_id[conv].append((turn, " " if role is None else role, " " if text is None else text))
    judged = conversations.judge(table)
    digests = {r.conv_id: r.sha256 for r in conversations.digests(conversations.repaired(table, judged)).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in judged.collect()}
    assert found.keys() == digests.keys() == by_id.keys()
    for conv, turns in by_id.items():
        *expected, lines = plain_repair(turns) if conv != 1000 else (0, 0, 0, 0, 0, 0, "K" * 3000, [f"{r}:{x}" for _, r, x in turns])
        assert found[conv] == tuple(expected)
        assert digests[conv] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    nothing = conversations.judge(table.limit(0))
    assert nothing.count() == conversations.repaired(table.limit(0), nothing).count() == 0
