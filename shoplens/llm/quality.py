"""Quality rules with a failure ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy is a bit mask: applying another
version, or asking what a rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import BLANKS, bind, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Rule name -> failing condition over the measurements; the position is the rule's bit.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda q: q["n_words"] < 10,
    "repeated_passages": lambda q: 100 * q["n_repeat_words"] > 20 * q["n_words"],
    "symbols": lambda q: 10 * q["n_symbols"] > q["n_words"],
    "repeated_lines": lambda q: (q["n_dup_lines"] >= 3) & (10 * q["n_dup_lines"] > 3 * q["n_lines"]),
    "word_length": lambda q: ~q["word_chars"].between(2 * q["n_words"], 20 * q["n_words"]),
    "shouting": lambda q: 2 * q["n_upper"] > q["word_chars"],
    "exclamations": lambda q: 10 * q["n_exclaim"] > 3 * q["n_words"],
}
BASE_RULES = ("few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask_of(self.rules)


def mask_of(rules: tuple[str, ...]) -> int:
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in rules)


BASE = Policy("base-1", BASE_RULES)
STANDARD = Policy("standard-1", tuple(RULES))


def repeated_words(w: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text, first finds included."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(r: Column) -> Column:
            twice = F.filter(r, lambda x, k: F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False))
                             | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(p: Column) -> Column:
            new = F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW))))
            return F.aggregate(new, F.lit(0), lambda a, b: a + b)

        repeats = bind(bind(ranked, positions), total)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeats).otherwise(F.lit(0))

    windows = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
                          lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))
    return bind(windows, covered)


def repeated_lines(text: Column) -> Column:
    """Lines with a word, and those of them equal to an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                          (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))


def judge(text: Column) -> Column:
    """Struct of a text's measurements and ``failed``, the bits of all rules. Null counts as empty."""
    t = F.coalesce(text, F.lit(""))
    by_word = bind(words(t), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                repeated_words(w).cast("long").alias("n_repeat_words")))
    by_char = {"word_chars": F.length(F.translate(t, BLANKS, "")),
               "n_symbols": F.length(t) - F.length(F.translate(t, SYMBOLS, "")),
               "n_exclaim": F.length(t) - F.length(F.translate(t, "!", "")),
               "n_upper": F.length(F.regexp_replace(t, r"\P{Lu}+", ""))}
    parts = F.struct(by_word.alias("w"), repeated_lines(t).alias("l"), *[v.cast("long").alias(k) for k, v in by_char.items()])

    def flat(m: Column) -> Column:
        return F.struct(m["w"]["n_words"].alias("n_words"), m["w"]["n_repeat_words"].alias("n_repeat_words"),
                        m["l"]["n_lines"].alias("n_lines"), m["l"]["n_dup_lines"].alias("n_dup_lines"),
                        *[m[k].alias(k) for k in by_char])

    def with_bits(q: Column) -> Column:
        bits = [F.when(fails(q), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
        return q.withField("failed", reduce(Column.bitwiseOR, bits))

    return bind(bind(parts, flat), with_bits)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``quality``, which replaces a column of that name.

    Every row gets its own verdict, so repeated rows and ids are judged alike.
    """
    return docs.withColumn("quality", judge(F.col(text)))


def passes(policy: Policy, failed: Column) -> Column:
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(judged: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects.

    One row per distinct bit pattern leaves the documents; the rules are
    counted over those few patterns.
    """
    patterns = judged.groupBy(F.col("quality.failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).alias("bit")) for r in policy.rules]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("failed", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_alone")))
