"""Exact quantiles that scale past memory and past hot groups.

The rule is the discrete one: the smallest value whose share of values
``<=`` it is at least ``q`` (null values count and sort first).

A group may hold a large share of all rows (one busy service), so a
group's values are not walked whole in one task. Per group, mergeable quantile
sketches (combined map-side) give a bracket ``[lo, hi]`` a few ranks of
``1 / accuracy`` either side of each quantile; one counting pass gives the
exact number of values below ``lo``; only the values inside the bracket then
go through an ordered window, offset by that count. When a bracket misses
its quantile (the sketch bound did not hold), the bracket of that group is
opened to all of its values, so the result is always exact.
The sketches rank non-null values only, so a group with many null values
usually has all of its values ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: the rank error of an approximate quantile is at most n / accuracy.
DEFAULT_ACCURACY = 10_000
# Bracket half-width in units of n / accuracy; wider than the sketch error on each side.
BRACKET_RANKS = 2.0


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    quantiles: dict[str, float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group with a column per named quantile (``name -> q``), by the same plan for groups of any size."""
    df = df.select(*group_cols, value_col)
    v = F.col(value_col)
    qs = list(quantiles.items())
    margin = BRACKET_RANKS / accuracy
    keys = [f"_g{j}" for j in range(len(group_cols))]

    # One sketch a group answers both ends of every bracket.
    ends = [end for _, q in qs for end in (max(q - margin, 0.0), min(q + margin, 1.0))]
    sketches = df.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(v, ends, accuracy).alias("_ends"))
    bounds = sketches.select(*keys, "_n", *[F.get("_ends", 2 * i + k).alias(f"_{end}{i}")
                                            for i in range(len(qs)) for k, end in enumerate(("lo", "hi"))])

    def with_group_info(info: DataFrame) -> DataFrame:
        cond = [df[c].eqNullSafe(info[k]) for c, k in zip(group_cols, keys)]
        return df.join(info, cond).drop(*keys)

    counts = [F.max("_n").alias("_n")]
    for i in range(len(qs)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        counts += [F.max(lo).alias(f"_lo{i}"), F.max(hi).alias(f"_hi{i}"),
                   F.count_if(v.isNull() | F.coalesce(v < lo, F.lit(False))).alias(f"_below{i}"),
                   F.count_if(F.coalesce(v < lo, F.lit(False))).alias(f"_values_below{i}"),
                   F.count_if(F.coalesce((v >= lo) & (v <= hi), F.lit(False))).alias(f"_inside{i}")]
    ranks = with_group_info(bounds).groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)]).agg(*counts)

    def share(count: Column) -> Column:
        return count / F.col("_n")

    # The answer is at least lo when no value below lo reaches q (or none is there),
    # and at most hi when the values up to hi reach q; a bracket with no value in it
    # (all values null) is opened.
    bracketed = F.lit(True)
    for i, (_, q) in enumerate(qs):
        below, inside = F.col(f"_below{i}"), F.col(f"_inside{i}")
        from_lo = (F.col(f"_values_below{i}") == 0) | (share(below) < F.lit(float(q)))
        ok = from_lo & (share(below + inside) >= F.lit(float(q))) & (inside > 0)
        bracketed = bracketed & F.coalesce(ok, F.lit(False))
    rows = with_group_info(ranks.withColumn("_bracketed", bracketed))

    entries = F.array(*[
        F.when(~F.col("_bracketed"), F.struct(F.lit(i).alias("i"), F.lit(0).cast("bigint").alias("below")))
        .when((v >= F.col(f"_lo{i}")) & (v <= F.col(f"_hi{i}")), F.struct(F.lit(i).alias("i"), F.col(f"_below{i}").alias("below")))
        for i in range(len(qs))])
    cand = rows.select(*group_cols, value_col, "_n", F.explode(F.array_compact(entries)).alias("_e"))
    counted = (cand.groupBy(*group_cols, F.col("_e.i").alias("_i"), value_col)
               .agg(F.count(F.lit(1)).alias("_c"), F.max("_e.below").alias("_below"), F.max("_n").alias("_n")))
    ordered = Window.partitionBy(*group_cols, "_i").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    q_of = F.element_at(F.array(*[F.lit(float(q)) for _, q in qs]), F.col("_i") + 1)
    ranked = counted.withColumn("_cum", F.col("_below") + F.sum("_c").over(ordered))
    reached = F.col("_cum") / F.col("_n") >= q_of
    return ranked.where(reached).groupBy(*group_cols).agg(
        *[F.min(F.when(F.col("_i") == i, v)).alias(name) for i, (name, _) in enumerate(qs)])
