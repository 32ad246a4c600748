"""Mixing sources to target weights.

Sources share the words of the corpus by weight, but none is repeated more
than a set number of times: what a capped source leaves over goes to the
others by weight, until no target lies above its cap. Documents are then
taken in whole repetitions, and a seeded choice of them once more, up to the
target: at most one document a source is taken in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import count_words, packed, unpacked, words
from shoplens.session import materialize

SLICES = 1 << 16
BLOCK_BITS = 8
# A plan has one row a source; up to this many rows it is broadcast, beyond that it is joined by a shuffle.
BROADCAST_SOURCES = 100_000


def ranked_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sizes`` (source, source_size) with a weight by rank: sources by code point, null last, weights repeating."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(choices, F.pmod(rank, F.lit(len(weights))).cast("int")))


def fill(weighted: DataFrame, max_repeats: float) -> DataFrame:
    """Adds ``target``: shares of the total by weight, none above ``max_repeats`` times its source's size.

    Sharing the excess again and again ends at one water level: a source gets
    level x weight or its cap. Sources are sorted by the level at which they
    reach their cap; the level is right where the capped ones end. One row a
    source, so the windows are small.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    levels = (weighted.withColumn("cap", cap)
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
              # The first source that its level leaves below its cap sets the level of all after it.
              .withColumn("water", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                          .over(everything)))
    target = F.least(F.col("cap"), F.coalesce(F.col("water") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def plan(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """One row a source: target, whole repetitions, and the ticket up to which documents are taken once more.

    ``sizes`` has source, size, slice and ticket of every document. Documents
    stand in line by slice, then ticket. The line of a huge source is never
    in one task: sums of blocks of slices come first, then the slices of the
    block in which the target is reached, then the tickets of that slice.
    """
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = fill(ranked_weights(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights),
                   max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (targets.withColumn("repeats", F.floor(ratio + F.lit(1e-12)).cast("long"))
               .withColumn("left", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
               .select(F.struct("source").alias("s"), "source_size", "target", "repeats", "left"))

    def reach(parts: DataFrame, by: str, size: str, left: str) -> DataFrame:
        """The part of each line within which ``left`` words are reached, and what is left at its start."""
        line = Window.partitionBy("s").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        rest = F.col(left) - F.coalesce(F.sum(size).over(line), F.lit(0))
        return parts.withColumn("rest", rest).where((F.col("rest") > 0) & (F.col("rest") <= F.col(size)))

    slices = slices.select(F.struct("source").alias("s"), F.shiftright("slice", BLOCK_BITS).alias("block"), "slice", "slice_size")
    blocks = slices.groupBy("s", "block").agg(F.sum("slice_size").alias("block_size")).join(targets.select("s", "left"), "s")
    block = reach(blocks, "block", "block_size", "left").select("s", "block", F.col("rest").alias("block_left"))
    last = reach(slices.join(block, ["s", "block"]), "slice", "slice_size", "block_left").select(
        "s", "slice", F.col("rest").alias("slice_left"))
    tickets = (sizes.where(F.col("size") > 0).select(F.struct("source").alias("s"), "slice", "ticket", "size")
               .join(last, ["s", "slice"]).groupBy("s", "slice", "slice_left", "ticket")
               .agg(F.sum("size").alias("ticket_size"), F.count(F.lit(1)).alias("equals")))
    edge = reach(tickets, "ticket", "ticket_size", "slice_left").select(
        "s", F.struct("slice", "ticket").alias("edge"), F.floor(F.col("rest") / F.col("equals")).alias("edge_words"))
    return targets.join(edge, "s", "left").select("s.source", "source_size", "target", "repeats", "edge", "edge_words")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0, seed: int = 17,
        text: str = "text") -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target, repeats, extra and taken.

    ``repeats`` whole repetitions are taken of every document of a source, and
    ``extra`` words of one more: all of them, none, or a part for the one
    document at which the source reaches its target. Sizes count words; null
    text has size 0 and null is a source of its own. The choice depends on
    the seed, ids and sizes alone, so reruns agree; rows equal in these share alike.
    """
    rows = docs.select(packed(docs), "doc_id", "source", count_words(F.col(text)).alias("size"))
    sized = (rows.withColumn("ticket", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")))
             .withColumn("slice", F.pmod("ticket", F.lit(SLICES)).cast("int")))
    # Written once, so that the sums of the plan don't each count the words of all texts again.
    sizes = materialize(sized.select("source", "size", "slice", "ticket"), "mixing-sizes")
    plans = materialize(plan(sizes, weights, max_repeats), "mixing")
    plans = plans.withColumnRenamed("source", "_source")
    if plans.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    place = F.struct("slice", "ticket")
    extra = (F.when(F.col("edge").isNull() | (place > F.col("edge")), F.lit(0))
             .when(place == F.col("edge"), F.least("edge_words", "size")).otherwise(F.col("size"))).cast("long")
    taken = F.col("repeats") * F.col("size") + F.col("extra")
    planned = sized.join(plans, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("extra", extra)
    return unpacked(planned, mix=F.struct("size", "source_size", "target", "repeats", "extra", taken.alias("taken")))


def repeat_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix written out: a row for each repetition, the last with only its ``extra`` words where it is partial."""
    times = F.col("mix.repeats") + (F.col("mix.extra") > 0).cast("long")
    rows = (mixed.where(times > 0)
            .withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("long"), times))))
    partial = (F.col("repetition") > F.col("mix.repeats")) & (F.col("mix.extra") < F.col("mix.size"))
    part = F.array_join(F.slice(words(F.col(text)), F.lit(1), F.col("mix.extra").cast("int")), " ")
    return rows.withColumn(text, F.when(partial, part).otherwise(F.col(text))).drop("mix")
