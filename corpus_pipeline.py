"""From raw documents to a training mix, in five stages.

Each stage takes all that the one before it kept, and its result is written
before the next begins, so a stage that fails is repeated alone. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, mixing, near_duplicates, personal_data, quality
from shoplens.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the standard quality policy."""
    return docs.where(quality.passes(quality.STANDARD, quality.judge(F.col("text"))["failed"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.where(F.size(decontamination.matches(items, F.col("text"))) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; ``n_chars`` follows."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents so that the sources have their target shares; ``n_chars`` follows texts that are cut."""
    return mixing.repeat_documents(mixing.mix(docs)).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
