"""Catalog files: folders of JSON documents that each hold a ``products`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_FILE_SCHEMA = (
    "products array<struct<id:string,name:string,description:string,picture:string,"
    "priceUsd:struct<currencyCode:string,units:bigint,nanos:int>,categories:array<string>>>"
)


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` catalog file under ``folder`` and concatenate their products.

    Products are not deduplicated across files. Parsing is fail-fast: one
    malformed file fails the whole load instead of silently dropping it.
    """
    docs = (spark.read.schema(CATALOG_FILE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST")
            .option("pathGlobFilter", "*.json").option("recursiveFileLookup", True).json(folder))
    return docs.select(F.inline("products")).select(
        "id", "name", "description", "picture",
        F.col("priceUsd.currencyCode").alias("price_currency_code"),
        F.col("priceUsd.units").alias("price_units"), F.col("priceUsd.nanos").alias("price_nanos"),
        "categories")


def write_catalog_files(products: DataFrame, folder: str, files: int = 4) -> None:
    """Write a product table as catalog files: ``files`` JSON documents with a products array each."""
    doc = products.select(
        F.pmod(F.xxhash64("id"), F.lit(files)).alias("part"),
        F.struct("id", "name", "description", "picture",
                 F.struct(F.col("price_currency_code").alias("currencyCode"), F.col("price_units").alias("units"),
                          F.col("price_nanos").alias("nanos")).alias("priceUsd"), "categories").alias("p"))
    grouped = doc.groupBy("part").agg(F.collect_list("p").alias("products"))
    grouped.repartition("part").write.mode("overwrite").partitionBy("part").json(folder)
