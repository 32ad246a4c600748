"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import alignment, credentials, decontamination, language_id, language_model, main_text, mixing, personal_data, quality, sentence_pieces, url_rules
from shoplens.llm import near_duplicates as near_duplicate_search
from shoplens.llm.spans import listed

# Rules for URLs: verdict, host, path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight, none repeated more than three times."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.repeats", "mix.extra")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the standard quality policy for each document."""
    judged = quality.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    return judged.select("doc_id", q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"),
                         q["n_symbols"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
                         q["n_repeat_words"].alias("n_repeat_words"),
                         (~quality.passes(quality.BASE, q["failed"])).alias("base_failed"),
                         quality.passes(quality.STANDARD, q["failed"]).alias("kept"), q["failed"].alias("failed_rules"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of the checked kinds, their digest, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count(F.col("checked"), k) for k in personal_data.KINDS],
                        F.sha2(listed(F.col("checked")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the base kinds, their digest, and all spans."""
    found = credentials.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select("doc_id", *[_count(F.col("spans"), k) for k in credentials.BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and deciding rule for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_SCHEMA)
    judged = url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of each document: copies, and texts that share 0.8 or more of their five-word runs."""
    return near_duplicate_search.mark_duplicates(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, exactly or with up to 7 of 100 characters edited."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.matches(table(spark, folder, "benchmark"), F.col("text"))
    return docs.select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from; one without an id does not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model of the four fifths of the documents that are not held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", _held_out(5, 0))
    model = language_id.train(docs.where(~F.col("held_out")).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text, and its length."""
    pages = table(spark, folder, "pages")
    text = main_text.main_text(main_text.train(pages), pages)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of the six sevenths of the documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(7, 2))
    model = language_model.train(docs.where(~F.col("held_out")))
    return language_model.score(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of each document with an end id, and the text they decode to: their number and digests.

    ``tokenizers`` is the folder of the model file; TOKENIZER_DIR names it by default.
    """
    model = sentence_pieces.read_model(_tokenizer("piece_bpe_32k.model", tokenizers))
    encoded = table(spark, folder, "documents").select("doc_id", sentence_pieces.round_trip(model, F.col("text")).alias("text"))
    ids = F.col("text.ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text.decoded", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model align in each document, and how common its links are."""
    with open(_tokenizer("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        byte_level = file.read()
    pieces = sentence_pieces.read_model(_tokenizer("piece_bpe_32k.model", tokenizers))
    counted = alignment.with_link_counts(table(spark, folder, "documents").select("doc_id", "text"), byte_level, pieces)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
