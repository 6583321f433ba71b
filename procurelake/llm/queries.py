"""The corpus operators applied to the tables of one folder, as compact digests.

Each function takes ``(spark, source_dir)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import (
    decontamination, filter_audit, language_id, line_dedup, mixing, near_duplicates, quality_rules,
    secret_scan, substring_dedup, token_files, vector_links)
from procurelake.session import scratch_path
from procurelake.sources.tables import read_feed

MAX_PASSES = 1.5


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "documents")


def sha256(text) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    cleaned = line_dedup.drop_frequent_lines(
        documents(spark, source_dir), scratch_path(spark, "line-index"), threshold=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256("kept").alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked within four bits."""
    return near_duplicates.near_duplicate_groups(documents(spark, source_dir), size=4, most=4)


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus as binary token files, read back document by document."""
    return stored_token_ids(documents(spark, source_dir))


def stored_token_ids(docs: DataFrame, order: Column | None = None) -> DataFrame:
    folder = scratch_path(docs.sparkSession, "token-files")
    files = token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), folder, end_id=2, order=order)
    return token_files.read_token_files(files, folder, "ids_crc32 long", token_files.checksum
                                        ).withColumnRenamed("key", "doc_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items each document contains passages of ten words from."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_feed(spark, source_dir, "benchmark"), n=10)
    items = F.array_sort(F.array_distinct(F.filter(F.col("hits.item"), lambda x: x.isNotNull())))
    ranges = F.array_sort(F.transform("hits", lambda x: F.struct(x["first"], x["last"])))
    union = F.aggregate(
        ranges, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"] - 1, s["end"]))).alias("n"),
            F.greatest(s["end"], x["last"]).alias("end")), lambda s: s["n"])
    return found.select(
        "doc_id", "n_words", union.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        sha256(F.array_join(items, ",")).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages predicted by a model that has not seen a quarter of the documents."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.predict_language(docs, model, keep=["doc_id", held_out.alias("held_out")])


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order in which training sees the documents: small sources up to one and
    a half times, large ones once."""
    docs = documents(spark, source_dir).select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_passes=MAX_PASSES).drop("text")


def credential_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, with their positions."""
    found = secret_scan.find_secrets(documents(spark, source_dir))
    base = F.filter("spans", lambda s: ~s["weak"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        sha256(secret_scan.span_list(base)).alias("base_sha256"),
                        secret_scan.span_list("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality_rules.judge_quality(documents(spark, source_dir))
    base = F.expr(" or ".join(f"({quality_rules.RULES[name]})" for name in quality_rules.BASE))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without passages of twenty or more words that occur earlier."""
    cleaned = substring_dedup.remove_repeats(documents(spark, source_dir), size=20)
    return cleaned.select("doc_id", "n_words", "n_removed", sha256("kept").alias("kept_sha256"))


def filter_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five common document filters remove, in every order, per language.

    A: under 200 words; B: fewer than half of the words distinct; C: over three
    percent capital letters; D: symbols of markup or code; E: repeats a text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return filter_audit.audit_filters(documents(spark, source_dir), {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }, repeated="E", labels=read_feed(spark, source_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vector_links.near_duplicate_vectors(read_feed(spark, source_dir, "embeddings"), threshold=0.9)
