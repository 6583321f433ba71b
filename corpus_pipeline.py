"""From raw documents to token files, stage by stage.

Each stage works on everything that the stage before it kept, and its result is
written before the next one starts, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import decontamination, language_id, mixing, near_duplicates, queries
from procurelake.session import materialize
from procurelake.sources.tables import read_feed


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by number, so that new ones clash with none, and
    the new name of each."""
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model can tell; only those without letters go.

    If no document names its language, the model knows none, and letters alone decide.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain, names = numbered(docs)
    scored = language_id.predict_language(plain, model, names["text"])
    return scored.where("score > 0").select(plain.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    plain, names = numbered(docs)
    key = names["doc_id"]
    rows = materialize(plain.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicate_groups(rows, size=4, most=4, key="row", text=names["text"])
    smallest = F.min(F.struct(F.col(key).isNull().alias("unnamed"), key, "row"))
    first = (groups.join(rows.select("row", key), "row").groupBy("component_id")
             .agg(smallest.alias("first")).select("first.row"))
    return rows.join(first, "row", "left_semi").select(plain.columns).toDF(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages of ten or more words from benchmark items cut out."""
    return decontamination.decontaminate(docs, read_feed(spark, sf_dir, "benchmark"), n=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of smaller sources up to one and a half times."""
    plain, names = numbered(docs)
    mixed = mixing.mix_sources(plain, max_passes=queries.MAX_PASSES, key=names["doc_id"],
                               source=names["source"], text=names["text"])
    return mixed.select(plain.columns).toDF(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as binary token files in a random order that spreads every source and
    all copies evenly; one row for each stored document."""
    return queries.stored_token_ids(docs, order=mixing.shuffled_place("doc_id"))


STAGES = [
    ("language ID", keep_readable),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last one's rows."""
    docs = read_feed(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
