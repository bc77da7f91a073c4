"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
input tables. All but the last return documents with their columns; ``run`` writes
each stage's result, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from cardscreen.plans.store import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, weighed by their reliability, judge good."""
    return quality_rules.judge(docs, with_rows=True).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less their repeated lines; those of which no word is left go."""
    left = line_dedup.remove_repeated_lines(docs).filter(
        (F.col("n_removed") == 0) | F.regexp_like("text", F.lit(r"[0-9A-Za-z]|[^\x00-\x7F]")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    first = near_duplicates.near_duplicates(docs).filter("class_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not owe a twentieth of their words to benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    bad = decontamination.find_passages(docs, benchmark).filter(decontamination.contaminated())
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
