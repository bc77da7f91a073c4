"""The operators applied to whole tables: each job takes the session and the input folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm import (chat, decontamination, line_dedup, main_text, near_duplicates, packing,
                            personal_data, prefix_tree, quality_rules, sharding, warc)
from cardscreen.plans.store import materialize

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text less the lines that repeat an earlier one."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_removed", "text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to compressed archives, each payload once, and read back."""
    pages = _table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), "url",
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    archives = materialize(warc.write_archives(warc.with_revisits(pages)), "archives")

    def number(urn: str) -> F.Column:
        return F.substring_index(urn, ":", -1).cast("long")

    return warc.read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = decontamination.find_passages(_table(spark, folder, "documents"),
                                          _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document is in, and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(k) for k in personal_data.PATTERNS),
                        F.sha2(personal_data.span_text("base"), 256).alias("base_sha256"),
                        personal_data.span_text("spans").alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of each document and whether it is kept."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return main_text.main_texts(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a uniform shuffle into even shards."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(  # the texts themselves need not move
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(end_id, ends_sha256) of each run of conversations with the same turns, in order of conv_id."""
    turns = first = digest = None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch["key"], batch["conv_id"]):
            if key != turns:
                if digest:
                    done.append((first, digest.hexdigest()))
                turns, first, digest = key, conv_id, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pd.DataFrame(done, columns=["end_id", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(first, digest.hexdigest())], columns=["end_id", "ends_sha256"])


def conversation_tree(records: DataFrame) -> DataFrame:
    """The tree of shared beginnings, with a digest of the conversations that end at each node."""
    sequences = materialize(prefix_tree.turn_sequences(records), "sequences")
    ends = sequences.select(F.md5("ids").alias("key"), "conv_id").repartition("key").sortWithinPartitions(
        "key", "conv_id").mapInPandas(_digests, "end_id long, ends_sha256 string")
    return prefix_tree.prefix_tree(sequences).join(ends, "end_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training text, described by what reads back from it."""
    records = chat.canonical_turns(chat.gather_turns(rows))
    return (chat.format_chat(records)
            .withColumn("read", chat.read_chat(F.col("formatted")))
            .withColumn("learned", chat.read_loss())
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("read", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
