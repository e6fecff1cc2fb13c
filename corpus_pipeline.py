"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is stored before
the next stage reads it. All but the last return the columns of the documents table.

Defined cases, for every stage: rows with a null or empty text are documents without words,
which the first stage drops; rows with null ids are kept and never taken for one another unless
their texts are equal; columns beyond those of documents may have any names and are carried along;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import language, line_dedup, mixing, near_duplicates, packing
from shelfline.llm.encoding import tokenizer_file
from shelfline.session import durable, intermediate_tables, run_folder, shuffles_removed


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those that are null or hold no letter."""
    model = language.learn_languages(docs)
    return docs.filter(language.language_of(F.col("text"), model)["lang"] != language.UNKNOWN)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier line; a document that loses all its words goes."""
    left = line_dedup.remove_repeated_lines(docs)
    return (left.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each pair of id and text, nulls counting as equal. Only texts that repeat are moved."""
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.sha2("text", 256).alias("digest"))
    repeated = durable(keyed.groupBy(F.col("id").alias("same_id"), F.col("digest").alias("same_digest"))
                       .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    same = F.col("id").eqNullSafe(F.col("same_id")) & F.col("digest").eqNullSafe(F.col("same_digest"))
    return (keyed.join(repeated, same, "left_anti")
            .union(keyed.join(repeated, same, "left_semi").dropDuplicates(["id", "digest"])).select("doc.*"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    later = groups.filter("doc_id <> component_id").select("doc_id")
    return without_repeated_rows(docs).join(later, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, in shuffled shards."""
    carried = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("doc"))
    mixed = mixing.mixed_documents(mixing.plan_mix(carried)).select("doc", "shard", "mix_order")
    return mixing.in_mix_order(mixed).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("known_language", known_language),
    ("unrepeated_lines", unrepeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again.

    What a stage stored on its way is removed once its output is written.
    """
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        with intermediate_tables(spark), shuffles_removed(spark):
            stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
