"""Jobs of (spark, tables folder) that run the corpus operators over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (code_search, language, line_dedup, mixing, near_duplicates, packing, quality_rules,
                           repeated_bytes, surrogates, token_counts, token_files)
from shelfline.llm.encoding import tokenizer_file
from shelfline.session import durable, run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    out = run_folder(spark, "token_files")
    manifest = token_files.write_token_files(_documents(spark, folder), out, tokenizer_file(), end_id=2)
    return token_files.token_digests(manifest, out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and digest each piece's ids."""
    packed = packing.pack_documents(_documents(spark, folder), tokenizer_file(), end_id=0)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fold of the documents is held out from learning."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(language.fold_of(F.col("doc_id")) == 1, F.lit(False))
    model = language.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with its host's others."""
    return quality_rules.quality_verdicts(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the sources' target weights: how many words the mix takes of each."""
    planned = mixing.plan_mix(_documents(spark, folder).select("doc_id", "text", "source"))
    taken = (F.col("size") * F.size("draws")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 80 % the same."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line of the corpus."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after all repeats of 400 bytes or more are cut, with counts and a digest.

    A cut can fall inside a character; what is left of that becomes a replacement character in ``text``.
    """
    found = repeated_bytes.remove_repeated_bytes(_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by the signs of their elements, to every hundredth vector among all."""
    vectors = durable(spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", code_search.sign_code(F.col("embedding")).alias("code")))
    return code_search.nearest_vectors(vectors.filter("vec_id % 100 = 0"), vectors)


def documents_with_surrogates(spark: SparkSession, folder: str, key: bytes = b"corpus") -> DataFrame:
    """All documents with personal data replaced. Pass a secret key of your own for real data."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return surrogates.replace_entities(docs, key)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """How many tokens every document has for the SentencePiece model, and which are over a context of ``limit``."""
    n_tokens = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    counted = _documents(spark, folder).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                               n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
