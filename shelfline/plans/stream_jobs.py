"""Streaming jobs run over the stored tables as a stream source.

Each job reads the table's files as a stream, runs until everything present
has been processed (``availableNow``), and returns the table the stream keeps.
Outputs and checkpoints go to a fresh folder under the shared checkpoint
location; rerunning a stream with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources import tables
from ..streaming import listings as ST
from ..streaming.replay import ROWS_PER_BATCH, replay_in_order


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.read_raw_stream(spark, f"{tables_dir}/raw_listings.parquet")


def stream_listing_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, usable listings appended as raw listings stream in."""
    root = run_folder(spark, "stream-parse")
    ST.stream_listing_parse(_raw(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return ST.parsed_stream_table(spark, f"{root}/out")


def stream_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cleaning outcome counts over the streamed raw listings."""
    root = run_folder(spark, "stream-audit")
    ST.stream_cleaning_audit(_raw(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return ST.audit_table(spark, f"{root}/out")


def stream_latest_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every listing, upserted as raw listings stream in."""
    root = run_folder(spark, "stream-state")
    ST.stream_latest_listing_state(_raw(spark, tables_dir), f"{root}/out",
                                   f"{root}/checkpoint")
    return ST.listing_state_table(spark, f"{root}/out")


def stream_hourly_listing_counts(spark: SparkSession, tables_dir: str,
                                 rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Listings per category and hour of scraped_at, with six hours of lateness allowed.

    The stored table is replayed in src_order order: what is late depends on it.
    """
    root = run_folder(spark, "stream-hourly")
    replay_in_order(tables.raw_listings(spark, tables_dir), "src_order", f"{root}/replay",
                    lambda raw: ST.stream_hourly_listing_counts(raw, f"{root}/out", f"{root}/checkpoint"),
                    rows_per_batch)
    return ST.hourly_counts_table(spark, f"{root}/out")


def stream_page_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of each URL's latest fetch, kept current as fetches stream in."""
    root = run_folder(spark, "stream-cards")
    pages = ST.read_page_stream(spark, f"{tables_dir}/shop_pages.parquet")
    ST.stream_page_cards(pages, f"{root}/out", f"{root}/checkpoint")
    return ST.page_cards_table(spark, f"{root}/out")
