"""Bringing deliveries of raw listings into a stored star schema: appended whole, or merged book by book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import merging
from ..session import durable, intermediate_tables, run_folder
from ..sources import tables
from ..sources.star_append import StarAppendStore
from ..sources.star_store import StarStore


def books_incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw_listings as one new delivery and append it to the stored star schema.

    The stored tables in ``tables_dir`` stay untouched; the appended rows are
    kept under a fresh folder in the shared location. Returns the new books.
    """
    store = StarAppendStore(spark, run_folder(spark, "star-append"),
                            tables.categories(spark, tables_dir),
                            tables.books(spark, tables_dir))
    with intermediate_tables(spark):
        clean = C.clean_catalog(tables.raw_listings(spark, tables_dir))
        return store.append(clean, "raw_listings")


def merge_delivery(store: StarStore, raw: DataFrame) -> DataFrame:
    """Merge scrape runs into the stored books and release the result; returns the merged books.

    The release also keeps each book's latest sightings. A run delivered again or late is
    compared with them, so it changes nothing, or only what it knows better.
    """
    old, release = store.latest(), store.begin()
    parsed = durable(C.parse_listings(raw))
    sighted, books = merging.latest_by_book(parsed), old.table("books")
    if old.holds("sightings"):
        sighted = merging.merged_sightings(old.table("sightings"), sighted)
    else:
        books = books.withColumn("last_batch_id", F.lit(None).cast("long"))
    sighted = release.write("sightings", sighted)
    categories, books = merging.merged_star(old.categories(), books, sighted, C.median_fills(parsed))
    release.write("categories", categories)
    merged = release.write("books", books)
    release.publish()
    return merged


def books_merge_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored books brought up to date from all scrape runs in raw_listings."""
    store = StarStore(spark, run_folder(spark, "merge"))
    with intermediate_tables(spark):
        store.save(tables.categories(spark, tables_dir), tables.books(spark, tables_dir))
        return merge_delivery(store, tables.raw_listings(spark, tables_dir))
