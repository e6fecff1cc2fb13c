"""Jobs over the saved raw listings: parsing, cleaning, auditing and modelling.

Each job takes a session and the folder holding the catalogue tables and
returns a DataFrame; none of them collects rows to the driver beyond a few
scalars (the two imputation fills, table bounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import listings as L
from ..operators import modeling as M
from ..operators import running_medians as RM
from ..session import durable, intermediate_tables, run_folder
from ..sources import tables
from ..sources.seen_ids import AppendedCounts
from ..sources.snapshots import write_table
from .listing_state import refreshed_listing_state
from .standing import bring_up_to_date


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_listings(tables.raw_listings(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_catalog(tables.raw_listings(spark, tables_dir))


def price_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed pound price and failure flag per listing."""
    return _parsed(spark, tables_dir).select("src_order", "price_gbp", "price_failed")


def rating_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed star rating and failure flag per listing."""
    return _parsed(spark, tables_dir).select("src_order", "rating", "rating_failed")


def stock_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed in-stock flag and failure flag per listing."""
    return _parsed(spark, tables_dir).select("src_order", "in_stock", "stock_failed")


def tolerant_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with each field parsed independently and its failures flagged."""
    return C.tolerant_parse(tables.raw_listings(spark, tables_dir))


def drop_unusable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed listings that have a stock flag, a title and a category.

    The dropped rows are recorded (src_order, title and reasons) in their own
    table under a fresh run folder; the kept rows are returned as stored.
    """
    out = run_folder(spark, "drop-unusable")
    with intermediate_tables(spark):
        parsed = durable(_parsed(spark, tables_dir))
        write_table(C.dropped_rows(parsed).select("src_order", "title", "reasons"),
                    f"{out}/dropped")
        return write_table(C.drop_unusable(parsed), f"{out}/kept")


def dropped_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings the cleaning drops, with every reason, written as their own table."""
    return write_table(C.dropped_rows(_parsed(spark, tables_dir)),
                       run_folder(spark, "quarantine") + "/dropped")


def price_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept listings with failed prices filled by the exact price median."""
    parsed = _parsed(spark, tables_dir)
    return C.impute_prices(parsed, C.median_fills(parsed))


def rating_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept listings with failed ratings filled by the rounded rating median."""
    parsed = _parsed(spark, tables_dir)
    return C.impute_ratings(parsed, C.median_fills(parsed))


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean typed catalogue, written with its cleaning audit beside it."""
    out = run_folder(spark, "clean")
    with intermediate_tables(spark):
        parsed = durable(_parsed(spark, tables_dir))
        write_table(C.cleaning_audit(parsed), f"{out}/cleaning_audit")
        return write_table(C.fill_and_convert(parsed, C.median_fills(parsed)), f"{out}/clean")


def approx_median_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue with sketch-based imputation fills."""
    return C.clean_catalog(tables.raw_listings(spark, tables_dir), exact=False)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of cleaning outcome counts, written as a table."""
    return write_table(C.cleaning_audit(_parsed(spark, tables_dir)),
                       run_folder(spark, "audit") + "/cleaning_audit")


def audit_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning outcome counts per scrape run."""
    return C.audit_by_batch(_parsed(spark, tables_dir))


def audit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning outcome counts per raw category value."""
    return C.audit_by_category(_parsed(spark, tables_dir))


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct listings and distinct categories of the raw table."""
    return C.raw_profile(tables.raw_listings(spark, tables_dir))


def storage_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with their storage types."""
    return C.storage_casts(_clean(spark, tables_dir))


def category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dimension of the clean catalogue."""
    return M.category_dimension(_clean(spark, tables_dir))


def book_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free book ids of the clean rows in src_order order."""
    return M.book_ids(_clean(spark, tables_dir))


def category_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row's category id."""
    clean = _clean(spark, tables_dir)
    return M.category_key_lookup(clean, M.category_dimension(clean))


def latest_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's latest sighting across scrape runs, from the stored state that every run brings up to date."""
    return refreshed_listing_state(spark, tables_dir).current()


def price_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean catalogue built from corrected prices; return the listings whose price was corrected."""
    out = run_folder(spark, "price-repair")
    with intermediate_tables(spark):
        repaired = durable(C.with_repaired_prices(_parsed(spark, tables_dir)))
        write_table(C.fill_and_convert(repaired, C.median_fills(repaired)), f"{out}/clean")
        return write_table(C.price_corrections(repaired), f"{out}/corrections")


def running_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medians that cleaning fills in, after each scrape run, from standing counts that only new rows are added to."""
    def counts(folder: str) -> AppendedCounts:
        return AppendedCounts(spark, folder, RM.VALUE_COUNTS_DDL)

    folder = bring_up_to_date(spark, tables_dir, "raw_listings", "value-counts",
                              lambda home, raw: counts(home).add(raw, "src_order", RM.value_counts))
    return RM.running_medians(counts(folder).read())


def cross_site_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books listed by several sites, with the spread of their latest prices."""
    return L.cross_site_price_spread(tables.raw_listings(spark, tables_dir))


def listing_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of every listing and whether it is still listed."""
    return L.listing_first_seen(tables.raw_listings(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes between consecutive sightings of each listing."""
    return L.price_changes(tables.raw_listings(spark, tables_dir))


def stock_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that went out of stock or came back, per category and scrape run."""
    return L.stock_turnover(tables.raw_listings(spark, tables_dir))


def price_index_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median parsed price per category and scrape run, with its change between runs."""
    return L.price_index_by_run(tables.raw_listings(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scraped at least an hour before a row that arrived ahead of them."""
    return L.late_rows_report(tables.raw_listings(spark, tables_dir))


def most_repeated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most often scraped titles."""
    return L.most_repeated_titles(tables.raw_listings(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per raw category value."""
    return L.approx_distinct_titles(tables.raw_listings(spark, tables_dir))

