"""Each batch job against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_connection, tables_dir
from shelfline.operators import cleaning as C
from shelfline.operators import listings as L
from shelfline.operators import merging
from shelfline.operators import modeling as M
from shelfline.operators import quality as Q
from shelfline.operators import queries as QY
from shelfline.operators import running_medians as RM
from shelfline.plans import cleaning_jobs as CJ
from shelfline.plans import append_jobs, etl
from shelfline.plans import star_jobs as SJ

CLEAN = C.PARSED_LISTINGS_SQL

CASES = {
    "price_extract": (CJ.price_extract, C.PRICE_EXTRACT_SQL),
    "rating_lookup": (CJ.rating_lookup, C.RATING_LOOKUP_SQL),
    "stock_flag": (CJ.stock_flag, C.STOCK_FLAG_SQL),
    "tolerant_parse": (CJ.tolerant_parse, C.TOLERANT_PARSE_SQL),
    "drop_unusable": (CJ.drop_unusable, C.DROP_UNUSABLE_SQL),
    "dropped_rows_quarantine": (CJ.dropped_rows_quarantine, C.DROPPED_ROWS_SQL),
    "price_median_impute": (CJ.price_median_impute, C.PRICE_MEDIAN_IMPUTE_SQL),
    "rating_median_impute": (CJ.rating_median_impute, C.RATING_MEDIAN_IMPUTE_SQL),
    "clean_catalog": (CJ.clean_catalog, C.CLEAN_CATALOG_SQL),
    "storage_casts": (CJ.storage_casts, C.STORAGE_CASTS_SQL),
    "cleaning_audit": (CJ.cleaning_audit, C.CLEANING_AUDIT_SQL),
    "audit_by_batch": (CJ.audit_by_batch, C.AUDIT_BY_BATCH_SQL),
    "audit_by_category": (CJ.audit_by_category, C.AUDIT_BY_CATEGORY_SQL),
    "raw_profile": (CJ.raw_profile, C.RAW_PROFILE_SQL),
    "category_dimension": (CJ.category_dimension,
                           f"WITH {CLEAN} {M.CATEGORY_DIMENSION_SELECT}"),
    "book_ids": (CJ.book_ids, f"WITH {CLEAN} {M.BOOK_IDS_SELECT}"),
    "category_key_lookup": (CJ.category_key_lookup, f"WITH {CLEAN} {M.KEY_LOOKUP_SELECT}"),
    "latest_listing_state": (CJ.latest_listing_state, L.LATEST_LISTING_STATE_SQL),
    "price_repair": (CJ.price_repair, C.PRICE_REPAIR_SQL),
    "books_merge_refresh": (append_jobs.books_merge_refresh, merging.BOOKS_MERGE_SQL),
    "running_medians": (CJ.running_medians, RM.RUNNING_MEDIANS_SQL),
    "catalogue_release": (etl.catalogue_release, etl.CATALOGUE_RELEASE_SQL),
    "price_changes": (CJ.price_changes, L.PRICE_CHANGES_SQL),
    "late_rows_report": (CJ.late_rows_report, L.LATE_ROWS_SQL),
    "most_repeated_titles": (CJ.most_repeated_titles, L.MOST_REPEATED_TITLES_SQL),
    "stock_turnover": (CJ.stock_turnover, L.STOCK_TURNOVER_SQL),
    "price_index_by_run": (CJ.price_index_by_run, L.PRICE_INDEX_BY_RUN_SQL),
    "cross_site_price_spread": (CJ.cross_site_price_spread, L.CROSS_SITE_PRICE_SPREAD_SQL),
    "q1_top_priced": (SJ.q1_top_priced, QY.duckdb_text(QY.Q1_TOP_PRICED_SQL)),
    "q2_distinct_categories": (SJ.q2_distinct_categories,
                               QY.duckdb_text(QY.Q2_DISTINCT_CATEGORIES_SQL)),
    "q3_price_range": (SJ.q3_price_range, QY.duckdb_text(QY.Q3_PRICE_RANGE_SQL)),
    "q4_rating_in": (SJ.q4_rating_in, QY.duckdb_text(QY.Q4_RATING_IN_SQL)),
    "q5_top_n_sql": (SJ.q5_top_n_sql, QY.duckdb_text(QY.Q5_TOP_N_SQL)),
    "q5_top_n_dataframe": (SJ.q5_top_n_dataframe, QY.duckdb_text(QY.Q5_TOP_N_SQL)),
    "multi_key_sort": (SJ.multi_key_sort, QY.duckdb_text(QY.MULTI_KEY_SORT_SQL)),
    "key_integrity": (SJ.key_integrity, Q.KEY_INTEGRITY_SQL),
    "currency_convert": (SJ.currency_convert, Q.CURRENCY_CONVERT_SQL),
    "inr_consistency_check": (SJ.inr_consistency_check, Q.INR_CONSISTENCY_SQL),
    "duplicate_listings": (SJ.duplicate_listings, Q.DUPLICATE_LISTINGS_SQL),
    "book_category_join": (SJ.book_category_join, QY.BOOK_CATEGORY_JOIN_SQL),
    "stored_table_scan": (SJ.stored_table_scan, QY.STORED_TABLE_SCAN_SQL),
    "top_priced_per_category": (SJ.top_priced_per_category, QY.TOP_PRICED_PER_CATEGORY_SQL),
    "category_price_summary": (SJ.category_price_summary, QY.CATEGORY_PRICE_SUMMARY_SQL),
    "price_band_histogram": (SJ.price_band_histogram, QY.PRICE_BAND_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    job, sql = CASES[name]
    folder = tables_dir(size)
    expected = duck_connection(folder).sql(sql).df()
    assert_same_rows(job(spark, folder), expected)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_listing_first_seen(spark, size):
    folder = tables_dir(size)
    expected = duck_connection(folder).sql(L.LISTING_FIRST_SEEN_SQL).df()
    assert_same_rows(CJ.listing_first_seen(spark, folder), expected)


def test_price_index_on_the_ordered_scan_path(spark, monkeypatch):
    from shelfline.operators import stats
    monkeypatch.setattr(stats, "WINDOW_MAX_VALUES", 0)
    folder = tables_dir("odd")
    expected = duck_connection(folder).sql(L.PRICE_INDEX_BY_RUN_SQL).df()
    assert_same_rows(CJ.price_index_by_run(spark, folder), expected)
