"""Snapshots, stored tables, whole runs and appends: round trips and reruns."""

from __future__ import annotations

import datetime as dt
import html
import os
import tempfile
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_connection, rows_of, tables_dir
from shelfline.operators import cleaning as C
from shelfline.operators import queries as QY
from shelfline.operators.extraction import VolumeGateError
from shelfline.plans import append_jobs, etl, extraction_jobs
from shelfline.sources import snapshots as S
from shelfline.sources import tables
from shelfline.sources.star_append import StarAppendStore
from shelfline.sources.star_store import StarStore
from shelfline.sources.tables import RAW_LISTINGS_DDL


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_raw_csv_round_trip_keeps_text(spark):
    # Made-up awkward text for the test: quotes, commas, line breaks, padding, NA.
    ts = dt.datetime(2026, 3, 2)
    rows = [(1, 0, ts, "s", 'He said "hi", then left', " £1.00 ", "One", "In\nstock", "A"),
            (2, 0, ts, "s", "", None, "NA", "  padded  ", "Ποίηση"),
            (3, 0, ts, "s", "tab\there", "£2", "Two", "In stock\r\n", "â\x80\x99s"),
            (3, 0, ts, "s", "tab\there", "£2", "Two", "In stock\r\n", "â\x80\x99s")]
    raw = spark.createDataFrame(rows, RAW_LISTINGS_DDL)
    path = _folder() + "/snap"
    S.write_raw_snapshot(raw.where(F.col("src_order") == 1), path)
    S.write_raw_snapshot(raw, path)
    back = sorted(tuple(r) for r in S.read_raw_snapshot(spark, path).collect())
    expected = sorted((r[0], r[4] or None, r[5] or None, r[6] or None, r[7] or None,
                       r[8] or None) for r in rows)
    assert back == expected


def test_raw_csv_sink_on_odd_tables(spark):
    folder = tables_dir("odd")
    expected = duck_connection(folder).sql(
        "SELECT src_order, nullif(title, '') AS title, nullif(price, '') AS price, "
        "nullif(star_rating, '') AS star_rating, nullif(availability, '') AS availability, "
        "nullif(category, '') AS category FROM raw_listings").df()
    assert_same_rows(etl.raw_csv_sink(spark, folder), expected)


def test_clean_csv_text(spark):
    folder = tables_dir("odd")
    got = etl.clean_csv_sink(spark, folder).toPandas()
    clean = C.clean_catalog(tables.raw_listings(spark, folder)).toPandas()
    assert len(got) == len(clean)
    merged = got.merge(clean, on="src_order", suffixes=("_t", ""))
    assert (merged["title_t"].fillna("") == merged["title"].fillna("")).all()
    assert set(merged["in_stock_t"]) <= {"True", "False"}
    assert all(float(t) == v and "." in t for t, v in zip(merged["price_gbp_t"],
                                                         merged["price_gbp"]))
    assert all(repr(v) == t or float(t) == v for t, v in zip(merged["price_inr_t"],
                                                             merged["price_inr"]))


def test_star_store_replaces_older_version(spark):
    folder = tables_dir("sf0.01")
    books, categories = tables.books(spark, folder), tables.categories(spark, folder)
    store = StarStore(spark, _folder())
    store.save(categories.where(F.col("category_id") < 5),
               books.where(F.col("book_id") % 2 == 0).withColumn("title", F.lit("old")))
    store.save(categories, books)
    first = rows_of(store.books().toPandas(), books.columns)
    assert first == rows_of(books.toPandas(), books.columns)
    assert store.categories().count() == categories.count()
    store.save(categories, books)
    assert rows_of(store.books().toPandas(), books.columns) == first


def test_stopped_save_leaves_the_old_pair(spark):
    folder = tables_dir("odd")
    books, categories = tables.books(spark, folder), tables.categories(spark, folder)
    store = StarStore(spark, _folder())
    store.save(categories, books)
    n_books, n_categories = books.count(), categories.count()
    unfinished = store.begin()
    for name, rows in (("categories", categories.limit(1)), ("books", books.limit(1))):
        unfinished.write(name, rows)
        assert (store.books().count(), store.categories().count()) == (n_books, n_categories)
    reader = store.latest()
    store.save(categories.limit(2), books.limit(2))
    # A reader that began before the switch goes on with its pair; a later save has its own number.
    assert (reader.books().count(), reader.categories().count()) == (n_books, n_categories)
    assert (store.books().count(), store.categories().count()) == (2, 2)


def test_releasing_the_same_load_again_reports_nothing(spark):
    folder = tables_dir("odd")
    store = StarStore(spark, _folder())
    store.save(tables.categories(spark, folder), tables.books(spark, folder))
    clean = C.clean_catalog(tables.raw_listings(spark, folder))
    assert not etl.release_catalogue(clean, store).isEmpty()
    assert etl.release_catalogue(clean, store).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_merged_categories_keep_every_book_and_merge_once(spark, size):
    store = StarStore(spark, _folder())
    etl.load_star_schema(C.clean_catalog(tables.raw_listings(spark, tables_dir(size))), store)
    before = {r["book_id"]: r["category_id"] for r in store.books().collect()}
    names = {r["category_id"]: r["category_name"] for r in store.categories().collect()}
    moved = etl.merge_categories(store).collect()
    assert {r["book_id"]: r["old_category_id"] for r in moved} == before and len(moved) == len(before)
    n_books, groups = Counter(before.values()), {}
    for number, name in names.items():
        groups.setdefault(" ".join(unicodedata.normalize("NFKC", html.unescape(name)).casefold().split()), []).append(number)
    best = {number: min(same, key=lambda c: (-n_books[c], c)) for same in groups.values() for number in same}
    assert all((r["category_id"], r["category_name"]) == (best[r["old_category_id"]], names[best[r["old_category_id"]]]) for r in moved)
    assert {r["category_id"] for r in store.categories().collect()} == set(best.values()) and len(set(best.values())) < len(names)
    assert all(r["old_category_id"] == r["category_id"] for r in etl.merge_categories(store).collect())


def _expected_counts(folder: str) -> dict[str, int]:
    con = duck_connection(folder)
    con.execute(f"CREATE TABLE built_books AS WITH {C.PARSED_LISTINGS_SQL} "
                "SELECT row_number() OVER (ORDER BY c.src_order) AS book_id, c.title, "
                "c.price_gbp, c.price_inr, c.rating, CAST(c.in_stock AS INTEGER) AS in_stock, "
                "d.category_id FROM clean c JOIN (SELECT row_number() OVER (ORDER BY category) "
                "AS category_id, category AS category_name FROM (SELECT DISTINCT category "
                "FROM clean)) d ON c.category = d.category_name")
    con.execute(f"CREATE TABLE built_categories AS WITH {C.PARSED_LISTINGS_SQL} "
                "SELECT row_number() OVER (ORDER BY category) AS category_id, "
                "category AS category_name FROM (SELECT DISTINCT category FROM clean)")
    out = {}
    for name, sql in (("q1_top_priced", QY.Q1_TOP_PRICED_SQL),
                      ("q2_distinct_categories", QY.Q2_DISTINCT_CATEGORIES_SQL),
                      ("q3_price_range", QY.Q3_PRICE_RANGE_SQL),
                      ("q4_rating_in", QY.Q4_RATING_IN_SQL), ("q5_top_n_sql", QY.Q5_TOP_N_SQL)):
        text = sql.replace("{books}", "built_books").replace("{categories}", "built_categories")
        out[name] = con.sql(f"SELECT count(*) FROM ({text.replace('{hint}', '')})").fetchall()[0][0]
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_catalog_run_manifest_and_rerun(spark, size):
    folder = tables_dir(size)
    out = _folder()
    raw = tables.raw_listings(spark, folder)
    first = {r["query_name"]: r["n_rows"] for r in etl.run_from_raw(spark, raw, out).collect()}
    assert first == _expected_counts(folder)
    stored = rows_of(StarStore(spark, f"{out}/star").books().toPandas(),
                     ["book_id", "title", "price_gbp", "price_inr", "rating", "in_stock",
                      "category_id"])
    again = {r["query_name"]: r["n_rows"] for r in etl.run_from_raw(spark, raw, out).collect()}
    assert again == first
    assert rows_of(StarStore(spark, f"{out}/star").books().toPandas(),
                   ["book_id", "title", "price_gbp", "price_inr", "rating", "in_stock",
                    "category_id"]) == stored
    verdict = spark.read.parquet(f"{out}/queries/q5_reconcile").first()
    assert (verdict["only_left"], verdict["only_right"], verdict["identical"]) == (0, 0, True)


def test_run_with_every_row_dropped(spark):
    ts = dt.datetime(2026, 3, 2)
    raw = spark.createDataFrame([(1, 0, ts, "s", "E", "£9", "One", "Preorder", "Z")],
                                RAW_LISTINGS_DDL)
    got = {r["query_name"]: r["n_rows"] for r in etl.run_from_raw(spark, raw, _folder())
           .collect()}
    assert got == {"q1_top_priced": 0, "q2_distinct_categories": 0, "q3_price_range": 0,
                   "q4_rating_in": 0, "q5_top_n_sql": 0}


def test_run_from_pages_gate(spark):
    folder = tables_dir("sf0.01")
    pages = tables.shop_pages(spark, folder)
    got = etl.run_from_pages(spark, pages, _folder()).collect()
    assert sorted(r["query_name"] for r in got) == sorted(QY.QUERY_COLUMNS)
    # Without its listing pages a site has no books, and the whole run must stop before it writes anything.
    site = extraction_jobs.minimum_volume_gate(spark, folder).first()["site"]
    index = f"https://{site}/index.html"
    out = _folder()
    with pytest.raises(VolumeGateError, match=f"{site}: 0 books"):
        etl.run_from_pages(spark, pages.where((F.col("url") == index) | ~F.col("url").startswith(f"https://{site}/")), out)
    assert not os.listdir(out)


def test_incremental_append_continues_keys_once(spark):
    folder = tables_dir("sf0.01")
    books, categories = tables.books(spark, folder), tables.categories(spark, folder)
    store = StarAppendStore(spark, _folder(), categories, books)
    clean = C.clean_catalog(tables.raw_listings(spark, folder))
    new_books = store.append(clean, "d1").toPandas()
    max_book = books.agg(F.max("book_id")).first()[0]
    max_cat = categories.agg(F.max("category_id")).first()[0]
    assert sorted(new_books["book_id"]) == list(range(max_book + 1, max_book + 1 + clean.count()))
    stored_names = {r["category_name"] for r in categories.collect() if r["category_name"]}
    new_cats = store.categories().where(F.col("category_id") > max_cat).collect()
    assert {c["category_name"] for c in new_cats}.isdisjoint(stored_names)
    assert sorted(c["category_id"] for c in new_cats) == list(
        range(max_cat + 1, max_cat + 1 + len(new_cats)))
    known = {r["category_id"] for r in store.categories().collect()}
    assert set(new_books["category_id"]) <= known
    again = store.append(clean, "d1").toPandas()
    assert len(again) == len(new_books)
    assert store.books().count() == books.count() + len(new_books)


def test_append_job_returns_new_books(spark):
    got = append_jobs.books_incremental_append(spark, tables_dir("odd"))
    assert got.columns == ["book_id", "title", "price_gbp", "price_inr", "rating", "in_stock",
                           "category_id"]
    assert got.where(F.col("category_id").isNull()).count() == 0


def test_runs_remove_only_their_intermediate_tables(spark):
    import os
    from shelfline.session import checkpoint_root, durable
    kept = durable(spark.range(3))
    tables_root = checkpoint_root(spark) + "/tables"
    before = set(os.listdir(tables_root))
    raw = tables.raw_listings(spark, tables_dir("odd"))
    counts = etl.run_from_raw(spark, raw, _folder())
    assert counts.count() == 5
    assert set(os.listdir(tables_root)) == before
    assert kept.count() == 3
