"""Late, repeated and interrupted deliveries, parallel runs, folder tables and the volume gate."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from shelfline.functions.html_pages import read_page
from shelfline.operators import extraction as X
from shelfline.operators import learned, listings
from shelfline.operators import running_medians as RM
from shelfline.plans import append_jobs, cleaning_jobs, etl, stream_jobs
from shelfline.plans.listing_state import ListingState
from shelfline.session import durable, intermediate_tables
from shelfline.sources import tables
from shelfline.sources.seen_ids import AppendedCounts, SeenIds
from shelfline.sources.star_append import StarAppendStore
from shelfline.sources.star_store import StarStore


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _raw(spark, rows):
    """Made-up listings: (src_order, batch_id, day of March, price, availability)."""
    return spark.createDataFrame(
        [(o, b, dt.datetime(2026, 3, day), "shop", "Book", price, "One", stock, "Fiction")
         for o, b, day, price, stock in rows], tables.RAW_LISTINGS_DDL)


def test_listing_state_keeps_the_latest_sighting_of_all_deliveries(spark):
    state = ListingState(spark, _folder())
    state.update(_raw(spark, [(5, 2, 9, "£9", "In stock")]))
    state.update(_raw(spark, [(6, 2, 2, "£2", "In stock"), (5, 2, 9, "£9", "In stock")]))
    state.update(_raw(spark, [(5, 2, 9, "£9", "In stock")]))
    row = state.current().first()
    assert (row["price"], row["n_sightings"]) == ("£9", 2)


def test_small_delivery_reads_only_its_buckets(spark):
    state = ListingState(spark, _folder())
    state.update(_raw(spark, [(i, 1, 1, "£1", "In stock") for i in range(300)]).withColumn("title", F.col("src_order").cast("string")))
    one = _raw(spark, [(300, 1, 2, "£2", "In stock")]).withColumn("title", F.lit("7"))
    touched = [r[0] for r in one.select(state.table.bucket()).collect()]
    read = state.table.current(touched)
    assert 0 < read.count() < 300 / 8
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan  # the other buckets' files are not opened
    state.update(one)
    got = {r["title"]: (r["price"], r["n_sightings"]) for r in state.current().collect()}
    assert got == {str(i): ("£2", 2) if i == 7 else ("£1", 1) for i in range(300)}


def test_later_runs_find_the_state_and_take_in_new_files_only(spark, monkeypatch):
    folder, taken = _folder(), []
    update = ListingState.update
    monkeypatch.setattr(ListingState, "update", lambda self, raw: (taken.append(raw.count()), update(self, raw)))
    path = f"{folder}/raw_listings.parquet"
    _raw(spark, [(1, 1, 1, "£1", "In stock"), (2, 1, 2, "£2", "In stock")]).coalesce(1).write.parquet(path)
    for _ in range(2):
        assert cleaning_jobs.latest_listing_state(spark, folder).first()["n_sightings"] == 2
    _raw(spark, [(2, 1, 2, "£2", "In stock"), (3, 2, 3, "£3", "In stock")]).coalesce(1).write.mode("append").parquet(path)
    row = cleaning_jobs.latest_listing_state(spark, folder).first()
    assert (row["price"], row["n_sightings"], taken) == ("£3", 3, [2, 2])
    # A table that was replaced gets a state of its own.
    _raw(spark, [(9, 1, 1, "£9", "In stock")]).write.mode("overwrite").parquet(path)
    assert cleaning_jobs.latest_listing_state(spark, folder).first()["n_sightings"] == 1


def test_medians_follow_each_run_and_count_a_row_once(spark):
    counts = AppendedCounts(spark, _folder(), RM.VALUE_COUNTS_DDL)
    first = [(1, 1, 1, "none", "In stock"), (2, 2, 1, "£4", "In stock"), (3, 2, 1, "£7", "In stock")]
    counts.add(_raw(spark, first), "src_order", RM.value_counts)
    counts.add(_raw(spark, [*first[1:], (4, 4, 1, "£9", "In stock"), (5, 3, 1, "free", "In stock")]), "src_order", RM.value_counts)
    got = RM.running_medians(counts.read()).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["n_prices"], r["price_median"]) for r in got] == [(1, 0, 0.0), (2, 2, 5.5), (3, 2, 5.5), (4, 3, 7.0)]


def test_merging_runs_again_or_late_changes_nothing(spark):
    store = StarStore(spark, _folder())
    store.save(spark.createDataFrame([(1, "Fiction")], tables.CATEGORIES_DDL),
               spark.createDataFrame([(4, "Book", 5.0, 527.5, 2, 1, 1), (7, "Book", 5.0, 527.5, 2, 1, 1), (9, "Other", 1.0, 105.5, 1, 0, 1)],
                                     tables.BOOKS_DDL))
    new = _raw(spark, [(1, 3, 9, "£9", "In stock"), (2, 3, 10, "none", "Out of stock")])
    late = _raw(spark, [(3, 2, 4, "£4", "In stock")])
    other = new.withColumn("title", F.lit("New")).withColumn("category", F.lit("Poetry"))
    expected = {(4, 9.0, 0, 1, 3), (7, 9.0, 0, 1, 3), (9, 1.0, 0, 1, None)}
    for delivery, books in ((new, expected), (late, expected), (new, expected), (other, expected | {(10, 9.0, 0, 2, 3)}),
                            (other, expected | {(10, 9.0, 0, 2, 3)})):
        got = append_jobs.merge_delivery(store, delivery).select("book_id", "price_gbp", "in_stock", "category_id", "last_batch_id")
        assert {tuple(r) for r in got.collect()} == books
    assert store.categories().count() == 2


def test_seen_ids_tell_old_from_new(spark):
    seen = SeenIds(spark, _folder())
    old = [-70_000, -1, 0, 1, 7, 8, 32_768, 32_769, 10**12]
    seen.add(spark.createDataFrame([(i,) for i in old[:5]], "id long"), 0)
    seen.add(spark.createDataFrame([(i,) for i in old[5:]], "id long"), 1)
    new = [-69_999, -2, 2, 6, 9, 32_767, 32_770, 65_536, 10**12 + 1]
    rows = spark.createDataFrame([(i, i) for i in old + new], "id long, _other long")
    assert sorted(r["id"] for r in seen.unseen(rows, "id", 2).collect()) == new
    assert seen.unseen(rows, "id", 1).count() == len(new) + 4


def test_turnover_counts_a_listing_once_per_run(spark):
    raw = _raw(spark, [(1, 1, 1, "£1", "In stock"), (2, 2, 2, "£1", "Out of stock"),
                       (3, 2, 3, "£1", "In stock"), (4, 2, 4, "£1", "Out of stock")])
    assert [tuple(r) for r in listings.stock_turnover(raw).collect()] == [("Fiction", 2, 1, 1, 0)]


def test_interrupted_delivery_is_not_read(spark):
    root = _folder()
    clean = etl.C.clean_catalog(_raw(spark, [(1, 1, 1, "£1", "In stock")]))
    store = StarAppendStore(spark, root, spark.createDataFrame([], tables.CATEGORIES_DDL),
                            spark.createDataFrame([], tables.BOOKS_DDL))
    spark.createDataFrame([(1, "Left behind")], tables.CATEGORIES_DDL).write.parquet(f"{root}/categories/delivery=a")
    store.append(clean, "b")
    store.append(clean.withColumn("category", F.lit("Poetry")), "a")
    store.append(clean, "b")
    assert store.books().count() == 2
    assert store.books().join(store.categories(), "category_id", "left_anti").isEmpty()


def test_parallel_blocks_remove_only_their_own_tables(spark):
    kept = []

    def run(n):
        with intermediate_tables(spark):
            mine = durable(spark.range(n))
            kept.append(n)
            while len(kept) < 2:  # both blocks are open at once
                pass
            return [mine.count() for _ in range(3)]

    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(run, (5, 7))) == [[5] * 3, [7] * 3]


def test_streams_read_tables_stored_as_folders(spark):
    folder = _folder()
    tables.raw_listings(spark, tables_dir("odd")).repartition(3).write.parquet(f"{folder}/raw_listings.parquet")
    whole = stream_jobs.stream_cleaning_audit(spark, tables_dir("odd")).collect()
    assert stream_jobs.stream_cleaning_audit(spark, folder).collect() == whole
    assert whole == cleaning_jobs.cleaning_audit(spark, tables_dir("odd")).collect()
    with pytest.raises(FileNotFoundError):
        stream_jobs.stream_page_cards(spark, folder)


def test_gate_names_every_failing_site(spark):
    gate = spark.createDataFrame([(f"shop{i:02}", i, 1, False) for i in range(25)],
                                 "site string, n_books long, n_categories long, passed boolean")
    with pytest.raises(X.VolumeGateError) as error:
        X.require_gate(gate)
    assert all(f"shop{i:02}: {i} books" in str(error.value) for i in range(25))


def test_page_reader_on_markup_written_here():
    page = read_page("<li class=next><a>none</a><a href=b>next</a></li><article class=product_pod>"
                     "<h3><a title='5 &lt; 6'>x</a></h3><p class=price_color> 5 < 6 </p></article>")
    assert page["next_href"] is None
    assert page["cards"][0]["title"] == "5 < 6" and page["cards"][0]["price"] == "5 < 6"


def test_models_without_anything_to_learn_from(spark):
    raw = _raw(spark, [(1, 1, 1, "£1", "In stock"), (2, 1, 1, "£1", "unknown")]).withColumn("star_rating", F.lit("?"))
    assert learned.learned_rating_impute(raw).count() == 1
    assert learned.learned_stock_impute(raw.withColumn("availability", F.lit("?"))).count() == 0


def test_run_reuses_a_saved_snapshot_only_if_asked_and_present(spark):
    pages = tables.shop_pages(spark, tables_dir("odd"))
    saved, out = _folder() + "/saved", _folder()
    etl.S.write_raw_snapshot(_raw(spark, [(1, 1, 1, "£1", "In stock")]), saved)
    row = etl.run_from_saved_or_pages(spark, pages, saved, out, reuse=True).first()
    assert tuple(row) == (True, True, "snapshot", 1, 1, 1)
