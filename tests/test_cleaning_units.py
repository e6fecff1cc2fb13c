"""Parsing, rounding, medians and cleaning on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.functions.parsing import double_text, price_gbp, price_inr
from shelfline.operators import cleaning as C
from shelfline.operators import modeling as M
from shelfline.operators.ordered import with_position, with_previous, with_running_max_before
from shelfline.operators import stats
from shelfline.operators.stats import exact_medians
from shelfline.sources.tables import RAW_LISTINGS_DDL


def _raw(spark, rows):
    """Raw listing rows (src_order, title, price, star_rating, availability, category)."""
    ts = dt.datetime(2026, 3, 2, 12, 0, 0)
    full = [(o, 0, ts, "shop.example", t, p, r, a, c) for o, t, p, r, a, c in rows]
    return spark.createDataFrame(full, RAW_LISTINGS_DDL)


@pytest.mark.parametrize("text, expected", [
    ("Â£45.17", 45.17), ("£1,234.50", 1.0), ("12,50", 12.0), ("-5.00", 5.0), ("1e3", 1.0),
    (".5", 0.5), ("5.", 5.0), (" £12.50 ", 12.5), ("GBP 7.5", 7.5), ("12,50 €", 12.0),
    ("free", None), ("1.2.3", None), ("Rs. 45", None), ("", None), (".", None), (None, None),
    ("٣٤", None)])
def test_price_extract(spark, text, expected):
    got = spark.createDataFrame([(text,)], "p string").select(price_gbp(F.col("p"))).first()[0]
    assert got == expected


def test_rating_and_stock(spark):
    words = ["One", "Five", "one", "FIVE", " Four", "3", "Zero", "", None]
    ratings = [1, 5, None, None, None, None, None, None, None]
    texts = ["In stock (22 available)", "Not in stock", "OUT OF STOCK", "Preorder",
             "Available soon", "", None, "  in stock  ", "out of stock"]
    flags = [True, True, False, None, None, None, None, True, False]
    rows = [(i, "t", "£1", w, a, "c") for i, (w, a) in enumerate(zip(words, texts))]
    parsed = C.tolerant_parse(_raw(spark, rows)).orderBy("src_order").collect()
    assert [r["rating"] for r in parsed] == ratings
    assert [r["rating_failed"] for r in parsed] == [v is None for v in ratings]
    assert [r["in_stock"] for r in parsed] == flags
    assert [r["stock_failed"] for r in parsed] == [v is None for v in flags]


def test_rupee_rounding_matches_saved_outputs(spark):
    pairs = [(45.17, 4765.44), (49.43, 5214.86), (38.95, 4109.23), (10.69, 1127.79),
             (21.07, 2222.89), (0.0, 0.0), (None, None)]
    df = spark.createDataFrame([(p,) for p, _ in pairs], "p double")
    got = [r[0] for r in df.select(price_inr(F.col("p"))).collect()]
    assert got == [e for _, e in pairs]


def test_dirty_listings_clean_as_specified(spark):
    rows = [(1, "A", "£10.00", "Two", "In stock", "Y"),
            (2, "B", "Â£20.00", "Three", "In stock (3 available)", "Y"),
            (3, "C", "£40.00", "Four", "OUT OF STOCK", "X"),
            (4, "D", "free", "three", "Not in stock", "X"),
            (5, "E", "£90.00", "One", "Preorder", "Z"),
            (6, "", "1.2.3", None, "In stock", "Y"),
            (7, "G", "£70.00", "One", "in stock", ""),
            (8, "H", "£1,234.50", "Five", "In stock", "Y"),
            (8, "H", "£1,234.50", "Five", "In stock", "Y")]
    raw = _raw(spark, rows)
    clean = {r["src_order"]: r for r in C.clean_catalog(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 8]
    assert (clean[4]["price_gbp"], clean[4]["rating"], clean[4]["in_stock"],
            clean[4]["price_inr"]) == (30.0, 2, True, 3165.0)
    assert (clean[8]["price_gbp"], clean[8]["price_inr"]) == (1.0, 105.5)
    assert clean[3]["in_stock"] is False
    audit = C.cleaning_audit(C.parse_listings(raw)).first().asDict()
    assert audit == {"price_failures": 2, "rating_failures": 2, "availability_failures": 1,
                     "dropped": 3, "kept": 5}
    dims = M.category_dimension(C.clean_catalog(raw)).orderBy("category_id").collect()
    assert [(d["category_id"], d["category_name"]) for d in dims] == [(1, "X"), (2, "Y")]
    ids = {r["src_order"]: r["book_id"] for r in M.book_ids(C.clean_catalog(raw)).collect()}
    assert ids == {1: 1, 2: 2, 3: 3, 4: 4, 8: 5}
    reasons = {r["src_order"]: r["reasons"] for r in C.dropped_rows(C.parse_listings(raw))
               .collect()}
    assert reasons == {5: ["availability"], 6: ["title"], 7: ["category"]}


def test_fallback_fills_and_empty_result(spark):
    only_failed = _raw(spark, [(4, "D", "free", "three", "Not in stock", "X")])
    row = C.clean_catalog(only_failed).first()
    assert (row["price_gbp"], row["rating"]) == (0.0, 3)
    all_dropped = _raw(spark, [(5, "E", "£90.00", "One", "Preorder", "Z")])
    out = C.clean_catalog(all_dropped)
    assert out.count() == 0
    assert out.columns == C.CLEAN_COLUMNS


@pytest.mark.parametrize("window_max", [0, 1_000_000])
def test_exact_median_even_odd_and_rounding(spark, monkeypatch, window_max):
    monkeypatch.setattr(stats, "WINDOW_MAX_VALUES", window_max)
    values = [("a", 1.0), ("a", 4.0), ("a", 2.0), ("a", 3.0),
              ("b", 5.0), ("b", 1.0), ("b", 5.0), ("c", None)]
    df = spark.createDataFrame(values, "k string, v double").repartition(3)
    got = {r["k"]: (r["n"], r["median"]) for r in exact_medians(df, "k", "v").collect()}
    assert got == {"a": (4, 2.5), "b": (3, 5.0)}
    ratings = _raw(spark, [(1, "a", "£1", "Two", "In stock", "c"),
                           (2, "b", "£1", "Three", "In stock", "c"),
                           (3, "c", "£1", "nope", "In stock", "c")])
    assert C.median_fills(C.parse_listings(ratings)).rating == 2


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"),
                                     (F.col("id") % 13).alias("g"))
    expected = None
    for parts in (1, 3, 17):
        got = with_position(df.repartition(parts), [F.col("g").asc(), F.col("k").asc()])
        rows = sorted((r["g"], r["k"], r["pos"]) for r in got.collect())
        if expected is None:
            expected = rows
        assert rows == expected
    assert [p for _, _, p in sorted(expected, key=lambda r: r[2])] == list(range(1, 5001))


def test_previous_row_and_running_max(spark):
    data = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(data, "o long, v long").repartition(5)
    prev = {r["o"]: r["prev_v"] for r in with_previous(df, [F.col("o").asc()], ["v"]).collect()}
    assert prev == {o: (data[o - 1][1] if o else None) for o, _ in data}
    ahead = {r["o"]: r["m"] for r in with_running_max_before(
        df, [F.col("o").asc()], "v", "m").collect()}
    assert ahead == {o: (max(v for _, v in data[:o]) if o else None) for o, _ in data}


@pytest.mark.parametrize("value, text", [(45.17, "45.17"), (1.0, "1.0"), (0.0, "0.0"),
                                         (12345678.0, "12345678.0"), (0.0001, "0.0001"),
                                         (4765.44, "4765.44"), (None, None)])
def test_double_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(double_text(F.col("v"))).first()[0] == text


def test_listing_concat_keeps_every_row(spark):
    from shelfline.operators.listings import listing_concat
    ts = dt.datetime(2026, 3, 2)
    first = [(1, 0, ts, "s", "A", "£1", "One", "In stock", "c"),
             (1, 0, ts, "s", "A", "£1", "One", "In stock", "c")]
    second = [(2, 1, ts, "s", "A", "£2", "One", "In stock", "c")]
    batches = [spark.createDataFrame(rows, RAW_LISTINGS_DDL) for rows in (second, first)]
    got = sorted(tuple(r) for r in listing_concat(batches).collect())
    assert got == sorted(first + second)
