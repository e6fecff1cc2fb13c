"""Approximate answers within their stated error, models against a baseline, checks."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck_connection, tables_dir
from shelfline.operators import cleaning as C
from shelfline.operators import learned
from shelfline.operators import quality as Q
from shelfline.operators import queries as QY
from shelfline.plans import cleaning_jobs as CJ
from shelfline.plans import learned_jobs as LJ
from shelfline.plans import star_jobs as SJ
from shelfline.sources import tables


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_distinct_titles_error(spark, size):
    folder = tables_dir(size)
    exact = duck_connection(folder).sql(
        "SELECT category, count(DISTINCT title) AS n FROM raw_listings GROUP BY category").df()
    got = {r["category"]: r["est_titles"] for r in CJ.approx_distinct_titles(spark, folder)
           .collect()}
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        key = None if pd.isna(rec.category) else rec.category
        est = got[key]
        if rec.n < 20:
            assert est == rec.n
        else:
            assert abs(est - rec.n) <= 0.05 * rec.n


def test_approx_price_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    books = pd.read_parquet(f"{folder}/books.parquet")
    got = SJ.approx_price_quantiles(spark, folder).toPandas()
    for rec in got.itertuples(index=False):
        prices = sorted(books.loc[books.category_id == rec.category_id, "price_gbp"].dropna())
        n = len(prices)
        assert rec.n == n
        for q, v in ((0.25, rec.p25), (0.5, rec.p50), (0.75, rec.p75)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_median_clean_only_fills_differ(spark):
    folder = tables_dir("sf0.01")
    raw = tables.raw_listings(spark, folder)
    parsed = C.parse_listings(raw).toPandas()
    exact = CJ.clean_catalog(spark, folder).toPandas().set_index("src_order").sort_index()
    approx = CJ.approx_median_clean(spark, folder).toPandas().set_index("src_order").sort_index()
    assert list(exact.index) == list(approx.index)
    both = parsed.set_index("src_order").loc[exact.index]
    ok = ~both["price_failed"] & ~both["rating_failed"]
    assert exact[ok.values].equals(approx[ok.values])
    prices = sorted(parsed["price_gbp"].dropna())
    m = len(prices)
    fill = approx.loc[both["price_failed"].values, "price_gbp"].unique()
    assert len(fill) <= 1
    if len(fill):
        ranks = [i + 1 for i, p in enumerate(prices) if p == fill[0]]
        assert min(abs(r - (m + 1) / 2) for r in ranks) <= 0.001 * m + 1


def test_learned_models_beat_majority(spark):
    raw = tables.raw_listings(spark, tables_dir("sf0.01"))
    rating = learned.rating_holdout(raw)
    assert rating.n_test > 100
    assert rating.accuracy >= rating.baseline + 0.05
    stock = learned.stock_holdout(raw)
    assert stock.n_test > 100
    assert stock.accuracy >= stock.baseline


def test_learned_outputs_cover_the_right_rows(spark):
    folder = tables_dir("odd")
    parsed = C.parse_listings(tables.raw_listings(spark, folder))
    rating = LJ.learned_rating_impute(spark, folder)
    assert rating.count() == parsed.where("keep").count()
    assert rating.where(F.col("rating").isNull() | ~F.col("rating").between(1, 5)).count() == 0
    assert rating.where("rating_imputed").count() == \
        parsed.where("keep AND rating_failed").count()
    stock = LJ.learned_stock_impute(spark, folder)
    named = parsed.where("coalesce(title, '') <> '' AND coalesce(category, '') <> ''")
    assert stock.count() == named.count()
    assert stock.where(F.col("in_stock").isNull()).count() == 0


def _norm(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def test_title_variant_groups_against_python(spark):
    folder = tables_dir("odd")
    books = pd.read_parquet(f"{folder}/books.parquet")
    books = books[books.title.notna() & books.category_id.notna()]
    groups = {}
    for rec in books.itertuples(index=False):
        key = (int(rec.category_id), _norm(rec.title))
        titles, n = groups.get(key, (set(), 0))
        titles.add(rec.title)
        groups[key] = (titles, n + 1)
    expected = {k: (len(t), n) for k, (t, n) in groups.items() if len(t) >= 2}
    got = {(r["category_id"], r["norm_title"]): (r["n_variants"], r["n_books"])
           for r in SJ.title_variant_groups(spark, folder).collect()}
    assert got == expected


def test_readback_reconciles_and_damage_is_caught(spark):
    folder = tables_dir("odd")
    verdicts = SJ.q1_q3_readback_reconcile(spark, folder).collect()
    assert {(v["query_name"], v["only_left"], v["only_right"], v["identical"])
            for v in verdicts} == {("q1_top_priced", 0, 0, True), ("q3_price_range", 0, 0, True)}
    books = tables.books(spark, folder)
    damaged = books.withColumn("rating", F.when(F.col("book_id") == 1, F.lit(0))
                               .otherwise(F.col("rating")))
    v = Q.reconcile(books, damaged).first()
    assert (v["only_left"], v["only_right"], v["identical"]) == (1, 1, False)
    v = Q.reconcile(books, books.withColumn("rating", F.col("rating").cast("long"))).first()
    assert v["identical"] is False


def test_key_integrity_flags_damage(spark):
    folder = tables_dir("sf0.01")
    books, categories = tables.books(spark, folder), tables.categories(spark, folder)
    clean_books = books.join(categories.select("category_id"), "category_id", "left_semi")
    clean_categories = categories.where(F.col("category_name").isNotNull()) \
        .dropDuplicates(["category_name"])
    clean_books = clean_books.join(clean_categories.select("category_id"), "category_id",
                                   "left_semi")
    assert Q.key_integrity(clean_books, clean_categories).count() == 0
    damaged = clean_books.unionByName(clean_books.limit(1))
    checks = {r["check"] for r in Q.key_integrity(damaged, clean_categories).collect()}
    assert checks == {"book_id_repeated"}


def _name_norm(text):
    import html
    return " ".join(unicodedata.normalize("NFKC", html.unescape(text)).casefold().split())


def test_category_variant_groups_against_python(spark):
    folder = tables_dir("odd")
    cats = pd.read_parquet(f"{folder}/categories.parquet")
    books = pd.read_parquet(f"{folder}/books.parquet")
    per_cat = books.groupby("category_id").size().to_dict()
    groups = {}
    for rec in cats.itertuples(index=False):
        if rec.category_name is None:
            continue
        names, ids = groups.setdefault(_name_norm(rec.category_name), (set(), set()))
        names.add(rec.category_name)
        ids.add(int(rec.category_id))
    expected = {k: (len(n), sorted(i), sum(per_cat.get(x, 0) for x in i))
                for k, (n, i) in groups.items() if len(n) >= 2}
    got = {r["norm_name"]: (r["n_variants"], list(r["category_ids"]), r["n_books"])
           for r in SJ.category_variant_groups(spark, folder).collect()}
    assert got == expected
    assert expected


def test_price_outliers_respect_fences(spark):
    folder = tables_dir("sf0.01")
    books = pd.read_parquet(f"{folder}/books.parquet").dropna(subset=["category_id",
                                                                       "price_gbp"])
    got = SJ.price_outliers(spark, folder).toPandas()
    flagged = set(got["book_id"])
    for cat, rows in got.groupby("category_id"):
        low, high = rows["fence_low"].iloc[0], rows["fence_high"].iloc[0]
        members = books[books.category_id == cat]
        outside = set(members.loc[(members.price_gbp < low) | (members.price_gbp > high),
                                  "book_id"])
        assert outside == set(rows["book_id"])
    assert flagged and flagged <= set(books["book_id"])


def _set_right(title):
    try:
        text = title.encode("latin-1").decode("utf-8")
    except (AttributeError, UnicodeError):
        return title, False
    return text, text != title


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_misread_titles_are_set_right(spark, size):
    folder = tables_dir(size)
    books = spark.read.parquet(f"{folder}/books.parquet").select("book_id", "title").collect()
    got = {r["book_id"]: (r["title"], r["repaired"]) for r in SJ.title_encoding_repair(spark, folder).collect()}
    assert got == {r["book_id"]: _set_right(r["title"]) for r in books}
    assert any(repaired for _, repaired in got.values())


def test_titles_that_only_look_misread_stay(spark):
    titles = ["caf\u00c3\u00a9", "na\u00efve", "\u00c3\u00a9 \u2019", "", None, "plain", "\u00c0\u0080", "\u00ed\u00a0\u0080"]
    books = spark.createDataFrame(list(enumerate(titles)), "book_id long, title string")
    assert [tuple(r)[1:] for r in Q.repaired_titles(books).orderBy("book_id").collect()] == [_set_right(t) for t in titles]


def test_q3_in_sql_numbers_books_in_blocks(spark):
    prices = [19.99, 20.0, 25.5, 25.5, 25.501, 25.509, 31.0, 40.0, 40.01, None]
    books = spark.createDataFrame([(i * 130_000 - 900_000, f"t{i}", prices[i * 7 % 10]) for i in range(60)],
                                  "book_id long, title string, price_gbp double")
    found = QY.run_sql_form(spark, "q3_price_range", books, books)
    plain = spark.sql(QY.Q3_PRICE_RANGE_SQL, books=books)
    assert found.dtypes == plain.dtypes and sorted(found.collect()) == sorted(plain.collect())
    one_task = re.compile(r"row_number\(\) windowspecdefinition\(\w+#\d+L? (ASC|DESC)")
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (found, plain)]
    assert [bool(one_task.search(p)) for p in plans] == [False, True]
