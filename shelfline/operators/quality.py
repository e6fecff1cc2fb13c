"""Data-quality checks on the star schema and result reconciliation."""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import price_inr
from .joins import join_dimension
from .queries import stored_table_scan


def key_integrity(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Violations of the declared keys: repeated ids or names, books without a category.

    Columns ``check, value, n``; a clean schema gives no rows.
    """
    def repeated(df, column, check):
        return (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1)
                .select(F.lit(check).alias("check"), F.col(column).cast("string").alias("value"),
                        F.col("count").alias("n")))

    known = categories.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    missing = (books.groupBy("category_id").count()
               .join(known, "category_id", "left_anti")
               .select(F.lit("book_category_missing").alias("check"),
                       F.col("category_id").cast("string").alias("value"),
                       F.col("count").alias("n")))
    return (repeated(books, "book_id", "book_id_repeated")
            .unionByName(repeated(categories, "category_id", "category_id_repeated"))
            .unionByName(repeated(categories, "category_name", "category_name_repeated"))
            .unionByName(missing))


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Whether two results hold the same rows with the same multiplicity.

    One row ``only_left, only_right, identical``. Rows are compared on all
    columns with nulls equal to nulls; ``identical`` also requires the column
    names and types to agree in order. One aggregation over the tagged union
    does it, so neither side is collected.
    """
    same_schema = [(f.name, f.dataType) for f in left.schema.fields] == \
        [(f.name, f.dataType) for f in right.schema.fields]
    if same_schema:
        lcols, rcols = left.columns, right.columns
    else:
        # Compare by position as text so a schema mismatch still reports row differences.
        lcols = rcols = [f"c{i}" for i in range(max(len(left.columns), len(right.columns)))]
        left = _as_text(left, lcols)
        right = _as_text(right, rcols)
    tagged = (left.select(*lcols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*rcols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = tagged.groupBy(*lcols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    diff = counts.agg(
        F.coalesce(F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))), F.lit(0))
        .cast("long").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))), F.lit(0))
        .cast("long").alias("only_right"))
    return diff.withColumn("identical", (F.col("only_left") == 0) & (F.col("only_right") == 0)
                           & F.lit(same_schema))


def _as_text(df: DataFrame, names: list[str]) -> DataFrame:
    cols = [F.col(c).cast("string") for c in df.columns]
    cols += [F.lit(None).cast("string")] * (len(names) - len(cols))
    return df.select(*[c.alias(n) for c, n in zip(cols, names)])


def catalogue_changes(old_books: DataFrame, old_categories: DataFrame,
                      new_books: DataFrame, new_categories: DataFrame) -> DataFrame:
    """Books (title and category name) that two catalogues hold differently, ids aside.

    Equal rows are counted before anything is gathered, so a title loaded very often stays one small sum per task.
    """
    what = ["title", "category_name", "price_gbp", "rating", "in_stock"]
    old = stored_table_scan(old_books, old_categories).select(*what, F.lit(1).alias("old"), F.lit(0).alias("new"))
    new = stored_table_scan(new_books, new_categories).select(*what, F.lit(0).alias("old"), F.lit(1).alias("new"))
    kinds = old.unionByName(new).groupBy(*what).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    groups = kinds.groupBy("title", "category_name").agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new"),
        F.min(F.when(F.col("old") > 0, F.col("price_gbp"))).alias("old_price"),
        F.min(F.when(F.col("new") > 0, F.col("price_gbp"))).alias("new_price"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed"))
    return groups.where("differs").select("title", "category_name", change.alias("change"), "n_old", "n_new",
                                          "old_price", "new_price")


def currency_convert(books: DataFrame) -> DataFrame:
    """Stored pound prices converted to rupees at the fixed rate."""
    return books.select("book_id", "price_gbp", price_inr(F.col("price_gbp")).alias("price_inr"))


def inr_consistency_check(books: DataFrame) -> DataFrame:
    """Books whose stored rupee price differs from the conversion of their pound price."""
    expected = price_inr(F.col("price_gbp"))
    return (books.select("book_id", "price_gbp", "price_inr", expected.alias("expected_inr"))
            .where(~F.col("price_inr").eqNullSafe(F.col("expected_inr"))))


def duplicate_listings(books: DataFrame) -> DataFrame:
    """Listings loaded more than once: the same title and category under several ids."""
    return (books.where(F.col("title").isNotNull() & F.col("category_id").isNotNull())
            .groupBy("title", "category_id")
            .agg(F.count(F.lit(1)).alias("n_books"), F.min("book_id").alias("first_book_id"),
                 F.max("book_id").alias("last_book_id"),
                 F.count_distinct("price_gbp").alias("n_prices"))
            .where(F.col("n_books") >= 2))


@F.pandas_udf(T.StringType())
def normalized_title(titles: pd.Series) -> pd.Series:
    """NFKC form, case-folded, white-space runs made one space, ends stripped."""
    def one(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", text).casefold().split())
    return titles.map(one)


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Character references decoded, then NFKC, case-folded, white space collapsed."""
    def one(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", html.unescape(text)).casefold().split())
    return names.map(one)


def repaired_titles(books: DataFrame) -> DataFrame:
    """``books`` with titles whose UTF-8 text had been misread as Latin-1 set right, and ``repaired``.

    Such a title has only characters below U+0100, some of them above U+007F, and taken as bytes
    these are valid UTF-8. A correct 'naïve' is not.
    """
    suspect = F.col("title").rlike("^[\\x00-\\xFF]*$") & F.col("title").rlike("[\\x80-\\xFF]")
    text = F.encode(F.when(suspect, F.col("title")), "ISO-8859-1").cast("string")
    repaired = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return (books.withColumn("repaired", repaired)
            .withColumn("title", F.when(F.col("repaired"), text).otherwise(F.col("title"))))


def surviving_categories(books: DataFrame, categories: DataFrame) -> DataFrame:
    """For each category, the one that survives a merge of all spellings: (old_category_id, category_id, category_name).

    Of the categories that are the same by :func:`normalized_name` the one with the most books survives,
    ties going to the least id. Categories without a name are left as they are.
    """
    sizes = books.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    named = (join_dimension(categories, sizes, "category_id", "left")
             .withColumn("same", normalized_name(F.col("category_name"))))
    best = F.min(F.struct((-F.coalesce("n", F.lit(0))).alias("fewer"), "category_id", "category_name")).alias("best")
    kept = named.where("same IS NOT NULL").groupBy("same").agg(best)
    return named.join(kept, "same", "left").select(
        F.col("category_id").alias("old_category_id"), F.coalesce("best.category_id", "category_id").alias("category_id"),
        F.coalesce("best.category_name", "category_name").alias("category_name"))


def category_variant_groups(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Stored category names that differ only in case, spacing, escaping or Unicode form.

    One row per normalised name held by two or more distinct stored names:
    the number of distinct names, their ids in ascending order and the books
    filed under any of them. Books are counted per category id first (a
    map-side-combined aggregate), so the join sees one row per category.
    """
    named = categories.where(F.col("category_name").isNotNull()) \
        .withColumn("norm_name", normalized_name(F.col("category_name")))
    per_category = books.where(F.col("category_id").isNotNull()).groupBy("category_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    joined = join_dimension(named, per_category, "category_id", "left")
    return (joined.groupBy("norm_name")
            .agg(F.count_distinct("category_name").alias("n_variants"),
                 F.array_sort(F.collect_set("category_id")).alias("category_ids"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_books"))
            .where(F.col("n_variants") >= 2))


def price_outliers(books: DataFrame, fence: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Books priced far outside their category's usual range.

    The fences are the approximate quartiles of the category's prices widened
    by ``fence`` times the interquartile range; the quartile sketches have a
    fixed size per category, and the fences (one row per category) are joined
    back to the books.
    """
    priced = books.where(F.col("category_id").isNotNull() & F.col("price_gbp").isNotNull())
    quartiles = priced.groupBy("category_id").agg(
        F.percentile_approx("price_gbp", [0.25, 0.75], accuracy).alias("q"))
    spread = F.col("q")[1] - F.col("q")[0]
    fences = quartiles.select("category_id", F.col("q")[0].alias("p25"),
                              F.col("q")[1].alias("p75"),
                              (F.col("q")[0] - F.lit(fence) * spread).alias("fence_low"),
                              (F.col("q")[1] + F.lit(fence) * spread).alias("fence_high"))
    return (join_dimension(priced, fences, "category_id")
            .where((F.col("price_gbp") < F.col("fence_low"))
                   | (F.col("price_gbp") > F.col("fence_high")))
            .select("book_id", "category_id", "title", "price_gbp", "p25", "p75", "fence_low",
                    "fence_high"))


def title_variant_groups(books: DataFrame) -> DataFrame:
    """Titles within a category that differ only in case, white space or Unicode form.

    The per-title normalisation runs once per distinct (category, title) pair,
    after a map-side de-duplication, so the Python step sees far fewer rows
    than there are books.
    """
    pairs = (books.where(F.col("title").isNotNull() & F.col("category_id").isNotNull())
             .groupBy("category_id", "title").agg(F.count(F.lit(1)).alias("_n")))
    normal = pairs.withColumn("norm_title", normalized_title(F.col("title")))
    return (normal.groupBy("category_id", "norm_title")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("_n").cast("long").alias("n_books"))
            .where(F.col("n_variants") >= 2))


def approx_price_quantiles(books: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per category id, with the exact count of prices.

    Each quartile is a stored price whose rank is within n / accuracy of the
    exact rank; the sketch per group has a fixed size.
    """
    return (books.where(F.col("category_id").isNotNull() & F.col("price_gbp").isNotNull())
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("price_gbp", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("category_id", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


# Reference SQL (DuckDB) for the checks over views books and categories.
KEY_INTEGRITY_SQL = """
SELECT 'book_id_repeated' AS "check", CAST(book_id AS VARCHAR) AS value, count(*) AS n
FROM books GROUP BY book_id HAVING count(*) > 1
UNION ALL
SELECT 'category_id_repeated', CAST(category_id AS VARCHAR), count(*)
FROM categories GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'category_name_repeated', category_name, count(*)
FROM categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
UNION ALL
SELECT 'book_category_missing', CAST(b.category_id AS VARCHAR), count(*)
FROM books b WHERE b.category_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = b.category_id)
GROUP BY b.category_id"""

CURRENCY_CONVERT_SQL = """
SELECT book_id, price_gbp,
  round_even(price_gbp * CAST(105.5 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 AS price_inr
FROM books"""

INR_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT book_id, price_gbp, price_inr,
    round_even(price_gbp * CAST(105.5 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 AS expected_inr
  FROM books)
WHERE price_inr IS DISTINCT FROM expected_inr"""

DUPLICATE_LISTINGS_SQL = """
SELECT title, category_id, count(*) AS n_books, min(book_id) AS first_book_id,
  max(book_id) AS last_book_id, count(DISTINCT price_gbp) AS n_prices
FROM books WHERE title IS NOT NULL AND category_id IS NOT NULL
GROUP BY title, category_id HAVING count(*) >= 2"""
