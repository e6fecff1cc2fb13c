"""Merging scrape runs into stored books: known books are updated, new ones added, none repeated.

All that is needed of the sightings of a book (its title and category) is which ones are latest:
for its stock, and for the price and rating that last parsed. Each is the maximum of a
value led by its time, so runs can be merged in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import price_inr
from . import modeling as M
from .cleaning import PARSED_LISTINGS_SQL, Fills
from .joins import join_dimension

PAIR = ["title", "category"]
LATEST = ["stock", "price", "rating"]


def latest_by_book(parsed: DataFrame) -> DataFrame:
    """Per title and category of usable rows: first src_order, and the latest stock, price and rating that parsed."""
    def latest(column: str, *more: str):
        return F.max(F.when(F.col(column).isNotNull(), F.struct("scraped_at", "src_order", F.col(column).alias("value"), *more)))

    return (parsed.where("keep").groupBy(*PAIR).agg(
        F.min("src_order").alias("first"), latest("in_stock", "batch_id").alias("stock"),
        latest("price_gbp").alias("price"), latest("rating").alias("rating")))


def merged_sightings(known: DataFrame, new: DataFrame) -> DataFrame:
    """Two results of :func:`latest_by_book` as one; what is in both changes nothing."""
    return known.unionByName(new).groupBy(*PAIR).agg(F.min("first").alias("first"), *(F.max(c).alias(c) for c in LATEST))


def merged_star(categories: DataFrame, books: DataFrame, sighted: DataFrame, fills: Fills) -> tuple[DataFrame, DataFrame]:
    """``(categories, books)`` after the merge; books have last_batch_id, the run that last sighted them."""
    names = categories.select("category_id", F.col("category_name").alias("category"))
    stored = join_dimension(books, names, "category_id", "left")
    price = F.coalesce("s.price.value", "b.price_gbp")
    seen = F.col("s.first").isNotNull()
    updated = (stored.alias("b").join(sighted.alias("s"), PAIR, "left").select(
        "b.book_id", "title", price.alias("price_gbp"),
        F.when(seen, price_inr(price)).otherwise(F.col("b.price_inr")).alias("price_inr"),
        F.coalesce("s.rating.value", "b.rating").alias("rating"),
        F.when(seen, F.col("s.stock.value").cast("int")).otherwise(F.col("b.in_stock")).alias("in_stock"),
        "b.category_id", F.coalesce("s.stock.batch_id", "b.last_batch_id").alias("last_batch_id")))
    price = F.coalesce("price.value", F.lit(fills.price))
    missing = sighted.join(stored.select(*PAIR).distinct(), PAIR, "left_anti")
    rows = missing.select(F.col("first").alias("src_order"), *PAIR, price.alias("price_gbp"), price_inr(price).alias("price_inr"),
                          F.coalesce("rating.value", F.lit(fills.rating)).alias("rating"), F.col("stock.value").alias("in_stock"))
    new_categories, new_books = M.appended_rows(rows, categories, books)
    all_names = categories.unionByName(new_categories).groupBy("category_id").agg(F.min("category_name").alias("category"))
    new_books = (join_dimension(new_books, all_names, "category_id")
                 .join(missing.select(*PAIR, F.col("stock.batch_id").alias("last_batch_id")), PAIR).select(updated.columns))
    return categories.unionByName(new_categories), updated.unionByName(new_books)


# Reference SQL (DuckDB): the stored books after merging all sightings of raw_listings.
BOOKS_MERGE_SQL = f"""WITH {PARSED_LISTINGS_SQL},
sighted AS (
  SELECT title, category, min(src_order) AS first_seen,
    max({{'t': scraped_at, 'o': src_order, 'v': in_stock, 'b': batch_id}}) AS stock,
    max({{'t': scraped_at, 'o': src_order, 'v': price_gbp}}) FILTER (price_gbp IS NOT NULL) AS price,
    max({{'t': scraped_at, 'o': src_order, 'v': rating}}) FILTER (rating IS NOT NULL) AS stars
  FROM flags WHERE keep GROUP BY title, category),
names AS (
  SELECT category_name, min(category_id) AS category_id FROM categories
  WHERE category_name IS NOT NULL GROUP BY category_name),
all_names AS (
  SELECT * FROM names UNION ALL
  SELECT category, row_number() OVER (ORDER BY category) + (SELECT coalesce(max(category_id), 0) FROM categories)
  FROM (SELECT DISTINCT category FROM sighted WHERE category NOT IN (SELECT category_name FROM names))),
stored AS (SELECT b.*, c.category_name FROM books b LEFT JOIN categories c USING (category_id)),
merged AS (
  SELECT b.book_id, b.title, coalesce(s.price.v, b.price_gbp) AS price_gbp, b.price_inr AS old_inr,
    coalesce(s.stars.v, b.rating) AS rating,
    CASE WHEN s.title IS NULL THEN b.in_stock ELSE CAST(s.stock.v AS INTEGER) END AS in_stock, b.category_id,
    s.stock.b AS last_batch_id, s.title IS NOT NULL AS seen
  FROM stored b LEFT JOIN sighted s ON b.title = s.title AND b.category_name = s.category
  UNION ALL
  SELECT row_number() OVER (ORDER BY s.first_seen) + (SELECT coalesce(max(book_id), 0) FROM books), s.title,
    coalesce(s.price.v, price_fill), NULL, coalesce(s.stars.v, rating_fill), CAST(s.stock.v AS INTEGER),
    n.category_id, s.stock.b, true
  FROM sighted s JOIN all_names n ON s.category = n.category_name, fills
  WHERE NOT EXISTS (SELECT 1 FROM stored b WHERE b.title = s.title AND b.category_name = s.category))
SELECT book_id, title, price_gbp,
  CASE WHEN seen THEN round_even(price_gbp * CAST(105.5 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100
       ELSE old_inr END AS price_inr, CAST(rating AS INTEGER) AS rating, in_stock, category_id, last_batch_id
FROM merged"""
