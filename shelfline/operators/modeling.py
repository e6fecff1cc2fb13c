"""Normalising the clean catalogue into a category dimension and a book fact table.

Both keys are gap-free positions in a total order (category name by code
point, listing by ``src_order``), computed with the distributed ordered scan
rather than a single-task global window. The fact rows find their category id
through a join to the dimension, broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import PARSED_LISTINGS_SQL
from .joins import join_dimension
from .ordered import with_position

def category_dimension(clean: DataFrame) -> DataFrame:
    """Distinct clean category names, byte for byte, numbered from 1 in code-point order."""
    names = clean.select(F.col("category").alias("category_name")).distinct()
    return (with_position(names, [F.col("category_name").asc()], "category_id")
            .select("category_id", "category_name"))


def book_ids(clean: DataFrame) -> DataFrame:
    """``src_order, book_id``: 1-based rank by src_order among the clean rows."""
    return with_position(clean.select("src_order"), [F.col("src_order").asc()], "book_id")


def category_key_lookup(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each clean row's category name swapped for its dimension id (many to one)."""
    return (join_dimension(clean, dimension, F.col("category") == F.col("category_name"))
            .select("src_order", "category_id"))


def books_table(clean: DataFrame, dimension: DataFrame, first_id: int = 1) -> DataFrame:
    """The fact rows: ids by src_order from ``first_id``, storage types, category ids."""
    numbered = with_position(clean, [F.col("src_order").asc()], "_rank")
    joined = join_dimension(numbered, dimension, F.col("category") == F.col("category_name"))
    return joined.select(
        (F.col("_rank") + F.lit(first_id - 1)).cast("long").alias("book_id"),
        "title", F.col("price_gbp").cast("double").alias("price_gbp"),
        F.col("price_inr").cast("double").alias("price_inr"),
        F.col("rating").cast("int").alias("rating"),
        F.col("in_stock").cast("int").alias("in_stock"),
        F.col("category_id").cast("long").alias("category_id"))


def star_schema(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(categories, books)`` built from the clean catalogue."""
    dimension = category_dimension(clean)
    return dimension, books_table(clean, dimension)


def appended_rows(clean: DataFrame, stored_categories: DataFrame,
                  stored_books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New categories and books for a delivery, continuing the stored keys.

    Categories whose name equals a stored non-null name byte for byte reuse its
    id (the smallest, should the stored dimension repeat a name); the others
    are numbered in code-point order after the largest stored id. Book ids
    continue after the largest stored book id in src_order order. Stored rows
    are never changed.
    """
    max_category = stored_categories.agg(F.max("category_id")).first()[0] or 0
    max_book = stored_books.agg(F.max("book_id")).first()[0] or 0
    known = (stored_categories.where(F.col("category_name").isNotNull())
             .groupBy("category_name").agg(F.min("category_id").alias("category_id")))
    names = clean.select(F.col("category").alias("category_name")).distinct()
    fresh = names.join(known, "category_name", "left_anti")
    new_categories = (with_position(fresh, [F.col("category_name").asc()], "_rank")
                      .select((F.col("_rank") + F.lit(max_category)).cast("long")
                              .alias("category_id"), "category_name"))
    lookup = known.select("category_id", "category_name").unionByName(new_categories)
    new_books = books_table(clean, lookup, first_id=max_book + 1)
    return new_categories, new_books


# Reference SQL (DuckDB) for the modelling queries; it extends the cleaning SQL.
CATEGORY_DIMENSION_SELECT = """
SELECT row_number() OVER (ORDER BY category) AS category_id, category AS category_name
FROM (SELECT DISTINCT category FROM clean)"""

BOOK_IDS_SELECT = "SELECT src_order, row_number() OVER (ORDER BY src_order) AS book_id FROM clean"

STAR_BOOKS_SELECT = f"""
SELECT row_number() OVER (ORDER BY c.src_order) AS book_id, c.title, c.price_gbp, c.price_inr,
  c.rating, CAST(c.in_stock AS INTEGER) AS in_stock, d.category_id
FROM clean c JOIN ({CATEGORY_DIMENSION_SELECT}) d ON c.category = d.category_name"""

KEY_LOOKUP_SELECT = f"""
SELECT c.src_order, d.category_id
FROM clean c JOIN ({CATEGORY_DIMENSION_SELECT}) d ON c.category = d.category_name"""

CATEGORY_DIMENSION_SQL = f"WITH {PARSED_LISTINGS_SQL} {CATEGORY_DIMENSION_SELECT}"
BOOK_IDS_SQL = f"WITH {PARSED_LISTINGS_SQL} {BOOK_IDS_SELECT}"
KEY_LOOKUP_SQL = f"WITH {PARSED_LISTINGS_SQL} {KEY_LOOKUP_SELECT}"
STAR_BOOKS_SQL = f"WITH {PARSED_LISTINGS_SQL} {STAR_BOOKS_SELECT}"
