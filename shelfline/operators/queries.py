"""The catalogue queries over the star schema, in Spark SQL and in the DataFrame API.

Every ordering of books ends with ``book_id`` so that ties in price or rating
(common after imputation) still give one answer, and null placement is stated
on every nullable key. Top-k queries plan as ``TakeOrderedAndProject``; the
per-category top ten plans as a window with a group limit applied before the
shuffle, so a category holding a large share of the books does not send all of
its rows to one task. Full orderings get their ``pos`` from the distributed
ordered scan instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .joins import join_dimension, small_enough
from .ordered import with_position

TOP_K = 10
MIN_RATING = 4
PRICE_LOW, PRICE_HIGH = 20, 40
RATINGS_WANTED = (4, 5)
PER_CATEGORY = 10

# Output columns of each named query, without the position column.
QUERY_COLUMNS = {
    "q1_top_priced": ["title", "rating", "price_gbp", "price_inr"],
    "q2_distinct_categories": ["category_name"],
    "q3_price_range": ["title", "price_gbp"],
    "q4_rating_in": ["title", "rating", "price_gbp"],
    "q5_top_n_sql": ["category_name", "title", "rating", "price_gbp"],
}

# SQL text of the named queries. Placeholders {books} and {categories} name the
# two tables; the same text runs in Spark SQL and DuckDB.
Q1_TOP_PRICED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price_gbp DESC NULLS LAST, book_id) AS BIGINT) AS pos,
  title, rating, price_gbp, price_inr
FROM (SELECT * FROM {books} WHERE rating >= 4 AND in_stock = 1
      ORDER BY price_gbp DESC NULLS LAST, book_id LIMIT 10)"""

Q2_DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category_name FROM {categories} ORDER BY category_name ASC NULLS FIRST"""

Q3_PRICE_RANGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price_gbp, book_id) AS BIGINT) AS pos, title, price_gbp
FROM {books} WHERE price_gbp BETWEEN 20 AND 40"""

# The same rows for tables of any size: a window over all books would sort them in one task. A book's
# place is the number of books in cheaper bands of a penny (there are 2,001), plus those before its block in
# its band, plus its place in its block. A block has one price and at most 1,000,000 ids.
Q3_PRICE_RANGE_BLOCKS_SQL = """
WITH hits AS (
  SELECT book_id, title, price_gbp, floor(price_gbp * 100) AS band,
    coalesce(CAST(floor(book_id / 1000000) AS BIGINT), -10000000000000) AS block
  FROM {books} WHERE price_gbp BETWEEN 20 AND 40),
blocks AS (
  SELECT band, price_gbp, block, count(*) AS n FROM hits GROUP BY band, price_gbp, block),
bands AS (
  SELECT band, sum(n) OVER (ORDER BY band) - n AS cheaper
  FROM (SELECT band, sum(n) AS n FROM blocks GROUP BY band) counted),
starts AS (
  SELECT k.price_gbp, k.block,
    b.cheaper + sum(k.n) OVER (PARTITION BY k.band ORDER BY k.price_gbp, k.block) - k.n AS earlier
  FROM blocks k JOIN bands b ON k.band = b.band)
SELECT CAST(s.earlier + row_number() OVER (PARTITION BY h.price_gbp, h.block ORDER BY h.book_id) AS BIGINT) AS pos,
  h.title, h.price_gbp
FROM hits h JOIN starts s ON h.price_gbp = s.price_gbp AND h.block = s.block"""

Q4_RATING_IN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, price_gbp ASC NULLS FIRST, book_id)
            AS BIGINT) AS pos,
  title, rating, price_gbp
FROM {books} WHERE rating IN (4, 5)"""

Q5_TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category_name ASC NULLS FIRST, rating DESC NULLS LAST,
                                        price_gbp ASC NULLS FIRST, book_id) AS BIGINT) AS pos,
  category_name, title, rating, price_gbp
FROM (
  SELECT {hint} c.category_name, b.title, b.rating, b.price_gbp, b.book_id,
    row_number() OVER (PARTITION BY b.category_id
                       ORDER BY b.rating DESC NULLS LAST, b.price_gbp ASC NULLS FIRST,
                                b.book_id) AS rn
  FROM {books} b JOIN {categories} c ON b.category_id = c.category_id
) ranked
WHERE rn <= 10"""

MULTI_KEY_SORT_SQL = """
SELECT book_id, rating, price_gbp,
  CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, price_gbp ASC NULLS FIRST, book_id)
       AS BIGINT) AS pos
FROM {books}"""


BOOK_CATEGORY_JOIN_SQL = """
SELECT b.book_id, b.title, b.rating, b.price_gbp, b.category_id, c.category_name
FROM books b JOIN categories c ON b.category_id = c.category_id"""

STORED_TABLE_SCAN_SQL = """
SELECT b.*, c.category_name
FROM books b LEFT JOIN categories c ON b.category_id = c.category_id"""

TOP_PRICED_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT c.category_id, c.category_name,
    CAST(row_number() OVER (PARTITION BY c.category_id
                            ORDER BY b.price_gbp DESC NULLS LAST, b.book_id) AS INTEGER) AS rank,
    b.book_id, b.title, b.price_gbp
  FROM books b JOIN categories c ON b.category_id = c.category_id
  WHERE b.rating >= 4 AND b.in_stock = 1)
WHERE rank <= 10"""

CATEGORY_PRICE_SUMMARY_SQL = """
SELECT c.category_id, c.category_name, count(*) AS n_books,
  count(*) FILTER (WHERE b.in_stock = 1) AS n_in_stock, min(b.price_gbp) AS min_price,
  max(b.price_gbp) AS max_price, avg(b.price_gbp) AS avg_price, avg(b.rating) AS avg_rating
FROM books b JOIN categories c ON b.category_id = c.category_id
GROUP BY c.category_id, c.category_name"""

PRICE_BAND_HISTOGRAM_SQL = """
SELECT CAST(floor(price_gbp / 10) * 10 AS DOUBLE) AS band_start, count(*) AS n_books,
  count(*) FILTER (WHERE in_stock = 1) AS n_in_stock
FROM books GROUP BY 1"""


def q1_top_priced(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k dearest books rated at least 4 and in stock; price ties by book_id."""
    order = [F.col("price_gbp").desc_nulls_last(), F.col("book_id").asc()]
    top = (books.where((F.col("rating") >= MIN_RATING) & (F.col("in_stock") == 1))
           .orderBy(*order).limit(k))
    # The window below sees at most k rows: the limit has already been applied.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("pos"),
                      "title", "rating", "price_gbp", "price_inr")


def q2_distinct_categories(categories: DataFrame) -> DataFrame:
    """Distinct category names of the dimension, ascending, null first."""
    return (categories.select("category_name").distinct()
            .orderBy(F.col("category_name").asc_nulls_first()))


def q3_price_range(books: DataFrame) -> DataFrame:
    """Books priced 20 to 40 inclusive, cheapest first, ties by book_id."""
    hits = books.where(F.col("price_gbp").between(PRICE_LOW, PRICE_HIGH))
    return with_position(hits, [F.col("price_gbp").asc(), F.col("book_id").asc()]) \
        .select("pos", "title", "price_gbp")


def q4_rating_in(books: DataFrame) -> DataFrame:
    """Books rated 4 or 5, best rated first, then cheapest (null prices first)."""
    hits = books.where(F.col("rating").isin(*RATINGS_WANTED))
    order = [F.col("rating").desc(), F.col("price_gbp").asc_nulls_first(),
             F.col("book_id").asc()]
    return with_position(hits, order).select("pos", "title", "rating", "price_gbp")


def q5_top_n_sql(spark: SparkSession, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category, the ten best-rated books (cheapest first among equals), in SQL."""
    hint = "/*+ BROADCAST(c) */" if small_enough(categories) else ""
    return spark.sql(Q5_TOP_N_SQL.replace("{hint}", hint), books=books, categories=categories)


def q5_top_n_dataframe(books: DataFrame, categories: DataFrame,
                       n: int = PER_CATEGORY) -> DataFrame:
    """The same rows as :func:`q5_top_n_sql`, through the DataFrame API."""
    joined = join_dimension(books, categories.select("category_id", "category_name"),
                            "category_id")
    in_category = Window.partitionBy("category_id").orderBy(
        F.col("rating").desc_nulls_last(), F.col("price_gbp").asc_nulls_first(),
        F.col("book_id").asc())
    top = joined.withColumn("rn", F.row_number().over(in_category)).where(F.col("rn") <= n)
    order = [F.col("category_name").asc_nulls_first(), F.col("rating").desc_nulls_last(),
             F.col("price_gbp").asc_nulls_first(), F.col("book_id").asc()]
    return with_position(top, order).select("pos", "category_name", "title", "rating",
                                            "price_gbp")


def multi_key_sort(books: DataFrame) -> DataFrame:
    """Every book's place when ordered by rating down, price up (nulls first), id up."""
    order = [F.col("rating").desc_nulls_last(), F.col("price_gbp").asc_nulls_first(),
             F.col("book_id").asc()]
    return with_position(books.select("book_id", "rating", "price_gbp"), order)


def book_category_join(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Books whose category exists, with the category's name (inner equi-join)."""
    return join_dimension(books, categories, "category_id").select(
        "book_id", "title", "rating", "price_gbp", "category_id", "category_name")


def stored_table_scan(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Every stored book with its category name, or null when the category is missing."""
    dim = categories.groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    return join_dimension(books, dim, "category_id", "left").select(
        "book_id", "title", "price_gbp", "price_inr", "rating", "in_stock", "category_id",
        "category_name")


def top_priced_per_category(books: DataFrame, categories: DataFrame,
                            n: int = PER_CATEGORY) -> DataFrame:
    """q1 within every category: the n dearest in-stock books rated at least 4."""
    hits = books.where((F.col("rating") >= MIN_RATING) & (F.col("in_stock") == 1))
    joined = join_dimension(hits, categories, "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("price_gbp").desc_nulls_last(),
                                                  F.col("book_id").asc())
    return (joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("category_id", "category_name", "rank", "book_id", "title", "price_gbp"))


def category_price_summary(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: books, in-stock books, price range, mean price and mean rating."""
    per_category = books.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_if(F.col("in_stock") == 1).alias("n_in_stock"),
        F.min("price_gbp").alias("min_price"), F.max("price_gbp").alias("max_price"),
        F.avg("price_gbp").alias("avg_price"), F.avg("rating").alias("avg_rating"))
    # Aggregating before the join keeps the shuffle to one row per category.
    return join_dimension(per_category, categories, "category_id").select(
        "category_id", "category_name", "n_books", "n_in_stock", "min_price", "max_price",
        "avg_price", "avg_rating")


def price_band_histogram(books: DataFrame, width: float = 10.0) -> DataFrame:
    """Books per price band of ``width`` pounds, with the in-stock count."""
    band = (F.floor(F.col("price_gbp") / F.lit(width)) * F.lit(width)).cast("double")
    return books.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_books"), F.count_if(F.col("in_stock") == 1).alias("n_in_stock"))


def run_sql_form(spark: SparkSession, name: str, books: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """One named query in its SQL form over the given tables."""
    text = {"q1_top_priced": Q1_TOP_PRICED_SQL, "q2_distinct_categories": Q2_DISTINCT_CATEGORIES_SQL,
            "q3_price_range": Q3_PRICE_RANGE_BLOCKS_SQL, "q4_rating_in": Q4_RATING_IN_SQL}.get(name)
    if text is None:
        return q5_top_n_sql(spark, books, categories)
    return spark.sql(text, books=books, categories=categories)


def named_queries(spark: SparkSession, books: DataFrame,
                  categories: DataFrame) -> dict[str, DataFrame]:
    """The five named catalogue queries over the given star schema."""
    return {
        "q1_top_priced": q1_top_priced(books),
        "q2_distinct_categories": q2_distinct_categories(categories),
        "q3_price_range": q3_price_range(books),
        "q4_rating_in": q4_rating_in(books),
        "q5_top_n_sql": q5_top_n_sql(spark, books, categories),
    }


def duckdb_text(sql: str) -> str:
    """The query text with its placeholders bound to tables named books and categories."""
    return (sql.replace("{books}", "books").replace("{categories}", "categories")
            .replace("{hint}", ""))
