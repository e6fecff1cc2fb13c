"""Jobs over the stored star schema (``books`` and ``categories``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators import queries as QY
from ..session import run_folder
from ..sources import tables
from ..sources.snapshots import write_table


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.books(spark, tables_dir), tables.categories(spark, tables_dir)


def q1_top_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten dearest in-stock books rated at least 4."""
    return QY.q1_top_priced(tables.books(spark, tables_dir))


def q2_distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category names, ascending."""
    return QY.q2_distinct_categories(tables.categories(spark, tables_dir))


def q3_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books priced 20 to 40 pounds, cheapest first."""
    return QY.q3_price_range(tables.books(spark, tables_dir))


def q4_rating_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books rated 4 or 5, best rated and cheapest first."""
    return QY.q4_rating_in(tables.books(spark, tables_dir))


def q5_top_n_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten books per category, in SQL."""
    books, categories = _star(spark, tables_dir)
    return QY.q5_top_n_sql(spark, books, categories)


def q5_top_n_dataframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten books per category, through the DataFrame API."""
    return QY.q5_top_n_dataframe(*_star(spark, tables_dir))


def multi_key_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book's place in the rating-down, price-up, id-up order."""
    return QY.multi_key_sort(tables.books(spark, tables_dir))


def book_category_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose category exists, with its name."""
    return QY.book_category_join(*_star(spark, tables_dir))


def stored_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored book with its category name (null when missing)."""
    return QY.stored_table_scan(*_star(spark, tables_dir))


def top_priced_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten dearest in-stock books rated at least 4 in every category."""
    return QY.top_priced_per_category(*_star(spark, tables_dir))


def category_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: counts, price range and means."""
    return QY.category_price_summary(*_star(spark, tables_dir))


def price_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per ten-pound price band."""
    return QY.price_band_histogram(tables.books(spark, tables_dir))


def key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the star schema's keys."""
    return Q.key_integrity(*_star(spark, tables_dir))


def currency_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pound prices converted to rupees."""
    return Q.currency_convert(tables.books(spark, tables_dir))


def inr_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose stored rupee price disagrees with the conversion."""
    return Q.inr_consistency_check(tables.books(spark, tables_dir))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings stored more than once under different ids."""
    return Q.duplicate_listings(tables.books(spark, tables_dir))


def title_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title spellings that differ only in case, white space or Unicode form."""
    return Q.title_variant_groups(tables.books(spark, tables_dir))


def category_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category names that are spelling variants of one another."""
    return Q.category_variant_groups(*_star(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books priced far outside their category's interquartile range."""
    return Q.price_outliers(tables.books(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per category id."""
    return Q.approx_price_quantiles(tables.books(spark, tables_dir))


def q1_q3_readback_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the SQL and DataFrame forms of q1 and q3 agree on the stored tables."""
    books, categories = _star(spark, tables_dir)
    rows = []
    for name, frame in (("q1_top_priced", QY.q1_top_priced(books)),
                        ("q3_price_range", QY.q3_price_range(books))):
        sql_form = QY.run_sql_form(spark, name, books, categories)
        verdict = Q.reconcile(sql_form, frame)
        rows.append(verdict.select(F.lit(name).alias("query_name"), "only_left", "only_right",
                                   "identical"))
    return rows[0].unionByName(rows[1])


def title_encoding_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the books with misread titles set right; return every book's title and whether it was repaired."""
    repaired = write_table(Q.repaired_titles(tables.books(spark, tables_dir)), run_folder(spark, "title-repair") + "/books")
    return repaired.select("book_id", "title", "repaired")


# Reference SQL (DuckDB): the SQL and DataFrame forms of q1 and q3 agree.
Q1_Q3_READBACK_RECONCILE_SQL = """
SELECT 'q1_top_priced' AS query_name, 0 AS only_left, 0 AS only_right, true AS identical
UNION ALL
SELECT 'q3_price_range', 0, 0, true"""
