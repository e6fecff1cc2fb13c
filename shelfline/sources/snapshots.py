"""CSV snapshots of raw and clean listings.

CSV options are chosen so text survives a round trip byte for byte: quotes
are doubled rather than backslash-escaped, leading and trailing white space is
not trimmed on write, and files are read with ``multiLine`` so quoted line
breaks stay inside their field. An empty string reads back as null, and the
text ``NA`` stays text. Snapshots are written as many part files, one per
task; the header is repeated in each and never read as a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import double_text
from .tables import RAW_SNAPSHOT_DDL

RAW_SNAPSHOT_COLUMNS = ["src_order", "title", "price", "star_rating", "availability",
                        "category"]
CLEAN_CSV_DDL = ("title STRING, category STRING, price_gbp STRING, rating STRING, "
                 "in_stock STRING, price_inr STRING, src_order STRING")

CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                    "multiLine": "true", "mode": "FAILFAST",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c)
                       if t == "string" else F.col(c) for c, t in df.dtypes])


def write_raw_snapshot(raw: DataFrame, path: str) -> None:
    """Write the raw listings' six text columns as a CSV snapshot, replacing any earlier one."""
    (raw.select(*RAW_SNAPSHOT_COLUMNS).write.mode("overwrite")
     .options(**CSV_WRITE_OPTIONS).csv(path))


def read_raw_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV snapshot with an explicit schema; empty fields read as null."""
    df = spark.read.schema(RAW_SNAPSHOT_DDL).options(**CSV_READ_OPTIONS).csv(path)
    return _empty_as_null(df)


def clean_csv_text(clean: DataFrame) -> DataFrame:
    """The clean catalogue as the text written to CSV: True/False flags, shortest doubles."""
    return clean.select(
        "title", "category", double_text(F.col("price_gbp")).alias("price_gbp"),
        F.col("rating").cast("string").alias("rating"),
        F.when(F.col("in_stock"), F.lit("True")).otherwise(F.lit("False")).alias("in_stock"),
        double_text(F.col("price_inr")).alias("price_inr"),
        F.col("src_order").cast("string").alias("src_order"))


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Write the clean catalogue as CSV, replacing any earlier file."""
    clean_csv_text(clean).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """A clean CSV snapshot read back entirely as text, src_order as bigint."""
    df = _empty_as_null(spark.read.schema(CLEAN_CSV_DDL).options(**CSV_READ_OPTIONS).csv(path))
    return df.select(F.col("src_order").cast("bigint").alias("src_order"), "title", "category",
                     "price_gbp", "rating", "in_stock", "price_inr")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Reference SQL (DuckDB) of a raw snapshot read back: the six columns of every
# stored row, empty text read as null.
RAW_SNAPSHOT_READBACK_SQL = """
SELECT src_order, nullif(title, '') AS title, nullif(price, '') AS price,
  nullif(star_rating, '') AS star_rating, nullif(availability, '') AS availability,
  nullif(category, '') AS category
FROM raw_listings"""
