"""Schemas of the catalogue tables and readers for a folder of Parquet tables.

Each table is read with an explicit schema, so a missing or retyped column
fails fast instead of being inferred, and Catalyst still prunes the columns a
query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_LISTINGS_DDL = (
    "src_order BIGINT, batch_id BIGINT, scraped_at TIMESTAMP, site STRING, title STRING, "
    "price STRING, star_rating STRING, availability STRING, category STRING")
SHOP_PAGES_DDL = "page_id BIGINT, url STRING, status INT, fetched_at TIMESTAMP, html STRING"
CATEGORIES_DDL = "category_id BIGINT, category_name STRING"
BOOKS_DDL = ("book_id BIGINT, title STRING, price_gbp DOUBLE, price_inr DOUBLE, rating INT, "
             "in_stock INT, category_id BIGINT")

# The raw snapshot: the five scraped text columns plus the arrival position.
RAW_SNAPSHOT_DDL = ("src_order BIGINT, title STRING, price STRING, star_rating STRING, "
                    "availability STRING, category STRING")
CLEAN_DDL = ("src_order BIGINT, title STRING, category STRING, price_gbp DOUBLE, rating INT, "
             "in_stock BOOLEAN, price_inr DOUBLE")

SCHEMAS = {
    "raw_listings": RAW_LISTINGS_DDL,
    "shop_pages": SHOP_PAGES_DDL,
    "categories": CATEGORIES_DDL,
    "books": BOOKS_DDL,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one catalogue table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def shop_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_pages")


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "categories")


def books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "books")


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system holds ``path``."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds."""
    files, target = _file_system(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(target)]


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it was there already. Of several callers at once, one gets True."""
    files, target = _file_system(spark, path)
    return files.createNewFile(target)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another name in one step, so that readers see all of its files or none."""
    files, old = _file_system(spark, source)
    new = _file_system(spark, target)[1]
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
