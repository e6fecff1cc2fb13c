"""The stored star schema: categories and books, always replaced together.

Every save writes both tables into the folder of a new release. Only when both are whole is
the release published, by creating one empty file, which takes effect at once on
any storage. Readers take the newest published release, so they find the old
pair or the new one, never a mix, and a save stopped at any point changes nothing for them.
Earlier releases stay on storage until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .snapshots import write_table
from .tables import BOOKS_DDL, CATEGORIES_DDL, create_file, list_folder, path_exists


class Release:
    """One version of the stored tables."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark = spark
        self.root = root
        self.number = number
        self.folder = f"{root}/releases/{number}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table with this release; readers see it once the release is published."""
        return write_table(rows, f"{self.folder}/{name}")

    def holds(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> DataFrame:
        """Any table of this release, with all the columns it was written with."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def write_star(self, categories: DataFrame, books: DataFrame) -> None:
        self.write("categories", categories.select("category_id", "category_name"))
        self.write("books", books.select("book_id", "title", "price_gbp", "price_inr", "rating", "in_stock", "category_id"))

    def publish(self) -> None:
        create_file(self.spark, f"{self.root}/published/{self.number}")

    def categories(self) -> DataFrame:
        return self.spark.read.schema(CATEGORIES_DDL).parquet(f"{self.folder}/categories")

    def books(self) -> DataFrame:
        return self.spark.read.schema(BOOKS_DDL).parquet(f"{self.folder}/books")


class StarStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self, folder: str) -> list[int]:
        path = f"{self.root}/{folder}"
        return [int(name) for name in list_folder(self.spark, path)] if path_exists(self.spark, path) else []

    def begin(self) -> Release:
        """A new, unpublished release with a number of its own, also when several writers begin at once."""
        number = max(self._numbers("begun"), default=0) + 1
        while not create_file(self.spark, f"{self.root}/begun/{number}"):
            number += 1
        return Release(self.spark, self.root, number)

    def latest(self) -> Release:
        """The newest published release. Read both tables from it to be sure that they belong together."""
        published = self._numbers("published")
        if not published:
            raise FileNotFoundError(f"nothing was published under {self.root}")
        return Release(self.spark, self.root, max(published))

    def save(self, categories: DataFrame, books: DataFrame) -> None:
        """Replace both tables as one."""
        release = self.begin()
        release.write_star(categories, books)
        release.publish()

    def categories(self) -> DataFrame:
        return self.latest().categories()

    def books(self) -> DataFrame:
        return self.latest().books()
