"""A star schema extended by deliveries instead of being rebuilt.

Stored base tables are never changed. Each delivery's new categories and books
are written under ``delivery=<id>`` folders with overwrite semantics, then a
marker for the delivery is written last. A rerun of a delivery that has a
marker appends nothing; a rerun after a stop before the marker rewrites the
delivery's own folders, computing its keys from everything except them, so a
delivery is never appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import modeling as M
from .tables import BOOKS_DDL, CATEGORIES_DDL, read_or_empty

DELIVERY = "delivery"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


class StarAppendStore:
    def __init__(self, spark: SparkSession, root: str, base_categories: DataFrame,
                 base_books: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_categories = base_categories
        self.base_books = base_books

    def _deltas(self, name: str, ddl: str) -> DataFrame:
        """Rows of finished deliveries; what an interrupted one left behind is not read."""
        schema = _schema(ddl).add(DELIVERY, "string")
        return read_or_empty(self.spark, f"{self.root}/{name}", schema).join(
            self._marks().distinct(), DELIVERY, "left_semi").select(schema.fieldNames())

    def _marks(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_deliveries",
                             T.StructType().add(DELIVERY, "string"))

    def delivered(self, delivery_id: str) -> bool:
        return bool(self._marks().where(F.col(DELIVERY) == delivery_id).take(1))

    def categories(self, without: str | None = None) -> DataFrame:
        delta = self._deltas("categories", CATEGORIES_DDL)
        if without is not None:
            delta = delta.where(F.col(DELIVERY) != without)
        return self.base_categories.unionByName(delta.drop(DELIVERY))

    def books(self, without: str | None = None) -> DataFrame:
        delta = self._deltas("books", BOOKS_DDL)
        if without is not None:
            delta = delta.where(F.col(DELIVERY) != without)
        return self.base_books.unionByName(delta.drop(DELIVERY))

    def delivery_books(self, delivery_id: str) -> DataFrame:
        return (self._deltas("books", BOOKS_DDL).where(F.col(DELIVERY) == delivery_id)
                .drop(DELIVERY))

    def append(self, clean: DataFrame, delivery_id: str) -> DataFrame:
        """Append one cleaned delivery; returns its book rows as stored."""
        if not self.delivered(delivery_id):
            new_categories, new_books = M.appended_rows(
                clean, self.categories(without=delivery_id), self.books(without=delivery_id))
            new_categories.write.mode("overwrite").parquet(
                f"{self.root}/categories/{DELIVERY}={delivery_id}")
            new_books.write.mode("overwrite").parquet(
                f"{self.root}/books/{DELIVERY}={delivery_id}")
            self.spark.createDataFrame([(delivery_id,)], f"{DELIVERY} string") \
                .write.mode("append").parquet(f"{self.root}/_deliveries")
        return self.delivery_books(delivery_id)
