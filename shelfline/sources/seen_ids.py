"""A record of the row ids that earlier deliveries brought, one bit each.

A row that is delivered again repeats its id. Keeping every id as a row would make the
record as long as the history; here 32,768 neighbouring ids share one bitmap, so a
trillion rows fit in 125 GB, and a delivery reads only the bitmaps its own ids fall into.
Each delivery adds its bitmaps under its epoch. Writing an epoch again gives the same bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from .tables import list_folder, path_exists

BROADCAST_BITMAPS = 8_000  # of 4 KB each


def _bit(bits: Column, position: Column) -> Column:
    """The bit at ``position``, as 0 or 1."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2


class SeenIds:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def add(self, ids: DataFrame, epoch: int) -> None:
        """Record the ids (one column) of a delivery."""
        column = F.col(ids.columns[0])
        (ids.groupBy(F.bitmap_bucket_number(column).alias("ids_from"))
         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits"))
         .write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}"))

    def unseen(self, rows: DataFrame, column: str, epoch: int) -> DataFrame:
        """The rows whose id no delivery before ``epoch`` brought."""
        if epoch == 0 or not path_exists(self.spark, self.root):
            return rows
        own = F.bitmap_bucket_number(F.col(column))
        ends = rows.agg(F.min(own), F.max(own)).first()
        known = (self.spark.read.schema("ids_from long, bits binary, epoch long").parquet(self.root)
                 .where((F.col("epoch") < epoch) & F.col("ids_from").between(ends[0] or 0, ends[1] or 0))
                 .groupBy("ids_from").agg(F.bitmap_or_agg("bits").alias("_bits")))
        held = join_dimension(rows.withColumn("_own", own), known.withColumnRenamed("ids_from", "_from"),
                              F.col("_own") == F.col("_from"), "left", BROADCAST_BITMAPS)
        seen = _bit(F.col("_bits"), F.bitmap_bit_position(F.col(column))) == 1
        return held.where(F.col("_bits").isNull() | ~seen).select(rows.columns)


class AppendedCounts:
    """Counts that deliveries add to, each row of a delivery once however often it is brought."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.seen = SeenIds(spark, f"{root}/seen")

    def _next_epoch(self) -> int:
        log = f"{self.root}/counts"
        names = list_folder(self.spark, log) if path_exists(self.spark, log) else []
        whole = [int(n.split("=")[1]) for n in names if path_exists(self.spark, f"{log}/{n}/_SUCCESS")]
        return max(whole, default=-1) + 1

    def add(self, rows: DataFrame, id_column: str, count: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``count`` of the rows not brought before. A stopped call is simply repeated."""
        epoch = self._next_epoch()
        new = count(self.seen.unseen(rows, id_column, epoch))
        self.seen.add(rows.select(id_column), epoch)
        new.write.mode("overwrite").parquet(f"{self.root}/counts/epoch={epoch}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/counts")
