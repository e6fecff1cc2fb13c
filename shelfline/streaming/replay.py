"""Replays of a stored table through a stream in the order of one of its columns.

A stream reads a folder's files by the time they were written, which for a stored table
says nothing about the order of its rows. Where a watermark decides what is late,
reading such a table in several batches loses rows that were on time. A replay
therefore deals the rows by ranges of the order column into slices, with one range
shuffle at any number of part files, and hands the stream one slice after another.
Rows of one batch are never late among themselves, so the order inside a slice is free.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import list_folder, move_folder, path_exists

ROWS_PER_BATCH = 100_000_000
SLICE = "slice"


def stage_slices(table: DataFrame, order: str, folder: str, rows_per_batch: int) -> None:
    """Write ``table`` as folders slice=0, slice=1, ..., each after the one before in ``order``.

    Equal values always share a slice.
    """
    spark = table.sparkSession
    n_slices = max(1, -(-table.count() // rows_per_batch))
    tasks_each = int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.floor(F.spark_partition_id() / tasks_each)
    (table.repartitionByRange(n_slices * tasks_each, order).withColumn(SLICE, number)
     .write.mode("overwrite").partitionBy(SLICE).parquet(folder))


def _slices(spark: SparkSession, folder: str) -> list[int]:
    names = list_folder(spark, folder) if path_exists(spark, folder) else []
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{SLICE}="))


def replay_in_order(table: DataFrame, order: str, folder: str, run: Callable[[DataFrame], None],
                    rows_per_batch: int = ROWS_PER_BATCH) -> None:
    """Run a stream over all rows of ``table``, in batches that follow ``order``.

    ``run`` gets the stream, works off what is there and returns, keeping a checkpoint of its own.
    ``folder`` holds the replay's progress: called again after a stop, the replay goes on with
    the slice it had reached, which the stream's checkpoint finishes without counting it twice.
    """
    spark, staged, landed = table.sparkSession, f"{folder}/staged", f"{folder}/landed"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        stage_slices(table, order, staged, rows_per_batch)

    def work_off() -> None:
        run(spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(landed))

    if _slices(spark, landed):
        work_off()
    for number in _slices(spark, staged):
        move_folder(spark, f"{staged}/{SLICE}={number}", f"{landed}/{SLICE}={number}")
        work_off()
