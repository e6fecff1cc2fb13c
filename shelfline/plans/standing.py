"""Results that outlive a run: kept under the shared folder and brought up to date with a table's new part files.

A standing result remembers the part files it has taken in. A run over a table that has grown
reads only the new ones. If files that it has taken in were changed or removed, the
result no longer describes the table, and a new one is begun beside it. One run at a time may write.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources import tables

FILES_DDL = "path string, size long, changed timestamp"


def _part_files(table: DataFrame) -> DataFrame:
    return table.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                        F.col("_metadata.file_modification_time").alias("changed")).distinct()


def bring_up_to_date(spark: SparkSession, tables_dir: str, table: str, name: str,
                     take_in: Callable[[str, DataFrame], None]) -> str:
    """The folder of the standing result ``name`` of a table, after ``take_in(folder, rows)`` has added its new files.

    If a run stops inside ``take_in``, the next one calls it again with the same files.
    """
    path = tables.table_path(tables_dir, table)
    home = f"{checkpoint_root(spark)}/standing/{name}-{sha256(path.encode()).hexdigest()[:16]}"
    # Only the names of files reach the driver, which Spark's own scan keeps there as well.
    files = [tuple(f) for f in _part_files(tables.read_table(spark, tables_dir, table)).collect()]
    versions = tables.list_folder(spark, home) if tables.path_exists(spark, home) else []
    version, known = max(map(int, versions), default=0), set()
    if tables.path_exists(spark, f"{home}/{version}/files"):
        known = {tuple(f) for f in spark.read.schema(FILES_DDL).parquet(f"{home}/{version}/files").collect()}
        if not known <= set(files):
            version, known = version + 1, set()
    new = [f for f in files if f not in known]
    if new:
        take_in(f"{home}/{version}", spark.read.schema(tables.SCHEMAS[table]).parquet(*(f[0] for f in new)))
        spark.createDataFrame(new, FILES_DDL).coalesce(1).write.mode("append").parquet(f"{home}/{version}/files")
    return f"{home}/{version}"
