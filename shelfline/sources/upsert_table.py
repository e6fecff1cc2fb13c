"""A keyed table kept current by a streaming query's update batches.

Each micro-batch's changed rows are written under their own epoch folder with
overwrite semantics, so a batch replayed after a restart replaces its own
earlier attempt and is never applied twice. Readers see, for every key, the
row of the latest epoch that touched it (merge on read).

Every ``snapshot_every`` epochs the current rows are also written once as a
snapshot, and its epoch is recorded in a small index table. A read then takes
the latest snapshot plus only the epochs after it (partition pruning skips
the rest), so reads do not grow with the life of the stream. A snapshot is
derived only from epochs up to its own, so rewriting it on a replay gives the
same rows.

With ``buckets``, rows are also kept apart by a hash of their key, and a reader that
knows the buckets it needs opens only their files.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .tables import list_folder, path_exists, read_or_empty

EPOCH = "epoch"
BUCKET = "bucket"
SNAPSHOT_EVERY = 50


class UpsertTable:
    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: StructType,
                 snapshot_every: int = SNAPSHOT_EVERY, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.buckets = buckets

    def bucket(self) -> Column:
        """The bucket of a row, from its key."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(*self.schema.fieldNames())
        if self.buckets:
            rows = rows.withColumn(BUCKET, self.bucket()).repartition(BUCKET)
            rows.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)

    def _read(self, path: str, schema: StructType, buckets: Collection[int] | None) -> DataFrame:
        if not self.buckets:
            return read_or_empty(self.spark, path, schema)
        rows = read_or_empty(self.spark, path, StructType([*schema.fields, StructField(BUCKET, IntegerType())]))
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(*buckets))).select(*schema.fieldNames())

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Store one micro-batch of changed rows; idempotent for a given epoch."""
        self._write(batch, f"{self.root}/log/{EPOCH}={epoch_id}")
        if self.snapshot_every and epoch_id % self.snapshot_every == self.snapshot_every - 1:
            self.snapshot(epoch_id)

    def next_epoch(self) -> int:
        """The epoch after the last one written whole (0 for a new table)."""
        return max(self._epochs(), default=-1) + 1

    def _epochs(self) -> list[int]:
        log = f"{self.root}/log"
        names = list_folder(self.spark, log) if path_exists(self.spark, log) else []
        return [int(name.split("=")[1]) for name in names
                if name.startswith(f"{EPOCH}=") and path_exists(self.spark, f"{log}/{name}/_SUCCESS")]

    def _with_epoch(self) -> StructType:
        return StructType(self.schema.fields + [StructField(EPOCH, LongType())])

    def _latest_snapshot(self, upto: int | None = None) -> int | None:
        index = read_or_empty(self.spark, f"{self.root}/snapshots",
                               StructType([StructField(EPOCH, LongType())]))
        if upto is not None:
            index = index.where(F.col(EPOCH) <= upto)
        return index.agg(F.max(EPOCH)).first()[0]

    def _rows(self, upto: int | None = None, since: int | None = None,
              buckets: Collection[int] | None = None) -> DataFrame:
        """Rows of snapshot ``since`` (tagged with its epoch) and logged rows after it."""
        log = self._read(f"{self.root}/log", self._with_epoch(), buckets)
        if since is not None:
            log = log.where(F.col(EPOCH) > since)
        if upto is not None:
            log = log.where(F.col(EPOCH) <= upto)
        if since is None:
            return log
        snap = self._read(f"{self.root}/snapshot/{EPOCH}={since}", self.schema, buckets)
        return snap.withColumn(EPOCH, F.lit(since).cast("long")).unionByName(log)

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("v")
        return (rows.groupBy(*self.key).agg(latest)
                .select(*self.key, *[F.col("v")[c].alias(c) for c in values]))

    def current(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Every key's row from the latest epoch that wrote it, of all or of some buckets."""
        rows = self._rows(since=self._latest_snapshot(), buckets=buckets)
        # The rows of one epoch have different keys already.
        return rows.drop(EPOCH) if self._epochs() == [0] else self._merge(rows)

    def snapshot(self, epoch_id: int) -> None:
        """Write the rows current at ``epoch_id`` as a snapshot and index it.

        Built from the previous snapshot and the log, never from a snapshot at
        this epoch, so a replay rewrites the same rows.
        """
        rows = self._rows(upto=epoch_id, since=self._latest_snapshot(upto=epoch_id - 1))
        self._write(self._merge(rows), f"{self.root}/snapshot/{EPOCH}={epoch_id}")
        self.spark.createDataFrame([(epoch_id,)], f"{EPOCH} long") \
            .write.mode("append").parquet(f"{self.root}/snapshots")
