"""The merge-on-read upsert table with snapshots, on small batches built here."""

from __future__ import annotations

import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfline.sources.upsert_table import UpsertTable

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType())])


def test_snapshots_and_replays_keep_latest_rows(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["k"], SCHEMA,
                        snapshot_every=3)
    expected, at_snapshot = {}, None
    for epoch in range(8):
        rows = [(f"k{(epoch * 3 + i) % 5}", epoch * 10 + i) for i in range(2)]
        table.write_batch(spark.createDataFrame(rows, SCHEMA), epoch)
        expected.update(dict(rows))
        if epoch == 5:
            # A replayed batch (same epoch, same rows) changes nothing.
            table.write_batch(spark.createDataFrame(rows, SCHEMA), epoch)
        got = {r["k"]: r["v"] for r in table.current().collect()}
        assert got == expected, epoch
        if epoch == 5:
            at_snapshot = dict(expected)
    assert table._latest_snapshot() == 5
    snap = {r["k"]: r["v"] for r in spark.read.parquet(
        f"{table.root}/snapshot/epoch=5").collect()}
    assert snap == at_snapshot


def test_empty_table_reads_empty(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["k"], SCHEMA)
    assert table.current().count() == 0


def test_batch_runs_upsert_by_key(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["k"], SCHEMA)
    assert table.next_epoch() == 0
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), table.next_epoch())
    assert table.next_epoch() == 1
    table.write_batch(spark.createDataFrame([("b", 20), ("c", 30)], SCHEMA), table.next_epoch())
    assert {r["k"]: r["v"] for r in table.current().collect()} == {"a": 1, "b": 20, "c": 30}
