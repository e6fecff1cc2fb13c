"""Token files: flat unsigned integers with 64-bit document offsets, made to be memory-mapped.

A corpus folder holds, per shard, ``<shard>.ids`` (the token ids of its documents
one after another, little-endian, two bytes each if the vocabulary allows),
``<shard>.offsets`` (int64 positions in that file where documents begin, with
the end of the last one) and ``<shard>.docs`` (an Arrow file with the document
ids). The Parquet table ``manifest`` lists the shards in order with ``base``, the
number of ids in all shards before. Shards follow each other in document order.

Defined cases: a null text counts as empty and gives just its end id; repeated
and null document ids are kept as they are, nulls first; an empty table gives
an empty manifest; other columns are ignored.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.encoding import encoder

TEXTS_AT_ONCE = 512
_SHARD = "shard string, part int, n_docs long, n_ids long, id_bytes int"


def _mapped(files: fs.FileSystem, path: str, kind: np.dtype) -> np.ndarray:
    """A file of numbers, memory-mapped where the file system allows it."""
    if not files.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


class Shard:
    """Random access to the documents of one shard."""

    def __init__(self, folder: str, shard: str, id_bytes: int):
        files, root = fs.FileSystem.from_uri(folder)
        self.ids = _mapped(files, f"{root}/{shard}.ids", np.dtype(f"<u{id_bytes}"))
        self.offsets = _mapped(files, f"{root}/{shard}.offsets", np.dtype("<i8"))
        with files.open_input_file(f"{root}/{shard}.docs") as source:
            self.doc_ids = pa.ipc.open_file(source).read_all().column(0)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i]:self.offsets[i + 1]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``; returns the manifest.

    ``folder`` must be reachable by every executor. Files of an attempt that did
    not finish are never named in the manifest, so retried tasks do no harm.
    """
    spark = docs.sparkSession
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        shard = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        files, root = fs.FileSystem.from_uri(folder)
        encode = encoder(tokenizer)
        ids_out = offsets_out = docs_out = table = None
        n_docs = n_ids = 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                if ids_out is None:
                    ids_out = files.open_output_stream(f"{root}/{shard}.ids")
                    offsets_out = files.open_output_stream(f"{root}/{shard}.offsets")
                    docs_out = files.open_output_stream(f"{root}/{shard}.docs")
                    table = pa.ipc.new_file(docs_out, pa.schema([rows.schema.field(0)]))
                    offsets_out.write(np.zeros(1, "<i8").tobytes())
                end = np.array([end_id], encode.id_type)
                encoded = [np.append(ids, end) for ids in encode.encode(rows.column(1).to_pylist())]
                ids_out.write(np.concatenate(encoded).tobytes())
                ends = n_ids + np.cumsum([len(ids) for ids in encoded])
                offsets_out.write(ends.astype("<i8").tobytes())
                table.write_batch(rows.select([0]))
                n_docs, n_ids = n_docs + rows.num_rows, int(ends[-1])
        if ids_out is not None:
            table.close()
            for out in (ids_out, offsets_out, docs_out):
                out.close()
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "part": part, "n_docs": n_docs, "n_ids": n_ids,
                "id_bytes": encode.id_type.itemsize}], pa.schema([
                    ("shard", pa.string()), ("part", pa.int32()), ("n_docs", pa.int64()),
                    ("n_ids", pa.int64()), ("id_bytes", pa.int32())]))

    shards = (docs.select("doc_id", "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id", "text").mapInArrow(write, _SHARD))
    shards.write.mode("overwrite").parquet(f"{folder}/shards")
    # One row per written shard, so this running sum is small at any corpus size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(_SHARD).parquet(f"{folder}/shards")
     .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.mode("overwrite").parquet(f"{folder}/manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD + ", base long").parquet(f"{folder}/manifest")


def token_digests(manifest: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Read token files back: each document's global start, id count and ids_crc32.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(folder, row["shard"], row["id_bytes"])
            offsets = np.asarray(shard.offsets)
            sums = np.fromiter((zlib.crc32(shard[i].astype("<u4")) for i in range(len(shard))),
                               np.int64, len(shard))
            yield pa.RecordBatch.from_arrays(
                [shard.doc_ids.combine_chunks(), pa.array(row["base"] + offsets[:-1]),
                 pa.array(np.diff(offsets)), pa.array(sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = manifest.select("shard", "id_bytes", "base")
    # A fixed number keeps adaptive execution from putting these few small rows into one task.
    return shards.repartition(max(1, manifest.count()), "shard").mapInArrow(digest, schema)
