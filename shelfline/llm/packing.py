"""Best-fit packing of documents into fixed-length training sequences.

Packing is planned over the histogram of lengths, which has at most one row
per length up to the capacity, and not over documents. Each row of the plan says
which ranks among the pieces of one length go to which sequences; the pieces
then take their slots by a join on length and rank.

Defined cases: a null or empty text is a document that holds only its end id;
repeated rows and repeated or null document ids are packed once per row; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.encoding import encoder
from shelfline.session import durable

SEQUENCE_TOKENS = 2048
TEXTS_AT_ONCE = 512
BROADCAST_ROWS = 1_000_000  # rows of 24 bytes that may be sent to every task

PLAN = "length int, first_rank long, last_rank long, sequence long, each long, place int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Best-fit decreasing over {length: count}; rows as in PLAN.

    Of the pieces of ``length``, rank r between first_rank and last_rank goes to
    sequence + (r - first_rank) // each, at place + (r - first_rank) % each * length.
    """
    rows, opened = [], 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left -> runs of sequences
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = next((s for s in range(length, capacity) if free.get(s)), None)
            if space is None:
                space = capacity
                first, run = opened, -(-left // (capacity // length))
                opened += run
            else:
                first, run = free[space].pop()
            each = space // length
            used = min(run, -(-left // each))
            taken = min(left, used * each)
            rows.append((length, rank, rank + taken - 1, first, each, capacity - space))
            full, rest = divmod(taken, each)
            if full:
                free[space - each * length].append((first, full))
            if rest:
                free[space - rest * length].append((first + full, 1))
            if run > used:
                free[space].append((first + used, run - used))
            rank, left = rank + taken, left - taken
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode documents, end id included, and cut only those longer than ``capacity``.

    All pieces of a cut document are full but the first. ``ids`` holds
    little-endian unsigned 32-bit integers; (task, task_rank) numbers the pieces of a
    length within each task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, piece int, start long, length int, ids binary, "
              "task int, task_rank long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                source, piece, start, length, ids, rank = [], [], [], [], [], []
                for i, own in enumerate(encode.encode(rows.column(1).to_pylist())):
                    own = np.append(own.astype("<u4"), np.uint32(end_id))
                    first = (len(own) - 1) % capacity + 1
                    for k, end in enumerate(range(first, len(own) + 1, capacity)):
                        begin = max(0, end - capacity)
                        source.append(i)
                        piece.append(k)
                        start.append(begin)
                        length.append(end - begin)
                        ids.append(own[begin:end].tobytes())
                        rank.append(seen[end - begin])
                        seen[end - begin] += 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int32()),
                     pa.array(ids, pa.binary()), pa.array([task] * len(ids), pa.int32()),
                     pa.array(rank, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "task", "task_rank"])
        encode.forget()

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset."""
    spark = docs.sparkSession
    pieces = durable(token_pieces(docs, tokenizer, end_id, capacity))
    per_task = durable(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in
              per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(counts, capacity), PLAN)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = per_task.select("task", "length",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if per_task.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    rank = F.col("base") + F.col("task_rank")
    turn = F.col("rank") - F.col("first_rank")
    return (pieces.join(bases, ["task", "length"]).withColumn("rank", rank)
            .join(F.broadcast(plan).withColumnRenamed("length", "planned"),
                  (F.col("length") == F.col("planned"))
                  & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                    (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + turn % F.col("each") * F.col("length")).alias("offset")))
