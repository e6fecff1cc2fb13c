"""Exact nearest neighbours among 64-bit binary codes by multi-index hashing.

Codes are cut into segments and indexed by the value of each. A query first looks up
its own segment values, then all values one bit away, and so on. After radius r in every
segment, no code closer than SEGMENTS * (r + 1) bits can have been missed, so
a query is done as soon as its k-th verified distance is below that.

Equal codes are searched once, for at most the k vectors with the smallest ids
that each can give, so a very common vector costs no more than any other.

Defined cases: vectors that are null or empty have no code and are neither found nor searched
for; null elements count as not positive; with fewer than k other vectors, all of
them are returned; ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import durable, durable_counted

SEGMENTS = 4
SEGMENT_BITS = 16


def sign_code(vector: Column) -> Column:
    """The signs of a vector's first 64 elements as one number."""
    return F.when(F.size(vector) > 0, F.aggregate(
        F.slice(vector, 1, 64), F.lit(0).cast("long"),
        lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))))


def _segments(code: Column) -> Column:
    return F.array(*(F.shiftright(code, SEGMENT_BITS * k).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
                     for k in range(SEGMENTS)))


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int) -> DataFrame:
    """(query, code, distance): for each distinct ``query`` code its ``k`` nearest distinct codes, itself included.

    ``codes`` has code and first_id, which settles ties.

    A query looks up thousands of values for each row it has in storage, which Spark's size estimate does not
    see; the lookup is therefore a merge join, never a broadcast. What is found is kept only if it
    is no farther than the query's k-th best so far, so hardly any of it is shuffled.
    """
    spark = queries.sparkSession
    index = durable(codes.select("code", "first_id", F.posexplode(_segments(F.col("code"))).alias("segment", "value")))
    nearest = Window.partitionBy("query").orderBy("distance", "first_id")
    open_, n_open = durable_counted(queries.select("query", F.lit(SEGMENTS * SEGMENT_BITS).alias("bound")).distinct())
    best = spark.createDataFrame([], "query long, code long, first_id long, distance int")
    done, radius = [], 0
    while n_open and radius <= SEGMENT_BITS:
        flips = np.array([x for x in range(1 << SEGMENT_BITS) if x.bit_count() == radius])
        probes = (open_.select("query", "bound", F.posexplode(_segments(F.col("query"))).alias("segment", "own"))
                  .select("query", "bound", "segment", "own", F.explode(F.lit(flips)).alias("flip"))
                  .select("query", "bound", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value")))
        found = (probes.hint("merge").join(index, ["segment", "value"])
                 .withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))))
                 .filter("distance <= bound").select("query", "code", "first_id", "distance"))
        best = durable(best.join(open_, "query", "left_semi").union(found).distinct()
                       .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).drop("rank"))
        radius += 1
        full = best.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("bound")).filter(F.col("n") >= k)
        covered = full.filter(F.col("bound") < SEGMENTS * radius)
        finished = durable(covered.select("query"))
        done.append(best.join(finished, "query"))
        open_, n_open = durable_counted(
            open_.select("query").join(finished, "query", "left_anti").join(full, "query", "left")
            .select("query", F.coalesce("bound", F.lit(SEGMENTS * SEGMENT_BITS)).alias("bound")))
    if n_open:  # fewer than k codes exist; every one of them has been seen
        done.append(best.join(open_, "query", "left_semi"))
    result = best.limit(0)
    for part in done:
        result = result.union(part)
    return result.drop("first_id")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, distance): the ``k`` vectors nearest to each query, other than itself.

    Both tables have vec_id and code. Distance is the number of different bits.
    """
    vectors, queries = vectors.filter("code is not null"), queries.filter("code is not null")
    smallest = Window.partitionBy("code").orderBy("vec_id")
    ids = durable(vectors.withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= k + 1)
                  .groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    found = nearest_codes(queries.select(F.col("code").alias("query")), ids.select("code", F.col("ids")[0].alias("first_id")), k + 1)
    # The k + 1 nearest vectors of each distinct query code, one of which may be the query itself.
    answers = (found.join(ids, "code").groupBy("query").agg(F.slice(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("distance", "ids"))),
        lambda f: F.transform(f["ids"], lambda i: F.struct(f["distance"].alias("distance"), i.alias("vec_id"))))),
        1, (k + 1) ** 2).alias("answers"))
        .withColumn("answers", F.slice(F.array_sort("answers"), 1, k + 1)))
    others = F.filter("answers", lambda a: ~a["vec_id"].eqNullSafe(F.col("query_id")))
    return (queries.select(F.col("vec_id").alias("query_id"), "code")
            .join(answers, F.col("code") == F.col("query"))
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.distance"))
