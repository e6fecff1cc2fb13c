"""Exact and approximate medians that never hold all values in one task.

The exact median counts rows per distinct value (a partial aggregation, so a
value repeated a billion times is one row after the map side), then finds the
middle ranks with a running count over the value counts: a window per key
when the number of distinct values is checked to be bounded, else the
distributed ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable_counted
from .ordered import with_running_sum

# Up to this many distinct values per call, the running count over the value
# counts is a window per key; beyond it, the distributed ordered scan.
WINDOW_MAX_VALUES = 1_000_000


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: the exact median of non-null ``value`` (mean of the middle two).

    Returns ``key, n, median`` with one row per key holding at least one value.
    Values are first counted per distinct value and stored. A window per key
    then runs over those counts when a capped count shows there are at most
    ``WINDOW_MAX_VALUES`` of them; otherwise the running count comes from the
    ordered scan, which has no such bound.
    """
    counts, n_values = durable_counted(values.where(F.col(value).isNotNull())
                                       .groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")))
    if n_values <= WINDOW_MAX_VALUES:
        earlier = Window.partitionBy(key).orderBy(value).rowsBetween(
            Window.unboundedPreceding, -1)
        rows = counts.withColumn("_below", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
            .withColumn("n", F.sum("_n").over(Window.partitionBy(key)))
    else:
        ranked = with_running_sum(counts, [F.col(key).asc_nulls_first(), F.col(value).asc()],
                                  "_n", "_cum")
        # _cum runs over all keys; rebase it so each key counts from zero.
        per_key = ranked.groupBy(key).agg(F.sum("_n").alias("n"),
                                          F.min("_cum").alias("_start"))
        rows = ranked.join(per_key, key).withColumn("_below", F.col("_cum") - F.col("_start"))
    below = F.col("_below")
    low_rank = F.floor((F.col("n") + 1) / 2)
    high_rank = F.floor(F.col("n") / 2) + 1

    def covers(rank):
        return (below < rank) & (rank <= below + F.col("_n"))

    return (rows.groupBy(key, "n")
            .agg(F.max(F.when(covers(low_rank), F.col(value))).alias("_lo"),
                 F.max(F.when(covers(high_rank), F.col(value))).alias("_hi"))
            .select(key, "n", ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median")))

