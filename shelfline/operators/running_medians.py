"""Exact medians of everything seen up to each scrape run, from value counts alone.

Rows are counted per run, field and value. These counts are all that is kept of a run: later
ones add to them, and no earlier row is read again. The median after a run is the value
that holds the middle ranks of all counts up to it. It is found in two steps, first the whole
pound and then the value in it, so that no step needs a row for every value in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import FALLBACK_PRICE, FALLBACK_RATING, PARSED_LISTINGS_SQL, parse_listings

VALUE_COUNTS_DDL = "batch_id long, field string, value double, n long"


def value_counts(raw: DataFrame) -> DataFrame:
    """(batch_id, field, value, n): how often each price and rating was parsed in each run; null where none was."""
    fields = F.array(F.struct(F.lit("price").alias("field"), F.col("price_gbp").alias("value")),
                     F.struct(F.lit("rating").alias("field"), F.col("rating").cast("double").alias("value")))
    return (parse_listings(raw).select("batch_id", F.inline(fields))
            .groupBy("batch_id", "field", "value").agg(F.count(F.lit(1)).alias("n")))


def _up_to_each_run(counts: DataFrame, key: Sequence[str], last: int) -> DataFrame:
    """(run, *key, n) with the sum of n over all runs so far, for every run from the key's first on."""
    by_run = Window.partitionBy(*key).orderBy("run")
    return (counts.groupBy("run", *key).agg(F.sum("n").alias("n"))
            .select(*key, F.sum("n").over(by_run).alias("total"), "run",
                    F.coalesce(F.lead("run").over(by_run) - 1, F.lit(last)).alias("until"))
            .select(*key, F.col("total").alias("n"), F.explode(F.sequence("run", "until")).alias("run")))


def _holding(counts: DataFrame, ranks: DataFrame, inside: Sequence[str], key: str, last: int) -> DataFrame:
    """``ranks`` (run, *inside, rank) with the key that holds each rank, and the rank inside that key."""
    earlier = Window.partitionBy("run", *inside).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    placed = _up_to_each_run(counts, [*inside, key], last).withColumn("below", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return (ranks.join(placed, ["run", *inside])
            .where((F.col("below") < F.col("rank")) & (F.col("rank") <= F.col("below") + F.col("n")))
            .select("run", *inside, key, (F.col("rank") - F.col("below")).alias("rank")))


def running_medians(counts: DataFrame) -> DataFrame:
    """One row per run: parsed prices and ratings so far, and the medians that would replace failed ones."""
    # One row per scrape run, so numbering them in one task is no burden at any size of the table.
    runs = counts.select("batch_id").distinct().withColumn("run", F.row_number().over(Window.orderBy("batch_id")))
    last = runs.count()
    found = (counts.where("value IS NOT NULL").join(F.broadcast(runs), "batch_id")
             .withColumn("band", F.floor("value")))
    totals = _up_to_each_run(found, ["field"], last)
    middle = F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    ranks = totals.select("run", "field", F.explode(middle).alias("rank"))
    banded = _holding(found, ranks, ["field"], "band", last)
    needed = found.join(banded.select("field", "band").distinct(), ["field", "band"], "left_semi")
    medians = (_holding(needed, banded, ["field", "band"], "value", last)
               .groupBy("run", "field").agg(((F.min("value") + F.max("value")) / 2).alias("median")))

    def of(field: str, column: str):
        return F.max(F.when(F.col("field") == field, F.col(column)))

    return (runs.join(totals.join(medians, ["run", "field"]), "run", "left").groupBy("batch_id").agg(
        F.coalesce(of("price", "n"), F.lit(0)).alias("n_prices"), F.coalesce(of("rating", "n"), F.lit(0)).alias("n_ratings"),
        F.coalesce(of("price", "median"), F.lit(FALLBACK_PRICE)).alias("price_median"),
        F.coalesce(F.rint(of("rating", "median")), F.lit(FALLBACK_RATING)).cast("int").alias("rating_median")))


# Reference SQL (DuckDB): the medians of all rows up to each run, taken anew for every run.
RUNNING_MEDIANS_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT r.batch_id, count(p.price_gbp) AS n_prices, count(p.rating) AS n_ratings,
  coalesce(median(p.price_gbp), {FALLBACK_PRICE}) AS price_median,
  CAST(coalesce(round_even(median(p.rating), 0), {FALLBACK_RATING}) AS INTEGER) AS rating_median
FROM (SELECT DISTINCT batch_id FROM parsed) r JOIN parsed p ON p.batch_id <= r.batch_id
GROUP BY r.batch_id"""
