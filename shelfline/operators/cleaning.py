"""Cleaning raw listings: tolerant parse, exact medians, drop rule, imputation, audit.

The whole cleaning is one lazy plan per output except for the two imputation
fills, which are two scalars computed by a distributed aggregate and then used
as literals (the way Spark ML's Imputer carries its surrogates).

Rows sharing a ``src_order`` are redelivered copies of one listing, identical in
every column, so every job first keeps one row per ``src_order``. That is a
shuffle keyed on ``src_order`` with map-side de-duplication; ``src_order``
values are evenly spread, so it does not skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (in_stock_flag, is_missing_text, price_gbp, price_inr,
                                 rating_value, repaired_price_gbp)
from .stats import exact_medians

# Fills used when no price, or no rating, parsed at all.
FALLBACK_PRICE = 0.0
FALLBACK_RATING = 3

PARSED_COLUMNS = ["src_order", "title", "category", "price_gbp", "rating", "in_stock",
                  "price_failed", "rating_failed", "stock_failed"]
CLEAN_COLUMNS = ["src_order", "title", "category", "price_gbp", "rating", "in_stock",
                 "price_inr"]


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``src_order``: redelivered copies of a listing count once."""
    return raw.dropDuplicates(["src_order"])


def parse_fields(raw: DataFrame) -> DataFrame:
    """Add parsed price, rating and stock columns and one failure flag per field.

    Each field is parsed on its own, so one failure nulls that field alone.
    Adds ``keep``: whether the row survives the drop rule.
    """
    return (raw
            .withColumn("price_gbp", price_gbp(F.col("price")))
            .withColumn("rating", rating_value(F.col("star_rating")))
            .withColumn("in_stock", in_stock_flag(F.col("availability")))
            .withColumn("price_failed", F.col("price_gbp").isNull())
            .withColumn("rating_failed", F.col("rating").isNull())
            .withColumn("stock_failed", F.col("in_stock").isNull())
            .withColumn("keep", keep_condition()))


def keep_condition():
    """A row is usable when its stock text parsed and it has a title and a category."""
    return (F.col("in_stock").isNotNull() & ~is_missing_text(F.col("title"))
            & ~is_missing_text(F.col("category")))


def parse_listings(raw: DataFrame) -> DataFrame:
    """Distinct deliveries with every raw column plus the parsed fields and flags."""
    return parse_fields(distinct_deliveries(raw))


def tolerant_parse(raw: DataFrame) -> DataFrame:
    """One row per src_order: title and category as given, parsed fields, failure flags."""
    return parse_listings(raw).select(*PARSED_COLUMNS)


def drop_unusable(parsed: DataFrame) -> DataFrame:
    """Keep rows whose stock text parsed and that have a title and a category.

    Out-of-stock rows stay; failed prices and ratings stay null here.
    """
    return parsed.where(F.col("keep")).select("src_order", "title", "category", "price_gbp",
                                              "rating", "in_stock")


def dropped_rows(parsed: DataFrame) -> DataFrame:
    """The rows the drop rule removes, each with every reason, in a fixed order."""
    reasons = F.filter(F.array(
        F.when(F.col("stock_failed"), F.lit("availability")),
        F.when(is_missing_text(F.col("title")), F.lit("title")),
        F.when(is_missing_text(F.col("category")), F.lit("category"))),
        lambda r: r.isNotNull())
    return (parsed.where(~F.col("keep"))
            .select("src_order", "title", "category", "availability", reasons.alias("reasons")))


@dataclass(frozen=True)
class Fills:
    """Values that replace failed prices and ratings."""
    price: float
    rating: int


def median_fills(parsed: DataFrame) -> Fills:
    """Exact medians of all parsed prices and ratings, dropped rows included.

    The rating median is rounded half to even (2.5 to 2, 3.5 to 4). Both are
    computed in one distributed job; only the two resulting numbers reach the
    driver.
    """
    values = (parsed.select(F.lit("price").alias("field"), F.col("price_gbp").alias("v"))
              .unionByName(parsed.select(F.lit("rating").alias("field"),
                                         F.col("rating").cast("double").alias("v"))))
    found = {r["field"]: r["median"] for r in exact_medians(values, "field", "v").collect()}
    price = found.get("price")
    rating = found.get("rating")
    return Fills(price=FALLBACK_PRICE if price is None else float(price),
                 rating=FALLBACK_RATING if rating is None else int(round(rating)))


def approximate_fills(parsed: DataFrame, accuracy: int = 100_000) -> Fills:
    """Like :func:`median_fills` but from fixed-size quantile sketches.

    Each fill is a parsed value whose rank lies within n / accuracy of the
    middle; the memory used does not depend on the input.
    """
    row = parsed.agg(
        F.percentile_approx("price_gbp", 0.5, accuracy).alias("p"),
        F.percentile_approx("rating", 0.5, accuracy).alias("r")).first()
    return Fills(price=FALLBACK_PRICE if row["p"] is None else float(row["p"]),
                 rating=FALLBACK_RATING if row["r"] is None else int(round(row["r"])))


def impute_prices(parsed: DataFrame, fills: Fills) -> DataFrame:
    """Kept rows with failed prices replaced by the price median."""
    return (parsed.where(F.col("keep"))
            .select("src_order", F.coalesce("price_gbp", F.lit(fills.price)).alias("price_gbp"),
                    F.col("price_failed").alias("price_imputed")))


def impute_ratings(parsed: DataFrame, fills: Fills) -> DataFrame:
    """Kept rows with failed ratings replaced by the rounded rating median."""
    return (parsed.where(F.col("keep"))
            .select("src_order", F.coalesce("rating", F.lit(fills.rating)).cast("int")
                    .alias("rating"), F.col("rating_failed").alias("rating_imputed")))


def fill_and_convert(parsed: DataFrame, fills: Fills) -> DataFrame:
    """Kept rows, failed values filled, rupee price added: the clean catalogue."""
    price = F.coalesce(F.col("price_gbp"), F.lit(fills.price))
    return (parsed.where(F.col("keep"))
            .select("src_order", "title", "category", price.alias("price_gbp"),
                    F.coalesce("rating", F.lit(fills.rating)).cast("int").alias("rating"),
                    "in_stock", price_inr(price).alias("price_inr")))


def clean_catalog(raw: DataFrame, exact: bool = True) -> DataFrame:
    """Raw listings to the clean typed catalogue.

    Parse every field tolerantly, take the medians over all parsed values
    (before any row is dropped), drop unusable rows, fill failed prices and
    ratings, and convert prices to rupees. ``exact=False`` takes the fills from
    quantile sketches instead, for inputs where exact medians cost too much.
    """
    parsed = parse_listings(raw)
    fills = median_fills(parsed) if exact else approximate_fills(parsed)
    return fill_and_convert(parsed, fills)


def with_repaired_prices(parsed: DataFrame) -> DataFrame:
    """Parsed listings with corrected prices; ``misread_gbp`` keeps what the plain parse gave."""
    return (parsed.withColumn("misread_gbp", F.col("price_gbp"))
            .withColumn("price_gbp", repaired_price_gbp(F.col("price")))
            .withColumn("price_failed", F.col("price_gbp").isNull()))


def price_corrections(repaired: DataFrame) -> DataFrame:
    """The listings whose price the plain parse got wrong."""
    return (repaired.where(~F.col("price_gbp").eqNullSafe(F.col("misread_gbp")))
            .select("src_order", "price", "misread_gbp", "price_gbp"))


def cleaning_audit(parsed: DataFrame) -> DataFrame:
    """One row of cleaning outcome counts over parsed, de-duplicated listings."""
    return parsed.agg(*_outcome_counts(), F.count_if(F.col("keep")).alias("kept"))


def _outcome_counts():
    return [F.count_if(F.col("price_failed")).alias("price_failures"),
            F.count_if(F.col("rating_failed")).alias("rating_failures"),
            F.count_if(F.col("stock_failed")).alias("availability_failures"),
            F.count_if(~F.col("keep")).alias("dropped")]


def audit_by_batch(parsed: DataFrame) -> DataFrame:
    """Cleaning outcome counts per scrape run, with the run's time range."""
    return (parsed.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), *_outcome_counts(),
                 F.min("scraped_at").alias("first_scraped_at"),
                 F.max("scraped_at").alias("last_scraped_at")))


def audit_by_category(parsed: DataFrame) -> DataFrame:
    """Cleaning outcome counts per raw category value (null is its own group)."""
    return parsed.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"), *_outcome_counts())


def raw_profile(raw: DataFrame) -> DataFrame:
    """Row count, distinct listings and exact distinct non-null categories."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("src_order").alias("n_listings"),
                   F.count_distinct("category").alias("n_categories"))


def storage_casts(clean: DataFrame) -> DataFrame:
    """Storage types: integer rating, 0/1 stock flag, double prices."""
    return clean.select("src_order", "title", "category",
                        F.col("price_gbp").cast("double").alias("price_gbp"),
                        F.col("price_inr").cast("double").alias("price_inr"),
                        F.col("rating").cast("int").alias("rating"),
                        F.col("in_stock").cast("int").alias("in_stock"))


# Reference SQL (DuckDB) for the cleaning queries, over a view named raw_listings.
# The parse: one row per src_order with parsed fields, failure flags and the drop rule.
PARSED_LISTINGS_SQL = """
dedup AS (
  SELECT * FROM raw_listings
  QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY src_order) = 1
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_extract(price, '[0-9.]+', 0) <> ''
         THEN TRY_CAST(regexp_extract(price, '[0-9.]+', 0) AS DOUBLE) END AS price_gbp,
    CASE star_rating WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
                     WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 END AS rating,
    CASE WHEN contains(lower(availability), 'in stock') THEN true
         WHEN contains(lower(availability), 'out of stock') THEN false END AS in_stock
  FROM dedup
),
flags AS (
  SELECT *, price_gbp IS NULL AS price_failed, rating IS NULL AS rating_failed,
    in_stock IS NULL AS stock_failed,
    (in_stock IS NOT NULL AND coalesce(title, '') <> '' AND coalesce(category, '') <> '') AS keep
  FROM parsed
),
price_ranks AS (
  SELECT price_gbp AS v, row_number() OVER (ORDER BY price_gbp) AS r, count(*) OVER () AS m
  FROM flags WHERE price_gbp IS NOT NULL
),
rating_ranks AS (
  SELECT rating AS v, row_number() OVER (ORDER BY rating) AS r, count(*) OVER () AS m
  FROM flags WHERE rating IS NOT NULL
),
fills AS (
  SELECT
    coalesce((SELECT (min(v) + max(v)) / 2 FROM price_ranks
              WHERE r IN ((m + 1) // 2, m // 2 + 1)), 0.0) AS price_fill,
    coalesce((SELECT CAST(round_even((min(v) + max(v)) / 2.0, 0) AS INTEGER) FROM rating_ranks
              WHERE r IN ((m + 1) // 2, m // 2 + 1)), 3) AS rating_fill
),
clean AS (
  SELECT src_order, title, category, coalesce(price_gbp, price_fill) AS price_gbp,
    CAST(coalesce(rating, rating_fill) AS INTEGER) AS rating, in_stock,
    round_even(coalesce(price_gbp, price_fill) * CAST(105.5 AS DOUBLE) * CAST(100 AS DOUBLE), 0)
      / 100 AS price_inr
  FROM flags, fills WHERE keep
)
"""

TOLERANT_PARSE_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, title, category, price_gbp, rating, in_stock, price_failed, rating_failed,
  stock_failed FROM flags"""

PRICE_EXTRACT_SQL = f"WITH {PARSED_LISTINGS_SQL} SELECT src_order, price_gbp, price_failed FROM flags"
RATING_LOOKUP_SQL = f"WITH {PARSED_LISTINGS_SQL} SELECT src_order, rating, rating_failed FROM flags"
STOCK_FLAG_SQL = f"WITH {PARSED_LISTINGS_SQL} SELECT src_order, in_stock, stock_failed FROM flags"

DROP_UNUSABLE_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, title, category, price_gbp, rating, in_stock FROM flags WHERE keep"""

DROPPED_ROWS_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, title, category, availability,
  list_filter([CASE WHEN stock_failed THEN 'availability' END,
               CASE WHEN coalesce(title, '') = '' THEN 'title' END,
               CASE WHEN coalesce(category, '') = '' THEN 'category' END], lambda x: x IS NOT NULL)
    AS reasons
FROM flags WHERE NOT keep"""

PRICE_MEDIAN_IMPUTE_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, coalesce(price_gbp, price_fill) AS price_gbp, price_failed AS price_imputed
FROM flags, fills WHERE keep"""

RATING_MEDIAN_IMPUTE_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, CAST(coalesce(rating, rating_fill) AS INTEGER) AS rating,
  rating_failed AS rating_imputed
FROM flags, fills WHERE keep"""

CLEAN_CATALOG_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, title, category, price_gbp, rating, in_stock, price_inr FROM clean"""

STORAGE_CASTS_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT src_order, title, category, price_gbp, price_inr, rating,
  CAST(in_stock AS INTEGER) AS in_stock FROM clean"""

CLEANING_AUDIT_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT count(*) FILTER (WHERE price_failed) AS price_failures,
  count(*) FILTER (WHERE rating_failed) AS rating_failures,
  count(*) FILTER (WHERE stock_failed) AS availability_failures,
  count(*) FILTER (WHERE NOT keep) AS dropped,
  count(*) FILTER (WHERE keep) AS kept
FROM flags"""

AUDIT_BY_BATCH_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT batch_id, count(*) AS n_rows,
  count(*) FILTER (WHERE price_failed) AS price_failures,
  count(*) FILTER (WHERE rating_failed) AS rating_failures,
  count(*) FILTER (WHERE stock_failed) AS availability_failures,
  count(*) FILTER (WHERE NOT keep) AS dropped,
  min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM flags GROUP BY batch_id"""

AUDIT_BY_CATEGORY_SQL = f"""WITH {PARSED_LISTINGS_SQL}
SELECT category, count(*) AS n_rows,
  count(*) FILTER (WHERE price_failed) AS price_failures,
  count(*) FILTER (WHERE rating_failed) AS rating_failures,
  count(*) FILTER (WHERE stock_failed) AS availability_failures,
  count(*) FILTER (WHERE NOT keep) AS dropped
FROM flags GROUP BY category"""

RAW_PROFILE_SQL = """SELECT count(*) AS n_rows, count(DISTINCT src_order) AS n_listings,
  count(DISTINCT category) AS n_categories FROM raw_listings"""

# Prices that the plain parse misreads, with thousands and decimal marks told apart.
PRICE_REPAIR_SQL = f"""WITH {PARSED_LISTINGS_SQL},
amounts AS (
  SELECT src_order, price, price_gbp AS misread_gbp,
    regexp_extract(price, '[0-9]([0-9.,]*[0-9])?', 0) AS amount,
    contains(price, '£') OR contains(price, 'GBP')
      OR regexp_full_match(price, '[0-9.,\\s\\pZ]*') AS in_pounds
  FROM parsed),
marks AS (
  SELECT *, regexp_extract(amount, '([.,])[0-9]*$', 1) AS mark,
    len(amount) - len(replace(amount, '.', '')) AS dots,
    len(amount) - len(replace(amount, ',', '')) AS commas
  FROM amounts),
repaired AS (
  SELECT src_order, price, misread_gbp, CASE WHEN in_pounds THEN TRY_CAST(CASE
      WHEN dots = 0 AND regexp_matches(amount, ',[0-9][0-9][0-9]$') THEN replace(amount, ',', '')
      WHEN mark = '.' AND dots = 1 THEN replace(amount, ',', '')
      WHEN mark = ',' AND commas = 1 THEN replace(replace(amount, '.', ''), ',', '.')
      WHEN mark = '' THEN amount END AS DOUBLE) END AS price_gbp
  FROM marks)
SELECT * FROM repaired WHERE price_gbp IS DISTINCT FROM misread_gbp"""
