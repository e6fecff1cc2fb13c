"""Analytics over the raw listing history: current state, price changes, lateness.

A listing is a (site, title, category) triple seen in many scrape runs. One
listing may hold a large share of all rows, so per-listing work is either a
map-side-combined aggregation (latest state) or runs on the globally sorted
history, whose range partitioning splits a hot listing over many tasks (price
changes).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import in_stock_flag, is_missing_text, price_gbp
from ..sources.tables import RAW_LISTINGS_DDL
from .cleaning import distinct_deliveries
from .joins import join_dimension
from .ordered import with_previous, with_running_max_before
from .stats import exact_medians

LISTING_KEY = ["site", "title", "category"]
LATE_AFTER_SECONDS = 3600
TOP_TITLES = 20


def sightings(raw: DataFrame) -> DataFrame:
    """One row per src_order that names a listing (title and category present)."""
    return distinct_deliveries(raw).where(~is_missing_text(F.col("title"))
                                          & ~is_missing_text(F.col("category")))


def latest_listing_state(raw: DataFrame) -> DataFrame:
    """Each listing's latest sighting (greatest scraped_at, then src_order) and its count.

    A max over a struct compares its fields in order, so the latest sighting is
    one partial aggregate per task and a hot listing never gathers its rows.
    """
    latest = F.max(F.struct("scraped_at", "src_order", "price", "star_rating", "availability"))
    return (sightings(raw).groupBy(*LISTING_KEY)
            .agg(latest.alias("s"), F.count(F.lit(1)).alias("n_sightings"))
            .select(*LISTING_KEY, "s.src_order", "s.scraped_at", "s.price", "s.star_rating",
                    "s.availability", "n_sightings"))


def newest_of(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The state of each listing in ``new``, merged with its stored one; the two share no sighting."""
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in LISTING_KEY]
    touched = stored.alias("s").join(new.alias("n"), reduce(lambda a, b: a & b, same), "left_semi")
    latest = F.max(F.struct("scraped_at", "src_order", "price", "star_rating", "availability"))
    return (touched.unionByName(new).groupBy(*LISTING_KEY)
            .agg(latest.alias("s"), F.sum("n_sightings").alias("n_sightings"))
            .select(*LISTING_KEY, "s.src_order", "s.scraped_at", "s.price", "s.star_rating",
                    "s.availability", "n_sightings"))


def cross_site_price_spread(raw: DataFrame) -> DataFrame:
    """Books (title and category) listed by several sites, with their latest prices' spread.

    Each site's price for a book is the parsed price of that site's latest
    sighting of it (as in the latest listing state); books whose latest
    price does not parse on a site leave that site out. One row per book
    priced on two or more sites: n_sites, min_price, max_price and spread.
    """
    state = latest_listing_state(raw).select(
        "site", "title", "category", price_gbp(F.col("price")).alias("price_gbp"))
    return (state.where(F.col("price_gbp").isNotNull())
            .groupBy("title", "category")
            .agg(F.count(F.lit(1)).alias("n_sites"), F.min("price_gbp").alias("min_price"),
                 F.max("price_gbp").alias("max_price"))
            .where(F.col("n_sites") >= 2)
            .withColumn("spread", F.col("max_price") - F.col("min_price")))


def listing_first_seen(raw: DataFrame) -> DataFrame:
    """Per listing: first and last scrape run and time seen, sightings, still listed.

    A listing is still listed when it was seen in the latest scrape run of its
    site (the greatest batch_id among the site's rows). Per-listing values are
    map-side-combined aggregates; the latest run per site is one row per site.
    """
    seen = sightings(raw)
    # Copies of a delivery are identical, so the latest run needs no de-duplication.
    latest_run = raw.groupBy("site").agg(F.max("batch_id").alias("_latest"))
    per_listing = seen.groupBy(*LISTING_KEY).agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"),
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_sightings"))
    return (join_dimension(per_listing, latest_run, "site")
            .select(*LISTING_KEY, "first_batch_id", "last_batch_id", "first_seen", "last_seen",
                    "n_sightings", (F.col("last_batch_id") == F.col("_latest"))
                    .alias("still_listed")))


def price_changes(raw: DataFrame) -> DataFrame:
    """Every change of parsed price between consecutive sightings of a listing.

    Sightings whose price does not parse are left out, so they never break a
    pair. Consecutive means adjacent in (listing, scraped_at, src_order)
    order, which the ordered scan evaluates over many tasks.
    """
    priced = (sightings(raw).select(*LISTING_KEY, "src_order", "scraped_at",
                                    price_gbp(F.col("price")).alias("price_gbp"))
              .where(F.col("price_gbp").isNotNull()))
    order = [F.col(c).asc() for c in LISTING_KEY + ["scraped_at", "src_order"]]
    paired = with_previous(priced, order, LISTING_KEY + ["src_order", "price_gbp"])
    same_listing = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.col("prev_" + c)) for c in LISTING_KEY])
    return (paired.where(same_listing & (F.col("price_gbp") != F.col("prev_price_gbp")))
            .select(*LISTING_KEY, F.col("prev_src_order").alias("from_src_order"),
                    F.col("src_order").alias("to_src_order"),
                    F.col("prev_price_gbp").alias("old_price"),
                    F.col("price_gbp").alias("new_price")))


def stock_turnover(raw: DataFrame) -> DataFrame:
    """Per category and scrape run: re-sighted listings, and how many changed stock state.

    A listing's last sighting in a run whose stock text parses (by scraped_at, then
    src_order) is compared with the one before it from another run, so a listing counts once
    per run. The result has, per category and run, the comparisons made, the listings
    that went out of stock and those that came back.
    """
    flagged = (sightings(raw).select(*LISTING_KEY, "batch_id", "src_order", "scraped_at",
                                     in_stock_flag(F.col("availability")).alias("in_stock"))
               .where(F.col("in_stock").isNotNull())
               .groupBy(*LISTING_KEY, "batch_id")
               .agg(F.max(F.struct("scraped_at", "src_order", "in_stock")).alias("s"))
               .select(*LISTING_KEY, "batch_id", "s.*"))
    order = [F.col(c).asc() for c in LISTING_KEY + ["scraped_at", "src_order"]]
    paired = with_previous(flagged, order, LISTING_KEY + ["in_stock"])
    same_listing = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.col("prev_" + c)) for c in LISTING_KEY])
    compared = paired.where(same_listing)
    return compared.groupBy("category", "batch_id").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(F.col("prev_in_stock") & ~F.col("in_stock")).alias("went_out"),
        F.count_if(~F.col("prev_in_stock") & F.col("in_stock")).alias("came_back"))


def price_index_by_run(raw: DataFrame) -> DataFrame:
    """Per category and scrape run: the exact median parsed price and its change.

    Listings are counted once per delivery; sightings whose price does not
    parse are left out. ``prev_median`` is the category's median in its
    previous run that priced anything (by batch_id), ``change`` the
    difference. Medians use the exact-median operator keyed by (category,
    run); the run-to-run window is per category over one row per run.
    """
    priced = (sightings(raw).select("category", "batch_id",
                                    price_gbp(F.col("price")).alias("price_gbp"))
              .where(F.col("price_gbp").isNotNull())
              .select(F.struct("category", "batch_id").alias("_grp"), "price_gbp"))
    medians = exact_medians(priced, "_grp", "price_gbp").select(
        "_grp.category", "_grp.batch_id", F.col("n").alias("n_priced"),
        F.col("median").alias("median_price"))
    runs = Window.partitionBy("category").orderBy("batch_id")
    return (medians.withColumn("prev_median", F.lag("median_price").over(runs))
            .withColumn("change", F.col("median_price") - F.col("prev_median")))


def late_rows_report(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows scraped at least ``late_after_seconds`` before a row that arrived ahead of them."""
    rows = distinct_deliveries(raw).select("src_order", "batch_id", "scraped_at")
    marked = with_running_max_before(rows, [F.col("src_order").asc()], "scraped_at", "ahead_max")
    lateness = F.floor((F.unix_micros("ahead_max") - F.unix_micros("scraped_at")) / 1_000_000)
    return (marked.where(F.col("ahead_max").isNotNull())
            .withColumn("lateness_seconds", lateness.cast("long"))
            .where(F.col("lateness_seconds") >= late_after_seconds)
            .select("src_order", "batch_id", "scraped_at", "ahead_max", "lateness_seconds"))


def most_repeated_titles(raw: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """The k titles with the most distinct deliveries; ties by title in code-point order."""
    counts = (distinct_deliveries(raw).where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count(F.lit(1)).alias("n_rows")))
    order = [F.col("n_rows").desc(), F.col("title").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "title",
                      "n_rows")


def approx_distinct_titles(raw: DataFrame, rsd: float = 0.01, exact_below: int = 64) -> DataFrame:
    """Distinct non-null titles per raw category value, estimated with HyperLogLog++.

    The sketch has a fixed size per group. Groups whose estimate is small are
    recounted exactly from their distinct (category, title) pairs, which are
    few by construction, so small groups are exact and large ones are within a
    few ``rsd`` of the truth.
    """
    est = raw.groupBy("category").agg(F.approx_count_distinct("title", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("category")
    # Broadcast the few small groups so a hot category is never shuffled whole.
    exact = (join_dimension(raw, small, raw["category"].eqNullSafe(small["category"]),
                            "left_semi")
             .where(F.col("title").isNotNull())
             .select("category", "title").distinct()
             .groupBy("category").agg(F.count(F.lit(1)).alias("exact")))
    joined = est.join(exact, est["category"].eqNullSafe(exact["category"]), "left")
    value = F.when(F.col("est") < exact_below, F.coalesce(F.col("exact"), F.lit(0))) \
        .otherwise(F.col("est"))
    return joined.select(est["category"], value.cast("double").alias("est_titles"))


def listing_concat(batches: Iterable[DataFrame]) -> DataFrame:
    """Separately delivered batches appended into one raw table, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def read_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All delivered batch files under ``paths`` as one raw table in one scan."""
    return spark.read.schema(RAW_LISTINGS_DDL).parquet(*paths)


# Reference SQL (DuckDB) over the view raw_listings.
_DEDUP = """dedup AS (
  SELECT * FROM raw_listings
  QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY src_order) = 1
)"""

LATEST_LISTING_STATE_SQL = f"""WITH {_DEDUP},
s AS (SELECT * FROM dedup WHERE coalesce(title, '') <> '' AND coalesce(category, '') <> '')
SELECT site, title, category, src_order, scraped_at, price, star_rating, availability,
  count(*) OVER (PARTITION BY site, title, category) AS n_sightings
FROM s
QUALIFY row_number() OVER (PARTITION BY site, title, category
                           ORDER BY scraped_at DESC, src_order DESC) = 1"""

PRICE_CHANGES_SQL = f"""WITH {_DEDUP},
s AS (
  SELECT site, title, category, src_order, scraped_at,
    CASE WHEN regexp_extract(price, '[0-9.]+', 0) <> ''
         THEN TRY_CAST(regexp_extract(price, '[0-9.]+', 0) AS DOUBLE) END AS p
  FROM dedup WHERE coalesce(title, '') <> '' AND coalesce(category, '') <> ''
),
q AS (
  SELECT *, lag(src_order) OVER w AS prev_src, lag(p) OVER w AS prev_p
  FROM s WHERE p IS NOT NULL
  WINDOW w AS (PARTITION BY site, title, category ORDER BY scraped_at, src_order)
)
SELECT site, title, category, prev_src AS from_src_order, src_order AS to_src_order,
  prev_p AS old_price, p AS new_price
FROM q WHERE prev_p IS NOT NULL AND prev_p <> p"""

LATE_ROWS_SQL = f"""WITH {_DEDUP},
m AS (
  SELECT src_order, batch_id, scraped_at,
    max(scraped_at) OVER (ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS ahead_max
  FROM dedup
)
SELECT src_order, batch_id, scraped_at, ahead_max,
  CAST(floor((epoch_us(ahead_max) - epoch_us(scraped_at)) / 1000000) AS BIGINT)
    AS lateness_seconds
FROM m
WHERE ahead_max IS NOT NULL
  AND floor((epoch_us(ahead_max) - epoch_us(scraped_at)) / 1000000) >= 3600"""

MOST_REPEATED_TITLES_SQL = f"""WITH {_DEDUP}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title) AS INTEGER) AS rank, title,
  count(*) AS n_rows
FROM dedup WHERE title IS NOT NULL GROUP BY title
ORDER BY n_rows DESC, title LIMIT 20"""

CROSS_SITE_PRICE_SPREAD_SQL = f"""WITH {_DEDUP},
s AS (SELECT * FROM dedup WHERE coalesce(title, '') <> '' AND coalesce(category, '') <> ''),
latest AS (
  SELECT site, title, category,
    CASE WHEN regexp_extract(price, '[0-9.]+', 0) <> ''
         THEN TRY_CAST(regexp_extract(price, '[0-9.]+', 0) AS DOUBLE) END AS p
  FROM s
  QUALIFY row_number() OVER (PARTITION BY site, title, category
                             ORDER BY scraped_at DESC, src_order DESC) = 1
)
SELECT title, category, count(*) AS n_sites, min(p) AS min_price, max(p) AS max_price,
  max(p) - min(p) AS spread
FROM latest WHERE p IS NOT NULL GROUP BY title, category HAVING count(*) >= 2"""

LISTING_FIRST_SEEN_SQL = f"""WITH {_DEDUP},
latest AS (SELECT site, max(batch_id) AS latest FROM dedup GROUP BY site),
s AS (SELECT * FROM dedup WHERE coalesce(title, '') <> '' AND coalesce(category, '') <> '')
SELECT s.site, title, category, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
  min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS n_sightings,
  max(batch_id) = max(l.latest) AS still_listed
FROM s JOIN latest l ON s.site = l.site
GROUP BY s.site, title, category"""

STOCK_TURNOVER_SQL = f"""WITH {_DEDUP},
s AS (
  SELECT site, title, category, batch_id, src_order, scraped_at,
    CASE WHEN contains(lower(availability), 'in stock') THEN true
         WHEN contains(lower(availability), 'out of stock') THEN false END AS in_stock
  FROM dedup WHERE coalesce(title, '') <> '' AND coalesce(category, '') <> ''
),
q AS (
  SELECT *, lag(in_stock) OVER (PARTITION BY site, title, category
                                ORDER BY scraped_at, src_order) AS prev_in_stock
  FROM (SELECT * FROM s WHERE in_stock IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site, title, category, batch_id
                                   ORDER BY scraped_at DESC, src_order DESC) = 1)
)
SELECT category, batch_id, count(*) AS n_compared,
  count(*) FILTER (WHERE prev_in_stock AND NOT in_stock) AS went_out,
  count(*) FILTER (WHERE NOT prev_in_stock AND in_stock) AS came_back
FROM q WHERE prev_in_stock IS NOT NULL GROUP BY category, batch_id"""

PRICE_INDEX_BY_RUN_SQL = f"""WITH {_DEDUP},
s AS (
  SELECT category, batch_id,
    CASE WHEN regexp_extract(price, '[0-9.]+', 0) <> ''
         THEN TRY_CAST(regexp_extract(price, '[0-9.]+', 0) AS DOUBLE) END AS p
  FROM dedup WHERE coalesce(title, '') <> '' AND coalesce(category, '') <> ''
),
r AS (
  SELECT category, batch_id, p,
    row_number() OVER (PARTITION BY category, batch_id ORDER BY p) AS rk,
    count(*) OVER (PARTITION BY category, batch_id) AS m
  FROM s WHERE p IS NOT NULL
),
med AS (
  SELECT category, batch_id, max(m) AS n_priced, (min(p) + max(p)) / 2 AS median_price
  FROM r WHERE rk IN ((m + 1) // 2, m // 2 + 1) GROUP BY category, batch_id
)
SELECT *, lag(median_price) OVER (PARTITION BY category ORDER BY batch_id) AS prev_median,
  median_price - lag(median_price) OVER (PARTITION BY category ORDER BY batch_id) AS change
FROM med"""

LISTING_CONCAT_SQL = """SELECT src_order, batch_id, scraped_at, site, title, price, star_rating,
  availability, category FROM raw_listings"""
