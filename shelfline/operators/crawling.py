"""What crawling brought and what it still has to fetch, from the stored page fetches.

Parsing a page is by far the dearest step, and most fetches bring a body that was seen
before. Parsed bodies are therefore kept under their SHA-256, whatever URL or table
they came from, and only bodies with a new digest are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import host_of
from ..session import durable_counted, small_python_batches
from ..sources.tables import read_or_empty
from . import extraction as X
from .joins import join_dimension
from .ordered import with_previous

PARSED_BODY_SCHEMA = T.StructType([T.StructField("body", T.StringType()), *X.PARSED_PAGE_SCHEMA.fields[1:]])


class ParsedBodies:
    """Links, cards and next href by the digest of the page they were read from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.root, PARSED_BODY_SCHEMA)

    def add(self, pages: DataFrame) -> int:
        """Parse the bodies not kept yet, each once; returns how many there were. Bodies are never shuffled to tell."""
        good = with_body_digest(pages).where(F.col("body").isNotNull())
        first = good.groupBy("body").agg(F.min("page_id").alias("page_id"))
        new, n_new = durable_counted(first.join(self.read().select("body"), "body", "left_anti"))
        if n_new:
            parsed = X.parse_pages(join_dimension(pages, new.select("page_id"), "page_id", "left_semi"))
            with small_python_batches(self.spark):
                (join_dimension(parsed, new, "page_id").select(*PARSED_BODY_SCHEMA.fieldNames())
                 .write.mode("append").parquet(self.root))
        return n_new


def with_body_digest(pages: DataFrame) -> DataFrame:
    """Fetch metadata with ``body``, the digest of what a good fetch brought (null for others)."""
    return pages.select("page_id", "url", "status", "fetched_at",
                        F.when(F.col("status") == 200, F.sha2("html", 256)).alias("body"))


def crawl_yield(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per site and day: fetches, good ones, those that brought nothing new, and titles never seen there before."""
    fetches = with_body_digest(pages).withColumn("site", host_of(F.col("url"))).withColumn("day", F.to_date("fetched_at"))
    good = fetches.where(F.col("body").isNotNull()).select("site", "day", "url", "fetched_at", "page_id", "body")
    again = with_previous(good, [F.col("url").asc(), F.col("fetched_at").asc(), F.col("page_id").asc()], ["url", "body"])
    unchanged = (again.where((F.col("prev_url") == F.col("url")) & (F.col("prev_body") == F.col("body")))
                 .groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_unchanged")))
    titles = parsed.select("body", F.explode(F.array_distinct("cards.title")).alias("title")).where("title IS NOT NULL")
    first_shown = good.groupBy("site", "body").agg(F.min("day").alias("day"))
    new_titles = (first_shown.join(titles, "body").groupBy("site", "title").agg(F.min("day").alias("day"))
                  .groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_new_titles")))
    days = fetches.groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_fetches"), F.count("body").alias("n_good"))
    return (days.join(unchanged, ["site", "day"], "left").join(new_titles, ["site", "day"], "left")
            .select("site", "day", "n_fetches", "n_good", F.coalesce("n_unchanged", F.lit(0)).alias("n_unchanged"),
                    F.coalesce("n_new_titles", F.lit(0)).alias("n_new_titles")))


def recrawl_plan(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Every known URL whose latest fetch is missing, failed or cut off before the page's end, with the reason."""
    latest = F.max_by(F.struct("status", "fetched_at", F.col("html").isNotNull().alias("has_body"),
                               F.lower("html").contains("</html>").alias("complete")), F.struct("fetched_at", "page_id"))
    fetched = pages.groupBy("url").agg(latest.alias("last"), F.count(F.lit(1)).alias("n_fetches"))
    linked = X.category_links(state).select("url").union(X.next_page_links(state).select("next_url")).distinct()
    good = (F.col("last.status") == 200) & F.col("last.has_body")
    reason = (F.when(F.col("last").isNull(), "never_fetched").when(~F.coalesce(good, F.lit(False)), "failed")
              .when(~F.col("last.complete"), "truncated"))
    return (fetched.join(linked, "url", "full").withColumn("reason", reason).where("reason IS NOT NULL")
            .select("url", host_of(F.col("url")).alias("site"), "reason", "last.status",
                    F.col("last.fetched_at").alias("last_fetched_at"), F.coalesce("n_fetches", F.lit(0)).alias("n_fetches")))
