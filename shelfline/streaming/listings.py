"""Structured Streaming jobs over arriving raw listings and fetched shop pages.

Redelivered listings repeat their ``src_order`` at any later time, so exact
de-duplication keeps every seen ``src_order`` in the state store (use the
RocksDB state store provider for large state; ``build_session`` sets it).
Where a lateness bound is part of the job (hourly counts), the watermark
bounds the state instead.

Each job writes through ``foreachBatch`` with writes keyed by the batch's
epoch id, so a batch replayed after a restart overwrites its own earlier
attempt: the checkpoint plus idempotent writes give exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import is_missing_text
from ..operators import cleaning as C
from ..operators import extraction as X
from ..session import small_python_batches
from ..sources.tables import RAW_LISTINGS_DDL, SHOP_PAGES_DDL, path_exists, read_or_empty
from ..sources.upsert_table import UpsertTable

LATE_TOLERANCE = "6 hours"
WINDOW = "1 hour"
FILES_PER_BATCH = 100


def _read_stream(spark: SparkSession, path: str, ddl: str, files_per_batch: int) -> DataFrame:
    """The table at ``path``, a folder of part files or a single file, as a stream of its files."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no stream source at {path}")
    # A pattern reads a single file too, which a plain stream path does not.
    path = path.rstrip("/")
    return (spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def read_raw_stream(spark: SparkSession, path: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw listing files under ``path`` as a stream, oldest files first."""
    return _read_stream(spark, path, RAW_LISTINGS_DDL, files_per_batch)


def read_page_stream(spark: SparkSession, path: str,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Shop page fetch files under ``path`` as a stream."""
    return _read_stream(spark, path, SHOP_PAGES_DDL, files_per_batch)


def _run(query_builder, checkpoint: str) -> None:
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


PARSED_STREAM_COLUMNS = ["src_order", "batch_id", "scraped_at", "title", "category",
                         "price_gbp", "rating", "in_stock"]


def stream_listing_parse(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Append parsed, usable listings to ``out/kept`` and dropped ones to ``out/dropped``.

    No imputation happens here: medians over rows not yet seen are unknown,
    so failed prices and ratings stay null.
    """
    parsed = C.parse_fields(raw.dropDuplicates(["src_order"]))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("keep")).select(*PARSED_STREAM_COLUMNS) \
            .write.mode("overwrite").parquet(f"{out}/kept/epoch={epoch_id}")
        batch.where(~F.col("keep")).select("src_order", "title", "category", "availability") \
            .write.mode("overwrite").parquet(f"{out}/dropped/epoch={epoch_id}")
        batch.unpersist()

    _run(parsed.writeStream.foreachBatch(write), checkpoint)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended by epoch under ``path`` (empty when nothing was written)."""
    return read_or_empty(spark, path, schema).select(*schema.fieldNames())


PARSED_STREAM_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()), T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("price_gbp", T.DoubleType()),
    T.StructField("rating", T.IntegerType()), T.StructField("in_stock", T.BooleanType())])


def parsed_stream_table(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/kept", PARSED_STREAM_SCHEMA)


def stream_cleaning_audit(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Keep ``out`` holding the running cleaning outcome counts (one row)."""
    parsed = C.parse_fields(raw.dropDuplicates(["src_order"]))
    counts = C.cleaning_audit(parsed)
    audit = UpsertTable(raw.sparkSession, out, ["k"], _audit_schema())

    def write(batch: DataFrame, epoch_id: int) -> None:
        audit.write_batch(batch.withColumn("k", F.lit(0)), epoch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def _audit_schema() -> T.StructType:
    return T.StructType([T.StructField("k", T.IntegerType())] + [
        T.StructField(c, T.LongType()) for c in
        ("price_failures", "rating_failures", "availability_failures", "dropped", "kept")])


def audit_table(spark: SparkSession, out: str) -> DataFrame:
    return UpsertTable(spark, out, ["k"], _audit_schema()).current().drop("k")


LISTING_STATE_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("src_order", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()), T.StructField("price", T.StringType()),
    T.StructField("star_rating", T.StringType()), T.StructField("availability", T.StringType()),
    T.StructField("n_sightings", T.LongType())])


def stream_latest_listing_state(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Upsert each listing's latest sighting and sighting count into ``out``.

    The aggregation state holds one row per listing; a late row replaces it
    only when its (scraped_at, src_order) is greater.
    """
    sightings = raw.dropDuplicates(["src_order"]).where(
        ~is_missing_text(F.col("title")) & ~is_missing_text(F.col("category")))
    latest = F.max(F.struct("scraped_at", "src_order", "price", "star_rating", "availability"))
    state = (sightings.groupBy("site", "title", "category")
             .agg(latest.alias("s"), F.count(F.lit(1)).alias("n_sightings"))
             .select("site", "title", "category", "s.src_order", "s.scraped_at", "s.price",
                     "s.star_rating", "s.availability", "n_sightings"))
    table = UpsertTable(raw.sparkSession, out, ["site", "title", "category"],
                        LISTING_STATE_SCHEMA)
    _run(state.writeStream.outputMode("update").foreachBatch(table.write_batch), checkpoint)


def listing_state_table(spark: SparkSession, out: str) -> DataFrame:
    return UpsertTable(spark, out, ["site", "title", "category"], LISTING_STATE_SCHEMA).current()


HOURLY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_listings", T.LongType())])


def stream_hourly_listing_counts(raw: DataFrame, out: str, checkpoint: str,
                                 lateness: str = LATE_TOLERANCE) -> None:
    """Listings per category and hourly event-time window, rows up to ``lateness`` late.

    The watermark bounds both the de-duplication state and the window state;
    a redelivered copy whose state has expired is older than the watermark and
    is dropped by the window aggregation, so it is never counted twice.
    """
    timed = raw.withWatermark("scraped_at", lateness) \
        .dropDuplicatesWithinWatermark(["src_order"])
    counts = (timed.groupBy("category", F.window("scraped_at", WINDOW))
              .agg(F.count(F.lit(1)).alias("n_listings"))
              .select("category", F.col("window.start").alias("window_start"), "n_listings"))
    table = UpsertTable(raw.sparkSession, out, ["category", "window_start"], HOURLY_SCHEMA)
    _run(counts.writeStream.outputMode("update").foreachBatch(table.write_batch), checkpoint)


def hourly_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return UpsertTable(spark, out, ["category", "window_start"], HOURLY_SCHEMA).current()


PAGE_CARDS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField("status", T.IntegerType()),
    T.StructField("cards", T.ArrayType(X.CARD_TYPE))])


def _parse_fetch_batches(batches):
    import pandas as pd
    from ..functions.html_pages import read_page
    for fetched in batches:
        for start in range(0, len(fetched), X.PAGES_AT_ONCE):
            pdf = fetched[start:start + X.PAGES_AT_ONCE]
            good = (pdf["status"] == 200) & pdf["html"].notna()
            cards = [read_page(h)["cards"] if ok else None for h, ok in zip(pdf["html"], good)]
            yield pd.DataFrame({"url": pdf["url"], "fetched_at": pdf["fetched_at"],
                                "page_id": pdf["page_id"], "status": pdf["status"],
                                "cards": pd.Series(cards, pdf.index, object)})


def stream_page_cards(pages: DataFrame, out: str, checkpoint: str) -> None:
    """Keep, per URL, the cards of its latest fetch as fetches arrive."""
    parsed = pages.mapInPandas(_parse_fetch_batches, PAGE_CARDS_SCHEMA)
    latest = F.max_by(F.struct("fetched_at", "page_id", "status", "cards"),
                      F.struct("fetched_at", "page_id"))
    state = (parsed.groupBy("url").agg(latest.alias("f"))
             .select("url", "f.fetched_at", "f.page_id", "f.status", "f.cards"))
    table = UpsertTable(pages.sparkSession, out, ["url"], PAGE_CARDS_SCHEMA)
    with small_python_batches(pages.sparkSession):
        _run(state.writeStream.outputMode("update").foreachBatch(table.write_batch), checkpoint)


def page_cards_table(spark: SparkSession, out: str) -> DataFrame:
    current = UpsertTable(spark, out, ["url"], PAGE_CARDS_SCHEMA).current()
    exploded = current.where(F.col("status") == 200).select(
        "url", F.posexplode("cards").alias("pos", "card"))
    return exploded.select("url", (F.col("pos") + 1).cast("int").alias("card_pos"),
                           "card.title", "card.price", "card.star_rating", "card.availability")
