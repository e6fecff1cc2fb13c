"""Streams stopped half way and restarted end with the batch answers."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_connection, rows_of, tables_dir
from shelfline.operators import cleaning as C
from shelfline.operators import extraction as X
from shelfline.operators import listings as L
from shelfline.plans import stream_jobs
from shelfline.sources import tables
from shelfline.streaming import listings as ST
from shelfline.streaming.replay import replay_in_order

N_FILES = 6


def _split_raw(spark, folder):
    """The odd raw table cut into files by src_order range, redelivered copies included."""
    raw = tables.raw_listings(spark, folder)
    bounds = raw.agg(F.min("src_order"), F.max("src_order")).first()
    width = (bounds[1] - bounds[0]) // N_FILES + 1
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = []
    for i in range(N_FILES):
        lo = bounds[0] + i * width
        path = f"{staged}/part{i}"
        raw.where((F.col("src_order") >= lo) & (F.col("src_order") < lo + width)) \
            .coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _feed(spark, parts, landing, upto):
    """The first ``upto`` staged files copied into ``landing``, read as a stream."""
    for i, path in enumerate(parts[:upto]):
        for name in os.listdir(path):
            target = f"{landing}/{i:03d}-{name}"
            if name.endswith(".parquet") and not os.path.exists(target):
                shutil.copy(f"{path}/{name}", target)
                # The file source reads files in modification-time order: arrival order.
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return ST.read_raw_stream(spark, landing, files_per_batch=1)


def _two_runs(spark, run, parts):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for upto in (N_FILES // 2, N_FILES):
        run(_feed(spark, parts, landing, upto), f"{out}/table", f"{out}/checkpoint")
    return f"{out}/table"


def test_stream_parse_audit_and_state_match_batch(spark):
    folder = tables_dir("odd")
    parts = _split_raw(spark, folder)
    raw = tables.raw_listings(spark, folder)

    out = _two_runs(spark, ST.stream_listing_parse, parts)
    parsed = C.parse_listings(raw)
    expected = parsed.where(F.col("keep")).select(*ST.PARSED_STREAM_COLUMNS).toPandas()
    assert_same_rows(ST.parsed_stream_table(spark, out), expected)

    out = _two_runs(spark, ST.stream_cleaning_audit, parts)
    assert ST.audit_table(spark, out).first().asDict() == \
        C.cleaning_audit(parsed).first().asDict()

    out = _two_runs(spark, ST.stream_latest_listing_state, parts)
    expected = duck_connection(folder).sql(L.LATEST_LISTING_STATE_SQL).df()
    assert_same_rows(ST.listing_state_table(spark, out), expected)


def _assert_hourly_bounds(spark, counts, folder):
    """Every window counts all its rows that were on time, and no row twice."""
    got = {(r["category"], r["window_start"]): r["n_listings"] for r in counts.collect()}
    con = duck_connection(folder)
    bounds = con.sql("""
      WITH d AS (SELECT * FROM raw_listings
                 QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY src_order) = 1),
      m AS (SELECT *, max(scraped_at) OVER (ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING
                                           AND 1 PRECEDING) AS ahead FROM d)
      SELECT category, time_bucket(INTERVAL 1 HOUR, scraped_at) AS w, count(*) AS full_n,
        count(*) FILTER (WHERE ahead IS NULL OR scraped_at > ahead - INTERVAL 6 HOUR) AS on_time
      FROM m GROUP BY ALL""").df()
    for rec in bounds.itertuples(index=False):
        key = (rec.category, rec.w.tz_convert("UTC").tz_localize(None).to_pydatetime())
        n = got.get(key, 0)
        assert rec.on_time <= n <= rec.full_n, (key, n, rec.on_time, rec.full_n)
    assert len(got) <= len(bounds)
    return sum(got.values()), int(bounds["full_n"].sum())


def test_hourly_counts_within_lateness_bounds(spark):
    folder = tables_dir("odd")
    out = _two_runs(spark, ST.stream_hourly_listing_counts, _split_raw(spark, folder))
    _assert_hourly_bounds(spark, ST.hourly_counts_table(spark, out), folder)


def test_hourly_counts_of_hundreds_of_shuffled_files(spark):
    folder, source = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tables_dir("odd")
    tables.raw_listings(spark, source).repartition(350).write.parquet(f"{folder}/raw_listings.parquet")
    n_rows = tables.raw_listings(spark, folder).count()
    counts = stream_jobs.stream_hourly_listing_counts(spark, folder, rows_per_batch=n_rows // 5)
    counted, total = _assert_hourly_bounds(spark, counts, source)
    # Late rows were dropped, so the watermark was really at work between the batches.
    assert counted < total


def test_replay_goes_on_where_it_stopped(spark):
    raw, root = tables.raw_listings(spark, tables_dir("odd")), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen = []

    def run(stream, stop_at):
        seen.append(stream)
        if len(seen) == stop_at:
            raise InterruptedError("stopped for the test")
        ST.stream_hourly_listing_counts(stream, f"{root}/out", f"{root}/checkpoint")

    with pytest.raises(InterruptedError):
        replay_in_order(raw, "src_order", f"{root}/replay", lambda s: run(s, 3), raw.count() // 4)
    replay_in_order(raw, "src_order", f"{root}/replay", lambda s: run(s, None), raw.count() // 4)
    _assert_hourly_bounds(spark, ST.hourly_counts_table(spark, f"{root}/out"), tables_dir("odd"))


def test_stream_page_cards_match_batch(spark):
    folder = tables_dir("odd")
    pages = ST.read_page_stream(spark, f"{folder}/shop_pages.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ST.stream_page_cards(pages, f"{out}/t", f"{out}/c")
    got = ST.page_cards_table(spark, f"{out}/t")
    expected = X.listing_cards(X.page_state(tables.shop_pages(spark, folder)))
    cols = ["url", "card_pos", "title", "price", "star_rating", "availability"]
    assert rows_of(got.toPandas(), cols) == rows_of(expected.toPandas(), cols)
