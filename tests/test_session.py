"""Intermediate tables: how they leave the session's settings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from shelfline.session import SHUFFLE_CLEANUP_KEY, durable, shuffles_removed


def test_shuffle_cleanup_ends_with_the_last_write(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with shuffles_removed(spark):
        with ThreadPoolExecutor(3) as pool:
            stored = list(pool.map(lambda n: durable(spark.range(n).repartition("id")), [5, 6, 7]))
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == before
    assert [df.count() for df in stored] == [5, 6, 7]
