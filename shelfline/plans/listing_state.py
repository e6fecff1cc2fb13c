"""The stored current state of every listing, brought up to date by each delivery of raw listings.

The state is one row per listing, kept in buckets of the listing's key. A delivery is first
reduced to one row per listing it touches; only their buckets are read and merged. Which rows
were counted before is told by a bitmap of their ids, not by the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import listings as L
from ..session import durable_counted
from ..sources.seen_ids import SeenIds
from ..sources.upsert_table import UpsertTable
from ..streaming.listings import LISTING_STATE_SCHEMA
from .standing import bring_up_to_date

BUCKETS = 32


class ListingState:
    """The state table under one folder. One writer at a time; readers may come at any time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = UpsertTable(spark, f"{root}/state", L.LISTING_KEY, LISTING_STATE_SCHEMA, buckets=BUCKETS)
        self.seen = SeenIds(spark, f"{root}/seen")

    def current(self) -> DataFrame:
        return self.table.current()

    def update(self, raw: DataFrame) -> None:
        """Merge a delivery. The latest sighting wins whichever delivery brought it; rows brought again change nothing.

        The ids are recorded before the state of their epoch, so an interrupted update is simply repeated.
        """
        epoch = self.table.next_epoch()
        new = L.latest_listing_state(self.seen.unseen(raw, "src_order", epoch))
        self.seen.add(raw.select("src_order"), epoch)
        if epoch > 0:
            new, n_listings = durable_counted(new)
            if n_listings == 0:
                return
            touched = [r[0] for r in new.select(self.table.bucket()).distinct().collect()]
            new = L.newest_of(self.table.current(touched), new)
        self.table.write_batch(new, epoch)


def refreshed_listing_state(spark: SparkSession, tables_dir: str) -> ListingState:
    """The standing state of the raw listings in ``tables_dir``, with all their part files taken in."""
    return ListingState(spark, bring_up_to_date(
        spark, tables_dir, "raw_listings", "listing-state", lambda folder, raw: ListingState(spark, folder).update(raw)))
