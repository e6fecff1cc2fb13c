"""Jobs over the stored shop pages: links, cards, chains, quotas and crawl health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crawling
from ..operators import extraction as X
from ..operators.crawling import ParsedBodies
from ..session import checkpoint_root, intermediate_tables, run_folder
from ..sources import tables
from ..sources.snapshots import write_table


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.page_state(tables.shop_pages(spark, tables_dir))


def _index_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only index pages have a sidebar, and the latest fetch is chosen per URL, so others need no parsing."""
    pages = tables.shop_pages(spark, tables_dir)
    return X.page_state(pages.where(F.col("url").rlike(X.INDEX_URL_PATTERN)))


def category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's sidebar categories in order, with absolute listing URLs."""
    return X.category_links(_index_state(spark, tables_dir))


def link_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sidebar href with the absolute URL it resolves to."""
    return X.sidebar_links(_index_state(spark, tables_dir)).select("site", "category_pos", "href", "url")


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product card on the latest good fetch of every page."""
    return X.listing_cards(_state(spark, tables_dir))


def next_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing page's resolved next-page URL."""
    return X.next_page_links(_state(spark, tables_dir))


def pagination_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages reached from each sidebar category, with page numbers."""
    used = X.pagination_walk(_state(spark, tables_dir))
    return used.select("site", "category_pos", "category", "page_no", "url", "n_cards")


def chain_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each category's chain was walked and why it stopped."""
    return X.chain_health(_state(spark, tables_dir))


def _quota(state: DataFrame) -> DataFrame:
    links = X.category_links(state)
    used, _ = X.walk_chains(state, links)
    return X.category_quota(links, used)


def category_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the sidebar prefix of categories that meets both minimums."""
    return _quota(_state(spark, tables_dir))


def minimum_volume_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, whether its kept categories reach the minimum volume."""
    state = _state(spark, tables_dir)
    return X.volume_gate(state, _quota(state))


def site_scrape_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings scraped from the stored pages, after the quota and the volume gate.

    The gate is checked for every site before anything is written; the rows
    are then written with ``src_order`` numbering them by site, category
    position, page and card, and returned as stored.
    """
    from .etl import scrape_pages
    out = run_folder(spark, "scrape") + "/raw_listings"
    with intermediate_tables(spark):
        raw = write_table(scrape_pages(tables.shop_pages(spark, tables_dir)), out)
    return raw.select("site", "category_pos", "page_no", "card_pos", "title", "price",
                      "star_rating", "availability", "category")


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and distinct URLs per site and HTTP status."""
    return X.fetch_status_summary(tables.shop_pages(spark, tables_dir))


def orphan_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with products that no sidebar chain reaches."""
    state = _state(spark, tables_dir)
    return X.orphan_listing_pages(state, X.pagination_walk(state))


def site_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL reachable from each site's index page, with its link distance."""
    return X.site_reachability(_state(spark, tables_dir))


def next_link_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose next links go round in a circle, with the circle's length."""
    return X.next_link_cycles(X.next_page_links(_state(spark, tables_dir)))


def crawl_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each shop's fetches brought day by day. Parsed pages are kept for later runs over any table."""
    pages = tables.shop_pages(spark, tables_dir)
    kept = ParsedBodies(spark, f"{checkpoint_root(spark)}/standing/parsed-pages")
    kept.add(pages)
    return crawling.crawl_yield(pages, kept.read())


def recrawl_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URLs that must be fetched, again or for the first time, to complete the stored crawl."""
    return crawling.recrawl_plan(tables.shop_pages(spark, tables_dir), _state(spark, tables_dir))
