"""Extraction from stored shop pages: sidebar links, page chains, cards, quotas.

Plan shape:

* The latest fetch of each URL is chosen from fetch metadata alone
  (url, page_id, fetched_at, status), so page bodies are never shuffled.
* Every status-200 body is parsed once where it was read, in
  ``mapInArrow``, into a small record (links, cards, next href). Joining
  those records to the latest fetches by ``page_id`` gives the page state
  table, which is checkpointed because every later step reads it.
* Chains, reachability and cycles are computed over that small state table
  by pointer jumping (``walks.py``): a logarithmic number of joins in the
  longest chain, however many pages a chain holds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.html_pages import read_page
from ..functions.parsing import host_of
from ..session import durable, small_python_batches
from . import walks as W
from .joins import join_dimension

# Minimums a site's kept categories must reach.
MIN_CATEGORIES = 3
MIN_BOOKS = 60

# Relative prefixes removed from sidebar hrefs, in this order, and the path
# every category listing lives under.
HREF_UP_PREFIXES = ("../../../", "../../", "../")
CATALOGUE_PREFIX = "catalogue/"

INDEX_URL_PATTERN = r"^https://[^/]+/index\.html$"

LINK_TYPE = T.StructType([T.StructField("href", T.StringType()),
                          T.StructField("text", T.StringType())])
CARD_TYPE = T.StructType([T.StructField(n, T.StringType())
                          for n in ("title", "price", "star_rating", "availability")])
PARSED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("links", T.ArrayType(LINK_TYPE)),
    T.StructField("cards", T.ArrayType(CARD_TYPE)),
    T.StructField("next_href", T.StringType()),
])

# Parsed pages take many times their stored size as Python objects, so a worker holds only this many at once.
PAGES_AT_ONCE = 64

_PARSED_PAGE = pa.schema([
    ("page_id", pa.int64()),
    ("links", pa.list_(pa.struct([(n, pa.string()) for n in LINK_TYPE.names]))),
    ("cards", pa.list_(pa.struct([(n, pa.string()) for n in CARD_TYPE.names]))),
    ("next_href", pa.string()),
])


def _parse_batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE).to_pylist()
            yield pa.RecordBatch.from_pylist([{"page_id": p["page_id"], **read_page(p["html"])} for p in pages],
                                             schema=_PARSED_PAGE)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Links, cards and next href of every status-200 fetch with a body.

    Parsing is CPU-bound Python, so it runs where the bodies are read. Only
    when the scan yields fewer splits than the cluster has cores (a small,
    unsplittable file) are the bodies spread round-robin first. Write the
    result inside ``small_python_batches``, so that workers hold few bodies.
    """
    bodies = pages.where((F.col("status") == 200) & F.col("html").isNotNull()) \
        .select("page_id", "html")
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if bodies.rdd.getNumPartitions() < cores:
        bodies = bodies.repartition(cores)
    return bodies.mapInArrow(_parse_batches, PARSED_PAGE_SCHEMA)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per URL, its latest fetch: greatest fetched_at, ties to the greater page_id."""
    latest = F.max_by(F.struct("page_id", "status", "fetched_at"),
                      F.struct("fetched_at", "page_id"))
    return (pages.select("url", "page_id", "status", "fetched_at")
            .groupBy("url").agg(latest.alias("f"))
            .select("url", "f.page_id", "f.status", "f.fetched_at"))


def page_state(pages: DataFrame) -> DataFrame:
    """One row per fetched URL describing its latest fetch, checkpointed.

    Columns: url, site, page_id, status, ok (status 200 with a body), links,
    cards, n_cards, next_href, next_url.
    """
    parsed = parse_pages(pages)
    state = latest_fetches(pages).join(parsed, "page_id", "left")
    directory = F.regexp_replace(F.col("url"), "[^/]*$", "")
    state = state.select(
        "url", host_of(F.col("url")).alias("site"), "page_id", "status",
        F.coalesce((F.col("status") == 200) & F.col("cards").isNotNull(), F.lit(False))
        .alias("ok"),
        "links", "cards", F.coalesce(F.size("cards"), F.lit(0)).alias("n_cards"),
        "next_href",
        F.when(F.col("next_href").isNotNull(), F.concat(directory, F.col("next_href")))
        .alias("next_url"))
    with small_python_batches(pages.sparkSession):
        return durable(state)


def normalize_href(href, site):
    """Absolute category URL of a sidebar href on ``site``."""
    h = href
    for prefix in HREF_UP_PREFIXES:
        h = F.replace(h, F.lit(prefix), F.lit(""))
    h = F.when(h.startswith(CATALOGUE_PREFIX), h).otherwise(F.concat(F.lit(CATALOGUE_PREFIX), h))
    return F.concat(F.lit("https://"), site, F.lit("/"), h)


def sidebar_links(state: DataFrame) -> DataFrame:
    """Every sidebar link of every usable index page: site, category_pos, category, href, url."""
    index = state.where(F.col("url").rlike(INDEX_URL_PATTERN) & F.col("ok"))
    exploded = index.select("site", F.posexplode("links").alias("pos", "link"))
    return exploded.select(
        "site", (F.col("pos") + 1).cast("int").alias("category_pos"),
        F.col("link.text").alias("category"), F.col("link.href").alias("href"),
        normalize_href(F.col("link.href"), F.col("site")).alias("url"))


def category_links(state: DataFrame) -> DataFrame:
    """Sidebar categories of every site, in sidebar order, with absolute listing URLs."""
    return sidebar_links(state).select("site", "category_pos", "category", "url")


def next_page_links(state: DataFrame) -> DataFrame:
    """Each usable page's next link, resolved against the page's own directory."""
    return state.where(F.col("ok") & F.col("next_url").isNotNull()).select("url", "next_url")


def listing_cards(state: DataFrame) -> DataFrame:
    """Every product card of every usable page, numbered in document order."""
    exploded = state.where(F.col("ok")).select("url", F.posexplode("cards").alias("pos", "card"))
    return exploded.select("url", (F.col("pos") + 1).cast("int").alias("card_pos"),
                           "card.title", "card.price", "card.star_rating", "card.availability")


CHAIN_KEY = ["site", "category_pos"]


def walk_chains(state: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow next links from every sidebar category's first page.

    Returns ``(used, stops)``. ``used`` has one row per used page: site,
    category_pos, category, page_no, url, n_cards. ``stops`` has one row per
    chain: site, category_pos and why its walk ended ('no_next', 'missing',
    'bad_status', 'no_cards' or 'cycle'). A page is used when its latest fetch
    is status 200 with at least one card and it was not already used in the
    same chain; the walk runs over usable pages only, with pointer jumping.
    """
    usable = state.where(F.col("ok") & (F.col("n_cards") > 0))
    targets = usable.select(F.col("url").alias("v"))
    succ = usable.select(F.col("url").alias("u"), F.col("next_url").alias("v")) \
        .join(targets, "v", "left_semi")
    tables = W.jump_tables(succ)
    starts = links.join(usable.select(F.col("url")), "url", "left_semi") \
        .select(F.col("url").alias("s"))
    visits, ends = W.walks(tables, starts)
    cards = state.select(F.col("url").alias("node"), "n_cards")
    # Every page of a walk carries its start, so a join keyed on the start
    # would put a long chain in one task; the sidebar side is broadcast instead.
    used = (join_dimension(visits, links, visits["s"] == links["url"])
            .join(cards, "node")
            .select(*CHAIN_KEY, "category", (F.col("dist") + 1).cast("int").alias("page_no"),
                    F.col("node").alias("url"), F.col("n_cards").cast("int").alias("n_cards")))
    # Why each walk ended: at its first page, at the page after its last, or on a cycle.
    info = state.select("url", "status", "next_url")
    after = (ends.join(info, ends["last"] == info["url"], "left")
             .select("s", "cycle", F.col("next_url").alias("_after")))
    at = info.select(F.col("url").alias("_at"), F.lit(True).alias("_fetched"),
                     F.col("status").alias("_status"))
    walked = (links.join(after, links["url"] == after["s"], "left")
              .join(at, F.coalesce(F.col("_after"), F.col("url")) == F.col("_at"), "left"))
    unusable = (F.when(F.col("_fetched").isNull(), F.lit("missing"))
                .when(F.col("_status").isNull() | (F.col("_status") != 200), F.lit("bad_status"))
                .otherwise(F.lit("no_cards")))
    # A chain whose first page is unusable has no walk; the others end on a
    # cycle, at a page without next link, or before an unusable next page.
    stop = (F.when(F.col("s").isNull(), unusable)
            .when(F.col("cycle"), F.lit("cycle"))
            .when(F.col("_after").isNull(), F.lit("no_next"))
            .otherwise(unusable))
    stops = walked.select(*CHAIN_KEY, stop.alias("stop_reason"))
    return used, stops


def pagination_walk(state: DataFrame) -> DataFrame:
    """Every listing page reached from a sidebar category, with its page number."""
    used, _ = walk_chains(state, category_links(state))
    return used


def chain_health(state: DataFrame) -> DataFrame:
    """Per sidebar category: pages used, cards on them and why the walk stopped."""
    links = category_links(state)
    used, stops = walk_chains(state, links)
    per_chain = used.groupBy(*CHAIN_KEY).agg(F.count(F.lit(1)).cast("int").alias("pages_used"),
                                             F.sum("n_cards").cast("long").alias("n_cards"))
    return (links.join(per_chain, CHAIN_KEY, "left").join(stops, CHAIN_KEY, "left")
            .select(*CHAIN_KEY, "category",
                    F.coalesce("pages_used", F.lit(0)).alias("pages_used"),
                    F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"), "stop_reason"))


def category_quota(links: DataFrame, used: DataFrame, min_categories: int = MIN_CATEGORIES,
                   min_books: int = MIN_BOOKS) -> DataFrame:
    """Per site, the shortest sidebar prefix of whole categories meeting both minimums.

    A category is kept when its position is within ``min_categories`` or the
    books of all earlier categories are still fewer than ``min_books``. The
    window runs per site over its sidebar, which is short.
    """
    books = used.groupBy(*CHAIN_KEY).agg(F.sum("n_cards").alias("n_books"))
    counted = links.join(books, CHAIN_KEY, "left").withColumn(
        "n_books", F.coalesce(F.col("n_books"), F.lit(0)).cast("long"))
    earlier = Window.partitionBy("site").orderBy("category_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    with_before = counted.withColumn(
        "books_before", F.coalesce(F.sum("n_books").over(earlier), F.lit(0)).cast("long"))
    return (with_before.where((F.col("category_pos") <= min_categories)
                              | (F.col("books_before") < min_books))
            .select("site", "category_pos", "category", "n_books", "books_before"))


def volume_gate(state: DataFrame, quota: DataFrame, min_categories: int = MIN_CATEGORIES,
                min_books: int = MIN_BOOKS) -> DataFrame:
    """Per site with a usable index page: kept books and categories and whether both suffice."""
    sites = (state.where(F.col("url").rlike(INDEX_URL_PATTERN) & F.col("ok"))
             .select("site").distinct())
    totals = quota.groupBy("site").agg(F.sum("n_books").alias("n_books"),
                                       F.count(F.lit(1)).alias("n_categories"))
    gate = sites.join(totals, "site", "left").select(
        "site", F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"),
        F.coalesce("n_categories", F.lit(0)).cast("long").alias("n_categories"))
    return gate.withColumn("passed", (F.col("n_books") >= min_books)
                           & (F.col("n_categories") >= min_categories))


class VolumeGateError(RuntimeError):
    """A site's kept categories do not reach the minimum volume."""


def require_gate(gate: DataFrame) -> None:
    """Raise if any site fails the gate, naming every failing site with its counts."""
    failed = gate.where(~F.col("passed")).orderBy("site").collect()
    if failed:
        detail = "; ".join(f"{r['site']}: {r['n_books']} books across {r['n_categories']} "
                           f"categories" for r in failed)
        raise VolumeGateError(f"minimum volume not reached by {len(failed)} site(s): {detail}")


def scraped_rows(state: DataFrame, used: DataFrame, quota: DataFrame) -> DataFrame:
    """Cards of the walked pages of kept categories, as raw listing text."""
    cards = listing_cards(state)
    kept = quota.select(*CHAIN_KEY)
    # All pages of a chain share its key; broadcasting the kept categories
    # keeps a long chain from being shuffled into one task.
    pages = join_dimension(used, kept, CHAIN_KEY, "left_semi")
    return (pages.join(cards, "url")
            .select("site", "category_pos", "page_no", "card_pos", "title", "price",
                    "star_rating", "availability", "category"))


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Fetches and distinct URLs per site and HTTP status (null status is its own group)."""
    return (pages.select(host_of(F.col("url")).alias("site"), "status", "url")
            .groupBy("site", "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("url").alias("urls")))


def orphan_listing_pages(state: DataFrame, used: DataFrame) -> DataFrame:
    """Usable pages with cards that no sidebar chain reaches."""
    candidates = state.where(F.col("ok") & (F.col("n_cards") > 0))
    reached = used.select("url").distinct()
    return (candidates.join(reached, "url", "left_anti")
            .select("url", "site", F.col("n_cards").cast("int").alias("n_cards")))


def site_reachability(state: DataFrame) -> DataFrame:
    """URLs reachable from each site's index page via sidebar and next links, with depth.

    Only status-200 pages have outgoing links, and every page has at most one
    next link, so beyond the index the links form a functional graph. Each page holds
    the fewest links known to reach it, and hands that on 1, 2, 4, ... pages ahead;
    after the last jump every page holds the least. No step has more rows than pages
    and jumps, however many sidebar links lead into one long chain.
    """
    index_urls = state.where(F.col("url").rlike(INDEX_URL_PATTERN)).select("site", "url")
    found = (index_urls.withColumn("depth", F.lit(0).cast("long"))
             .unionByName(sidebar_links(state).select("site", "url", F.lit(1).cast("long").alias("depth"))))
    succ = state.where((F.col("status") == 200) & F.col("next_url").isNotNull()) \
        .select(F.col("url").alias("u"), F.col("next_url").alias("v"))
    reached = durable(found.groupBy("site", "url").agg(F.min("depth").alias("depth")))
    for k, jump in enumerate(W.jump_tables(succ).levels):
        ahead = reached.join(jump, F.col("url") == F.col("u")).select(
            "site", F.col("v").alias("url"), (F.col("depth") + (1 << k)).alias("depth"))
        reached = durable(reached.unionByName(ahead).groupBy("site", "url").agg(F.min("depth").alias("depth")))
    status = state.select("url", F.lit(True).alias("fetched"),
                          (F.col("status") == 200).alias("ok_status"))
    return (reached.join(status, "url", "left")
            .select("site", "url", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("fetched", F.lit(False)).alias("fetched"),
                    F.coalesce("ok_status", F.lit(False)).alias("ok")))


def next_link_cycles(edges: DataFrame) -> DataFrame:
    """URLs lying on a directed cycle of next links, with the cycle's length."""
    succ = edges.select(F.col("url").alias("u"), F.col("next_url").alias("v"))
    lengths = W.cycle_lengths(W.jump_tables(succ))
    if lengths is None:
        return edges.sparkSession.createDataFrame([], "url string, cycle_len int")
    return lengths.select(F.col("u").alias("url"), "cycle_len")
