"""Extraction jobs against a plain-Python crawl of the same stored pages."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pytest

from brute_pages import Crawl
from conftest import rows_of, tables_dir
from shelfline.functions.html_pages import read_page
from shelfline.operators import extraction as X
from shelfline.operators.crawling import ParsedBodies
from shelfline.plans import etl
from shelfline.plans import extraction_jobs as XJ
from shelfline.session import checkpoint_root, run_folder
from shelfline.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawl(request, spark):
    folder = tables_dir(request.param)
    urls = {(r["site"], r["href"]): r["url"] for r in XJ.link_normalize(spark, folder).collect()}
    return folder, Crawl(pd.read_parquet(f"{folder}/shop_pages.parquet"), urls)


def _same(df, expected, columns):
    got = rows_of(df.toPandas(), columns)
    want = rows_of(pd.DataFrame(expected, columns=columns), columns)
    assert got == want, (len(got), len(want), [r for r in got if r not in want][:3],
                         [r for r in want if r not in got][:3])


def test_category_links(spark, crawl):
    folder, c = crawl
    _same(XJ.category_links(spark, folder), [(s, p, n, u) for s, p, n, _, u in c.links],
          ["site", "category_pos", "category", "url"])


def test_link_normalize(spark, crawl):
    folder, c = crawl
    _same(XJ.link_normalize(spark, folder), [(s, p, h, u) for s, p, _, h, u in c.links],
          ["site", "category_pos", "href", "url"])
    assert all(r["url"].startswith(f"https://{r['site']}/catalogue/") for r in XJ.link_normalize(spark, folder).collect())


def test_listing_cards(spark, crawl):
    folder, c = crawl
    _same(XJ.listing_cards(spark, folder), c.cards(),
          ["url", "card_pos", "title", "price", "star_rating", "availability"])


def test_next_page_links(spark, crawl):
    folder, c = crawl
    expected = [(u, c.next_url(u)) for u in c.latest if c.next_url(u) is not None]
    _same(XJ.next_page_links(spark, folder), expected, ["url", "next_url"])


def test_pagination_walk(spark, crawl):
    folder, c = crawl
    _same(XJ.pagination_walk(spark, folder), c.used,
          ["site", "category_pos", "category", "page_no", "url", "n_cards"])


def test_chain_health(spark, crawl):
    folder, c = crawl
    expected = []
    for site, pos, name, _, _ in c.links:
        pages = [u for u in c.used if u[0] == site and u[1] == pos]
        expected.append((site, pos, name, len(pages), sum(p[5] for p in pages),
                         c.stops[(site, pos)]))
    _same(XJ.chain_health_report(spark, folder), expected,
          ["site", "category_pos", "category", "pages_used", "n_cards", "stop_reason"])


def test_quota_and_gate(spark, crawl):
    folder, c = crawl
    _same(XJ.category_quota(spark, folder), c.quota(),
          ["site", "category_pos", "category", "n_books", "books_before"])
    _same(XJ.minimum_volume_gate(spark, folder), c.gate(),
          ["site", "n_books", "n_categories", "passed"])


def test_site_reachability(spark, crawl):
    folder, c = crawl
    _same(XJ.site_reachability(spark, folder), c.reachability(),
          ["site", "url", "depth", "fetched", "ok"])


def test_next_link_cycles(spark, crawl):
    folder, c = crawl
    _same(XJ.next_link_cycles(spark, folder), c.cycles(), ["url", "cycle_len"])


def test_orphans(spark, crawl):
    folder, c = crawl
    used = {u[4] for u in c.used}
    expected = [(u, c.latest[u].url.split("/")[2], len(r["cards"]))
                for u, r in c.read.items() if r is not None and r["cards"] and u not in used]
    _same(XJ.orphan_listing_pages(spark, folder), expected, ["url", "site", "n_cards"])


def test_scrape_to_raw(spark, crawl):
    folder, c = crawl
    if not all(g[3] for g in c.gate()):
        with pytest.raises(Exception, match="minimum volume"):
            XJ.site_scrape_to_raw(spark, folder).collect()
        return
    kept = {(q[0], q[1]) for q in c.quota()}
    cards = {}
    for url, i, *rest in c.cards():
        cards.setdefault(url, []).append((i, *rest))
    expected = [(s, p, no, i, *rest, name) for s, p, name, no, url, _ in c.used
                if (s, p) in kept for i, *rest in cards[url]]
    _same(XJ.site_scrape_to_raw(spark, folder), expected,
          ["site", "category_pos", "page_no", "card_pos", "title", "price", "star_rating",
           "availability", "category"])


def test_reader_edge_cases():
    # Made-up markup for the test: nested lists, a card missing parts, a cut-off body.
    html = """<div class="x side_categories"><ul><li><a href="all.html">All</a><ul>
      <li><a href="../category/a_1/index.html">  Art <b> &amp; </b> Craft </a></li>
      <li><a href="catalogue/category/b_2/index.html">Bees</a></li></ul></li></ul></div>
      <article class="product_pod"><h3><a title=" T1 ">x</a></h3>
        <p class="star-rating">no word</p></article>
      <article class="product_pod"><p class="star-rating Two"></p>
        <p class="price_color">Â£12.50</p><p class="instock availability">
          In stock </p><h3><a title="T2">y</a></h3>
      <ul><li class="next"><a href="page-2.html">next</a>"""
    page = read_page(html)
    assert [(l["text"], l["href"]) for l in page["links"]] == [
        ("Art&Craft", "../category/a_1/index.html"),
        ("Bees", "catalogue/category/b_2/index.html")]
    assert page["cards"] == [
        {"title": "T1", "price": None, "star_rating": None, "availability": None},
        {"title": "T2", "price": "Â£12.50", "star_rating": "Two",
         "availability": "In stock"}]
    assert page["next_href"] == "page-2.html"
    assert read_page(None) == {"links": [], "cards": [], "next_href": None}


def test_reader_survives_other_web_pages():
    pages = pd.read_parquet(f"{tables_dir('sf0.01')}/pages.parquet", columns=["html"])
    for html in pages["html"]:
        page = read_page(html)
        assert isinstance(page["links"], list) and isinstance(page["cards"], list)
    assert len(pages) > 0


def test_crawl_yield_and_kept_pages(spark, crawl):
    folder, _ = crawl
    pages = pd.read_parquet(f"{folder}/shop_pages.parquet").sort_values(["fetched_at", "page_id"])
    days, last_body, seen = {}, {}, {}
    for r in pages.itertuples(index=False):
        site = r.url.split("/")[2]
        day = days.setdefault((site, r.fetched_at.date()), [0, 0, 0, 0])
        day[0] += 1
        if r.status == 200 and r.html is not None:
            day[1] += 1
            day[2] += last_body.get(r.url) == r.html
            last_body[r.url] = r.html
            new = {c["title"] for c in read_page(r.html)["cards"]} - {None} - seen.setdefault(site, set())
            day[3] += len(new)
            seen[site] |= new
    _same(XJ.crawl_yield(spark, folder), [(*key, *counts) for key, counts in days.items()],
          ["site", "day", "n_fetches", "n_good", "n_unchanged", "n_new_titles"])
    kept = ParsedBodies(spark, f"{checkpoint_root(spark)}/standing/parsed-pages")
    assert kept.read().count() == kept.read().select("body").distinct().count() > 0
    assert kept.add(tables.shop_pages(spark, folder)) == 0


def test_recrawl_plan(spark, crawl):
    folder, c = crawl
    pages = pd.read_parquet(f"{folder}/shop_pages.parquet")
    n_fetches = pages["url"].value_counts()
    expected = []
    for url in c.fetched | {link[4] for link in c.links} | {c.next_url(u) for u in c.latest} - {None}:
        rec = c.latest.get(url)
        if rec is None:
            expected.append((url, url.split("/")[2], "never_fetched", None, None, 0))
        elif rec.status != 200 or rec.html is None or "</html>" not in rec.html.lower():
            reason = "truncated" if rec.status == 200 and rec.html is not None else "failed"
            status = None if pd.isna(rec.status) else int(rec.status)
            expected.append((url, url.split("/")[2], reason, status, rec.fetched_at, int(n_fetches[url])))
    got = {tuple(r[:4]) + (r[5],) for r in XJ.recrawl_plan(spark, folder).collect()}
    assert got == {e[:4] + (e[5],) for e in expected}


def test_a_worker_holds_few_parsed_pages_at_once(monkeypatch):
    read = []
    monkeypatch.setattr(X, "read_page", lambda html: read.append(html) or read_page(html))
    n = 3 * X.PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"page_id": range(n), "html": [f"<li class=next><a href=p{i}>next</a>" for i in range(n)]})
    ids = []
    for part in X._parse_batches(iter([batch])):
        assert part.num_rows <= X.PAGES_AT_ONCE and len(read) == len(ids) + part.num_rows
        ids += part["page_id"].to_pylist()
        assert part["next_href"].to_pylist() == [f"p{i}" for i in ids[-part.num_rows:]]
    assert ids == list(range(n))



@pytest.fixture(scope="module")
def long_pages(spark, tmp_path_factory):
    """A made-up shop whose pages are 400 KB long: an index of three categories, the first with 38 pages."""
    cards = "".join(f"<article class=product_pod><h3><a title='Book {i}'></a></h3><p class=price_color>£{i}.50</p>"
                    "<p class='star-rating Two'></p><p class='instock availability'>In stock</p></article>" for i in range(1, 26))
    links = "".join(f"<li><a href=catalogue/{c}1.html>{c}</a></li>" for c in "abc")
    html = {"index.html": f"<div class=side_categories><ul><li><ul>{links}</ul></li></ul></div>",
            "catalogue/b1.html": cards, "catalogue/c1.html": cards, "catalogue/a38.html": cards}
    html |= {f"catalogue/a{i}.html": f"{cards}<li class=next><a href=a{i + 1}.html>next</a></li>" for i in range(1, 38)}
    folder = str(tmp_path_factory.mktemp("long_pages"))
    pages = spark.createDataFrame([(i, f"https://shop.example/{u}", h) for i, (u, h) in enumerate(html.items())],
                                  "page_id long, url string, html string")
    (pages.selectExpr("page_id", "url", "200 AS status", "timestamp_seconds(page_id) AS fetched_at",
                      "concat(html, '<!--', repeat('x', 400000), '-->') AS html")
     .coalesce(1).write.parquet(tables.table_path(folder, "shop_pages")))
    return folder


def pages_run(spark, folder):
    """The whole run from stored pages, where no snapshot was saved before."""
    out = run_folder(spark, "pages-run")
    return etl.run_from_saved_or_pages(spark, tables.shop_pages(spark, folder), f"{out}/saved", out, True)


@pytest.mark.parametrize("job, n_rows", [
    (XJ.site_scrape_to_raw, 40 * 25),
    (XJ.orphan_listing_pages, 0),
    (XJ.next_page_links, 37),
    (XJ.site_reachability, 41),
    (XJ.category_quota, 3),
    (XJ.next_link_cycles, 0),
    (XJ.listing_cards, 40 * 25),
    (pages_run, 1),
    (XJ.recrawl_plan, 41),
])
def test_workers_are_handed_few_page_bodies_at_once(spark, monkeypatch, long_pages, job, n_rows):
    parse = X._parse_batches

    def checked(batches):
        for batch in batches:
            assert batch.nbytes < 2_000_000
            yield from parse([batch])

    monkeypatch.setattr(X, "_parse_batches", checked)
    assert job(spark, long_pages).count() == n_rows
