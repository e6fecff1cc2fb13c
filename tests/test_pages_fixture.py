"""Quotas, the volume gate and chain endings on small shop sites built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfline.operators import extraction as X
from shelfline.plans import etl
from shelfline.sources.tables import SHOP_PAGES_DDL

# Everything below is made up for the test: hosts, titles and markup.
CARD = """<article class="product_pod"><p class="star-rating Two"></p>
<h3><a href="x.html" title="Book {n}">Book</a></h3><p class="price_color">£{n}.50</p>
<p class="instock availability"> In stock </p></article>"""


def _listing(cards: int, next_href: str | None, start: int = 0) -> str:
    body = "".join(CARD.format(n=start + i) for i in range(cards))
    pager = f'<ul><li class="next"><a href="{next_href}">next</a></li></ul>' if next_href else ""
    return f"<html><body><ol>{body}</ol>{pager}</body></html>"


def _index(names: list[str]) -> str:
    items = "".join(f'<li><a href="catalogue/category/books/{n}/index.html"> {n} </a></li>'
                    for n in names)
    return ('<div class="side_categories"><ul><li><a href="all.html">All</a>'
            f"<ul>{items}</ul></li></ul></div>")


def _site_pages(host: str, books: list[int]) -> list[tuple]:
    """A site whose sidebar categories hold the given numbers of books, 20 per page."""
    names = [f"c{i}" for i in range(len(books))]
    rows = [(f"https://{host}/index.html", 200, _index(names))]
    for name, n in zip(names, books):
        base = f"https://{host}/catalogue/category/books/{name}/"
        pages = max(1, -(-n // 20))
        for p in range(pages):
            url = base + ("index.html" if p == 0 else f"page-{p + 1}.html")
            cards = min(20, n - 20 * p)
            nxt = f"page-{p + 2}.html" if p + 1 < pages else None
            rows.append((url, 200, _listing(cards, nxt, start=20 * p)))
    return rows


def _frame(spark, rows):
    base = dt.datetime(2026, 3, 1)
    full = [(i, url, status, base + dt.timedelta(seconds=i), html)
            for i, (url, status, html) in enumerate(rows)]
    return spark.createDataFrame(full, SHOP_PAGES_DDL)


QUOTAS = {
    "a.example": ([11, 32, 26, 5], 3, 69, True),
    "b.example": ([10, 10, 10, 30, 5], 4, 60, True),
    "c.example": ([100, 0, 0, 7], 3, 100, True),
    "d.example": ([10, 10, 10], 3, 30, False),
    "e.example": ([50, 50], 2, 100, False),
}


@pytest.fixture(scope="module")
def quota_state(spark):
    rows = [r for host, (books, *_rest) in QUOTAS.items() for r in _site_pages(host, books)]
    return X.page_state(_frame(spark, rows))


def test_quota_and_gate_per_site(quota_state):
    links = X.category_links(quota_state)
    used, _ = X.walk_chains(quota_state, links)
    quota = X.category_quota(links, used)
    gate = {r["site"]: (r["n_categories"], r["n_books"], r["passed"])
            for r in X.volume_gate(quota_state, quota).collect()}
    assert gate == {host: (kept, n, ok) for host, (_, kept, n, ok) in QUOTAS.items()}
    with pytest.raises(X.VolumeGateError, match="d.example: 30 books across 3 categories"):
        X.require_gate(X.volume_gate(quota_state, quota))


def test_failed_gate_writes_nothing(spark):
    rows = _site_pages("d.example", [10, 10, 10])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(X.VolumeGateError):
        etl.run_from_pages(spark, _frame(spark, rows), out)
    assert os.listdir(out) == []


def test_chain_endings(spark):
    host = "f.example"
    base = f"https://{host}/catalogue/category/books"
    rows = [(f"https://{host}/index.html", 200, _index(["plain", "gap", "empty", "loop"]))]
    rows += [(f"{base}/plain/index.html", 200, _listing(3, "page-2.html")),
             (f"{base}/plain/page-2.html", 200, _listing(3, "page-3.html")),
             (f"{base}/plain/page-3.html", 200, _listing(3, None))]
    rows += [(f"{base}/gap/index.html", 200, _listing(3, "page-2.html")),
             (f"{base}/gap/page-2.html", 404, "not found"),
             (f"{base}/gap/page-3.html", 200, _listing(3, None))]
    rows += [(f"{base}/empty/index.html", 200, _listing(3, "page-2.html")),
             (f"{base}/empty/page-2.html", 200, _listing(0, "page-3.html")),
             (f"{base}/empty/page-3.html", 200, _listing(3, None))]
    rows += [(f"{base}/loop/index.html", 200, _listing(3, "page-2.html")),
             (f"{base}/loop/page-2.html", 200, _listing(3, "index.html"))]
    state = X.page_state(_frame(spark, rows))
    health = {r["category"]: (r["pages_used"], r["n_cards"], r["stop_reason"])
              for r in X.chain_health(state).collect()}
    assert health == {"plain": (3, 9, "no_next"), "gap": (1, 3, "bad_status"),
                      "empty": (1, 3, "no_cards"), "loop": (2, 6, "cycle")}
    pages = sorted((r["category"], r["page_no"], r["url"].rsplit("/", 1)[1])
                   for r in X.pagination_walk(state).collect())
    assert pages == [("empty", 1, "index.html"), ("gap", 1, "index.html"),
                     ("loop", 1, "index.html"), ("loop", 2, "page-2.html"),
                     ("plain", 1, "index.html"), ("plain", 2, "page-2.html"),
                     ("plain", 3, "page-3.html")]
    cycles = {r["url"].rsplit("/", 2)[1]: r["cycle_len"]
              for r in X.next_link_cycles(X.next_page_links(state)).collect()}
    assert cycles == {"loop": 2}


@pytest.mark.parametrize("href", ["category/books/maps_3/index.html",
                                  "../category/books/maps_3/index.html",
                                  "../../../category/books/maps_3/index.html",
                                  "catalogue/category/books/maps_3/index.html"])
def test_sidebar_hrefs_resolve_to_one_url(spark, href):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(href, "shop.example")], "href string, site string")
    url = df.select(X.normalize_href(F.col("href"), F.col("site"))).first()[0]
    assert url == "https://shop.example/catalogue/category/books/maps_3/index.html"


def test_steps_up_are_removed_wherever_they_stand(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("foo../bar", "shop.example")], "href string, site string")
    assert df.select(X.normalize_href(F.col("href"), F.col("site"))).first()[0] == "https://shop.example/catalogue/foobar"
