"""A plain-Python crawl over stored pages, used to check the Spark extraction jobs."""

from __future__ import annotations

import re

import pandas as pd

from shelfline.functions.html_pages import read_page

INDEX = re.compile(r"^https://[^/]+/index\.html$")


def host(url):
    m = re.match(r"^[^:/]*://([^/]*)", url)
    return m.group(1) if m else ""


class Crawl:
    """``urls`` gives the absolute URL of each sidebar link by (site, href)."""

    def __init__(self, pages: pd.DataFrame, urls: dict[tuple[str, str], str]):
        pages = pages.sort_values(["fetched_at", "page_id"])
        self.fetched = set(pages["url"])
        self.latest = {}
        for rec in pages.itertuples(index=False):
            self.latest[rec.url] = rec
        self.read = {}
        for url, rec in self.latest.items():
            ok = rec.status == 200 and rec.html is not None and not pd.isna(rec.status)
            self.read[url] = read_page(rec.html) if ok else None
        self.links = []
        for url in sorted(self.latest):
            r = self.read[url]
            if INDEX.match(url) and r is not None:
                site = host(url)
                for i, link in enumerate(r["links"], start=1):
                    self.links.append((site, i, link["text"], link["href"],
                                       urls[site, link["href"]]))
        self.used = []
        self.stops = {}
        for site, pos, name, _, start in self.links:
            url, page_no, seen = start, 1, set()
            while True:
                rec = self.latest.get(url)
                r = self.read.get(url)
                if rec is None:
                    self.stops[(site, pos)] = "missing"
                    break
                if pd.isna(rec.status) or rec.status != 200:
                    self.stops[(site, pos)] = "bad_status"
                    break
                if r is None or not r["cards"]:
                    self.stops[(site, pos)] = "no_cards"
                    break
                if url in seen:
                    self.stops[(site, pos)] = "cycle"
                    break
                seen.add(url)
                self.used.append((site, pos, name, page_no, url, len(r["cards"])))
                nxt = self.next_url(url)
                if nxt is None:
                    self.stops[(site, pos)] = "no_next"
                    break
                url, page_no = nxt, page_no + 1

    def next_url(self, url):
        r = self.read.get(url)
        if r is None or r["next_href"] is None:
            return None
        return url[: url.rfind("/") + 1] + r["next_href"]

    def cards(self):
        out = []
        for url, r in self.read.items():
            if r is not None:
                for i, c in enumerate(r["cards"], start=1):
                    out.append((url, i, c["title"], c["price"], c["star_rating"],
                                c["availability"]))
        return out

    def quota(self, min_categories=3, min_books=60):
        books = {}
        for site, pos, *_rest, n in self.used:
            books[(site, pos)] = books.get((site, pos), 0) + n
        out = []
        before = {}
        for site, pos, name, _, _ in sorted(self.links, key=lambda x: (x[0], x[1])):
            b = before.get(site, 0)
            n = books.get((site, pos), 0)
            if pos <= min_categories or b < min_books:
                out.append((site, pos, name, n, b))
            before[site] = b + n
        return out

    def gate(self, min_categories=3, min_books=60):
        q = self.quota(min_categories, min_books)
        sites = {host(u) for u in self.latest if INDEX.match(u) and self.read[u] is not None}
        out = []
        for s in sorted(sites):
            rows = [r for r in q if r[0] == s]
            nb, nc = sum(r[3] for r in rows), len(rows)
            out.append((s, nb, nc, nb >= min_books and nc >= min_categories))
        return out

    def reachability(self):
        out = {}
        for url in self.latest:
            if not INDEX.match(url):
                continue
            site = host(url)
            depth = {url: 0}
            frontier = [url]
            while frontier:
                nxt = []
                for u in frontier:
                    rec = self.latest.get(u)
                    if rec is None or pd.isna(rec.status) or rec.status != 200:
                        continue
                    targets = []
                    if u == url and self.read.get(u) is not None:
                        targets = [lk[4] for lk in self.links if lk[0] == site]
                    n = self.next_url(u)
                    if n is not None:
                        targets.append(n)
                    for t in targets:
                        if t not in depth:
                            depth[t] = depth[u] + 1
                            nxt.append(t)
                frontier = nxt
            for u, d in depth.items():
                rec = self.latest.get(u)
                out[(site, u)] = (d, rec is not None,
                                  rec is not None and not pd.isna(rec.status) and rec.status == 200)
        return [(s, u, d, f, o) for (s, u), (d, f, o) in out.items()]

    def cycles(self):
        succ = {}
        for url in self.latest:
            n = self.next_url(url)
            if n is not None:
                succ[url] = n
        out = []
        for start in succ:
            u, steps = succ.get(start), 1
            while u is not None and u != start and steps <= len(succ):
                u, steps = succ.get(u), steps + 1
            if u == start:
                out.append((start, steps))
        return out
