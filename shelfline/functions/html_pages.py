"""Reading one stored shop page: sidebar links, product cards and the next-page link.

This is the only Python that runs on executors in the extraction jobs. It is a
small event handler over the standard library's HTML tokenizer, applied to
each page inside ``mapInArrow``; everything before and after it (choosing the
latest fetch, resolving links, walking chains) is native Spark.

Selectors follow CSS descendant semantics:

* sidebar link: ``div.side_categories ul li ul li a``
* card: ``article.product_pod``; inside it the first ``h3`` and its first
  ``a``'s title attribute, the first ``p.price_color``, the first
  ``p.star-rating`` and the first ``p.instock.availability``
* next link: the first ``a`` inside an ``li.next``

Element text is every text piece inside the element, each stripped of
surrounding white space, joined with nothing. Unclosed or stray tags are
tolerated: an end tag closes the nearest open element of that name, and a
page cut off mid-way keeps whatever was complete.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                           "meta", "param", "source", "track", "wbr"})

# The ancestor chain a sidebar link needs, outermost first.
SIDEBAR_PATH = ("side_categories", "ul", "li", "ul", "li")


class _Capture:
    """Text pieces collected inside one open element."""

    def __init__(self, depth: int, sink):
        self.depth = depth
        self.pieces: list[str] = []
        self.sink = sink

    def finish(self):
        self.sink("".join(p.strip() for p in self.pieces if p.strip()))


class _Card:
    def __init__(self, depth: int, seq: int):
        self.depth = depth
        self.seq = seq
        self.title = None
        self.title_taken = False
        self.h3_depth = None
        self.h3_seen = False
        self.price = None
        self.price_seen = False
        self.star_rating = None
        self.star_seen = False
        self.availability = None
        self.availability_seen = False

    def as_dict(self):
        return {"title": self.title, "price": self.price, "star_rating": self.star_rating,
                "availability": self.availability}


class PageReader(HTMLParser):
    """Collects sidebar links, product cards and the first next link of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.links: list[dict] = []
        self.cards: list[dict] = []
        self.next_href: str | None = None
        self._captures: list[_Capture] = []
        self._cards: list[_Card] = []
        self._card_seq = 0
        self._closed: list[tuple[int, dict]] = []
        self._next_seen = False
        self._new_piece = True  # data on either side of a bare "<" belongs together

    # Structure -------------------------------------------------------------
    def _in_sidebar_list(self) -> bool:
        want = 0
        for tag, classes in self.stack:
            step = SIDEBAR_PATH[want]
            if (want == 0 and tag == "div" and step in classes) or (want > 0 and tag == step):
                want += 1
                if want == len(SIDEBAR_PATH):
                    return True
        return False

    def _inside(self, tag: str, klass: str) -> bool:
        return any(t == tag and klass in c for t, c in self.stack)

    def handle_starttag(self, tag, attrs):
        attrs_d = {k: (v if v is not None else "") for k, v in attrs}
        classes = tuple(attrs_d.get("class", "").split())
        self._open(tag, classes, attrs_d)
        if tag in VOID_ELEMENTS:
            self._close_to(len(self.stack) - 1)

    def handle_startendtag(self, tag, attrs):
        attrs_d = {k: (v if v is not None else "") for k, v in attrs}
        self._open(tag, tuple(attrs_d.get("class", "").split()), attrs_d)
        self._close_to(len(self.stack) - 1)

    def _open(self, tag, classes, attrs):
        depth = len(self.stack)
        self._new_piece = True
        if tag == "a":
            if self._in_sidebar_list():
                entry = {"href": attrs.get("href"), "text": ""}
                self.links.append(entry)
                self._captures.append(_Capture(depth, lambda t, e=entry: e.__setitem__("text", t)))
            if not self._next_seen and self._inside("li", "next"):
                self._next_seen = True
                self.next_href = attrs.get("href")
        card = self._cards[-1] if self._cards else None
        if card is not None:
            if tag == "h3" and not card.h3_seen:
                card.h3_seen = True
                card.h3_depth = depth
            elif tag == "a" and card.h3_depth is not None and not card.title_taken:
                card.title_taken = True
                title = attrs.get("title")
                card.title = title.strip() if title is not None else None
            elif tag == "p":
                if "price_color" in classes and not card.price_seen:
                    card.price_seen = True
                    self._captures.append(_Capture(depth, lambda t, c=card: setattr(c, "price", t)))
                if "star-rating" in classes and not card.star_seen:
                    card.star_seen = True
                    card.star_rating = next((c for c in classes if c != "star-rating"), None)
                if "instock" in classes and "availability" in classes \
                        and not card.availability_seen:
                    card.availability_seen = True
                    self._captures.append(
                        _Capture(depth, lambda t, c=card: setattr(c, "availability", t)))
        self.stack.append((tag, classes))
        if tag == "article" and "product_pod" in classes:
            self._cards.append(_Card(depth, self._card_seq))
            self._card_seq += 1

    def handle_comment(self, data):
        self._new_piece = True

    def handle_endtag(self, tag):
        self._new_piece = True
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_to(i)
                return

    def _close_to(self, depth: int):
        """Close every open element at ``depth`` or deeper."""
        while self._captures and self._captures[-1].depth >= depth:
            self._captures.pop().finish()
        while self._cards and self._cards[-1].depth >= depth:
            card = self._cards.pop()
            self._closed.append((card.seq, card.as_dict()))
        for card in self._cards:
            if card.h3_depth is not None and card.h3_depth >= depth:
                card.h3_depth = None
        del self.stack[depth:]

    def handle_data(self, data):
        for cap in self._captures:
            if self._new_piece or not cap.pieces:
                cap.pieces.append(data)
            else:
                cap.pieces[-1] += data
        self._new_piece = False

    def finish(self):
        self.close()
        self._close_to(0)
        # Nested cards close innermost first; restore document order.
        self.cards = [c for _, c in sorted(self._closed, key=lambda x: x[0])]


def read_page(html: str | None) -> dict:
    """Links, cards (in document order) and next href of one page's HTML."""
    reader = PageReader()
    if html:
        reader.feed(html)
        reader.finish()
    return {"links": reader.links, "cards": reader.cards, "next_href": reader.next_href}
