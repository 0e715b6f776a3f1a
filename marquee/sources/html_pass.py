"""The HTML pass: stored web pages to plain structured columns.

Crawled pages are not well-formed XML (unclosed tags outside the data), so
Spark's ``xpath`` functions cannot read them. Pages are instead tokenised by
the standard library's ``html.parser`` inside ``mapInPandas``, one Arrow batch
at a time. The Python side only locates elements and returns their raw text
or attributes; every conversion (amounts, ids, clean-up, joins, de-duplication)
happens afterwards in Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements that never have children or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def text(self) -> str:
        out = []
        for child in self.children:
            out.append(child if isinstance(child, str) else child.text())
        return "".join(out)

    def elements(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.elements()

    def find_all(self, tag: str, **attrs):
        for el in self.elements():
            if el.tag == tag and all(el.attrs.get(k) == v for k, v in attrs.items()):
                yield el

    def find(self, tag: str, **attrs):
        return next(self.find_all(tag, **attrs), None)

    def child_elements(self, tag: str | None = None):
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]


class _TreeBuilder(HTMLParser):
    """A forgiving tree builder: an end tag closes the nearest open element of that name, if any."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# ---- per-kind extractors: page -> list of records of raw strings -------------------------------------------


def online_rows(html: str) -> list[dict]:
    """Body rows of the ranking table: link href/title of cell 1, texts of cells 2, 5 and 6."""
    rows = []
    for tbody in parse_html(html).find_all("tbody"):
        for tr in tbody.child_elements("tr"):
            cells = tr.child_elements("td")
            link = cells[0].find("a") if cells else None

            def cell(i):
                return cells[i - 1].text().strip() if len(cells) >= i else None

            rows.append({
                "href": link.attrs.get("href") if link is not None else None,
                "title": link.attrs.get("title") if link is not None else None,
                "c2": cell(2), "c5": cell(5), "c6": cell(6),
            })
    return rows


DETAIL_LABELS = {"导演：": "director", "主演：": "actors", "片长：": "duration", "类型：": "tag", "制作国家/地区：": "location"}


def detail_items(html: str) -> dict:
    """Per known label of a film detail page: link titles, link texts and the text after the label."""
    out = {}
    for li in parse_html(html).find_all("li"):
        strong = li.find("strong")
        if strong is None or strong.parent is not li:
            continue
        label = strong.text().strip()
        field = DETAIL_LABELS.get(label)
        if field is None or field in out:
            continue
        links = list(li.find_all("a"))
        out[field] = {
            "titles": [a.attrs["title"] for a in links if a.attrs.get("title")],
            "texts": [a.text().strip() for a in links if a.text().strip()],
            "text": li.text().replace(label, "", 1).strip(),
        }
    return out


CREDIT_LABELS = {"导演": "directors", "编剧": "editors", "主演": "casts"}


def credit_lists(html: str) -> dict:
    """Director, screenwriter and cast link texts and genre texts of a catalogue credit page."""
    out = {"directors": [], "editors": [], "casts": [], "types": []}
    info = parse_html(html).find("div", id="info")
    if info is None:
        return out
    for span in info.find_all("span"):
        label = next((c for c in span.child_elements("span") if c.attrs.get("class") == "pl"), None)
        field = CREDIT_LABELS.get(label.text().strip()) if label is not None else None
        if field and not out[field]:
            out[field] = [t for t in (a.text().strip() for a in span.find_all("a")) if t]
    out["types"] = [t for t in (s.text().strip() for s in info.find_all("span", property="v:genre")) if t]
    return out


def lifetime_cards(html: str) -> list[dict]:
    """Listing cards: heading link title and the text after ``累计票房：`` (null when absent)."""
    cards = []
    for card in parse_html(html).find_all("div", **{"class": "card"}):
        heading = card.find("h4")
        link = heading.find("a") if heading is not None else None
        marker = "累计票房："
        span = next((s for s in card.find_all("span") if marker in s.text()), None)
        text = span.text() if span is not None else card.text()
        amount = text.split(marker, 1)[1].strip() if marker in text else None
        cards.append({"name": link.attrs.get("title") if link is not None else None, "amount": amount})
    return cards


# ---- Spark side ---------------------------------------------------------------------------------------------

ONLINE_SCHEMA = "day date, url string, page int, pos int, href string, title string, c2 string, c5 string, c6 string"
DETAIL_SCHEMA = (
    "day date, url string, director_titles array<string>, "
    "location_titles array<string>, tag_titles array<string>, duration_text string, actor_texts array<string>"
)
CREDIT_SCHEMA = (
    "day date, url string, directors array<string>, editors array<string>, "
    "casts array<string>, types array<string>"
)
CARD_SCHEMA = "day date, url string, name string, amount string"


def _map(pages: DataFrame, fn, schema: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            records = []
            for row in batch.itertuples(index=False):
                records.extend(fn(row))
            yield pd.DataFrame.from_records(records, columns=[c.split()[0] for c in schema.split(", ")])

    return pages.mapInPandas(run, schema)


def online_table_rows(pages: DataFrame) -> DataFrame:
    """One row per table body row of ``online_list`` pages (``day, url, page, body``; ``page`` numbers a day's pages)."""
    def fn(row):
        return [{"day": row.day, "url": row.url, "page": row.page, "pos": i, **r} for i, r in enumerate(online_rows(row.body))]

    return _map(pages.select("day", "url", "page", "body"), fn, ONLINE_SCHEMA)


def detail_page_items(pages: DataFrame) -> DataFrame:
    """Labelled items of ``film_detail`` pages (``day, url, body``)."""
    def fn(row):
        items = detail_items(row.body)

        def part(field, key):
            value = items.get(field)
            return None if value is None else value[key]

        return [{
            "day": row.day, "url": row.url,
            "director_titles": part("director", "titles"), "location_titles": part("location", "titles"),
            "tag_titles": part("tag", "titles"), "duration_text": part("duration", "text"),
            "actor_texts": part("actors", "texts"),
        }]

    return _map(pages.select("day", "url", "body"), fn, DETAIL_SCHEMA)


def credit_page_lists(pages: DataFrame) -> DataFrame:
    """Credit lists of ``credits`` pages (``day, url, body``)."""
    def fn(row):
        lists = credit_lists(row.body)
        return [{"day": row.day, "url": row.url, **lists}]

    return _map(pages.select("day", "url", "body"), fn, CREDIT_SCHEMA)


def listing_cards(pages: DataFrame) -> DataFrame:
    """Cards of ``lifetime_list`` pages (``day, url, body``)."""
    def fn(row):
        return [{"day": row.day, "url": row.url, **c} for c in lifetime_cards(row.body)]

    return _map(pages.select("day", "url", "body"), fn, CARD_SCHEMA)
