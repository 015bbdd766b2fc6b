"""Pure-Python reference implementation of the extraction rules, using html.parser and a simple DOM tree."""

import re
from html.parser import HTMLParser
from operator import itemgetter

from tests.plain import group_by, squeeze


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def is_a(self, tag, *classes):
        return tag in (None, self.tag) and set(classes) <= set(
            (self.attributes.get("class") or "").split()
        )

    def inside(self, *selector):
        return self.parent is not None and (
            self.parent.is_a(*selector) or self.parent.inside(*selector)
        )

    def walk(self):
        for child in self.children:
            yield self, child
            if isinstance(child, Node):
                yield from child.walk()

    def nodes(self, predicate):
        return [
            child
            for _, child in self.walk()
            if isinstance(child, Node) and predicate(child)
        ]

    def texts(self, predicate=lambda parent: True):
        return [
            child
            for parent, child in self.walk()
            if isinstance(child, str) and predicate(parent)
        ]

    def hrefs(self, predicate):
        links = self.nodes(
            lambda n: n.is_a("a") and "href" in n.attributes and predicate(n)
        )
        return [link.attributes["href"] for link in links]

    def full_text_of_first(self, predicate):
        return "".join(
            text for node in self.nodes(predicate)[:1] for text in node.texts()
        )


class TreeBuilder(HTMLParser):
    """Parse HTML into a Node tree, handling only the implied end tags that the test pages rely on."""

    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", {}, None)
        self.feed(html or "")
        self.close()

    def leave(self, tag, boundary_tags=()):
        node = self.current
        while node.parent and node.tag != tag and node.tag not in boundary_tags:
            node = node.parent
        if node.tag == tag:
            self.current = node.parent

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self.leave("li", ("ul", "ol"))
        if tag in ("p", "li", "ul", "ol", "div", "footer"):
            self.leave("p")
        self.current.children.append(Node(tag, attrs, self.current))
        if tag not in ("br", "img", "meta"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        self.leave(tag)

    def handle_data(self, data):
        self.current.children.append(data)


def first(values):
    return values[0] if values else None


def extract_year(text):
    match = re.search("(19|20)[0-9][0-9]", text or "")
    return int(match[0]) if match else 2024


def parse_search_result(item):
    is_title = lambda n: n.is_a("p", "title", "is-5")
    is_date = lambda n: n.is_a("p", "is-size-7")
    title = (first(item.texts(is_title)) or "").strip() or None
    year = extract_year(first(item.texts(is_date)))
    authors = [
        name.strip()
        for name in item.texts(lambda n: n.is_a("a") and n.inside("p", "authors"))
        if name.strip()
    ]
    abstract_parts = item.texts(lambda n: n.is_a("span", "abstract-full"))
    abstract_parts = abstract_parts or item.texts(
        lambda n: n.is_a("span", "abstract-short")
    )
    href = first(item.hrefs(lambda n: n.inside("p", "list-title")))
    id_match = re.search(r"[0-9]{4}\.[0-9]{4,5}", href or "")
    path = f"/abs/{id_match[0]}" if id_match else href
    full_title = item.full_text_of_first(is_title)
    full_date = item.full_text_of_first(is_date)
    return {
        "title": title,
        "year": year,
        "skip_reason": (
            "no_title"
            if not title
            else None if 2015 <= year <= 2026 else "year_out_of_range"
        ),
        "authors": authors or ["Unknown"],
        "abstract": (
            " ".join(abstract_parts).strip()
            if abstract_parts
            else "No abstract available"
        ),
        "href": href,
        "doi": id_match and f"10.5555/pre.{id_match[0]}",
        "url": (
            None
            if not path
            else path if path.startswith("http") else f"https://preprints.example{path}"
        ),
        "full": {"title": squeeze(full_title) or None, "year": extract_year(full_date)},
        "repaired": (squeeze(full_title) or None) != squeeze(title),
    }


def read_listings(pages):
    """Parse listing pages and return each with its search results and result counts."""
    site_fields = {
        "source": "Preprintia",
        "journal": "Preprintia preprint",
        "quartile": None,
        "citations": 0,
    }
    listings = []
    for page in pages:
        items = TreeBuilder(page["html"]).root.nodes(
            lambda n: n.is_a("li", "arxiv-result")
        )
        results = [
            page | site_fields | parse_search_result(item) | {"position": position}
            for position, item in enumerate(items, 1)
        ]
        records = [result for result in results if not result["skip_reason"]]
        counts = {
            "found": len(results),
            "valid": len(records),
            "skipped": len(results) - len(records),
        }
        listings.append(page | counts | {"results": results, "records": records})
    return listings


def get_latest_pages_by_search(listings):
    """Return the latest page at each offset, grouped by crawl and keyword."""
    sorted_pages = sorted(listings, key=itemgetter("page_id"))
    pages_by_search = group_by(sorted_pages, itemgetter("crawl_id", "keyword"))
    return {
        search: {page["page_offset"]: page for page in pages}
        for search, pages in pages_by_search.items()
    }


def pages_in_scope(listings):
    return [
        page
        for pages in get_latest_pages_by_search(listings).values()
        for offset, page in pages.items()
        if offset <= 350
        and all(
            other_page["valid"]
            for other_offset, other_page in pages.items()
            if other_offset < offset
        )
    ]


def records_in_scope(listings):
    return [record for page in pages_in_scope(listings) for record in page["records"]]


def read_portal_page(page):
    root = TreeBuilder(page["html"]).root
    heading_links = root.hrefs(lambda n: n.inside("h2"))
    links = heading_links or root.hrefs(lambda n: "document" in n.attributes["href"])
    titles = root.texts(lambda n: n.is_a("h1"))
    titles = titles or root.texts(
        lambda n: n.is_a("span") and n.inside(None, "document-title")
    )
    link = first(
        [
            href if href.startswith("http") else f"https://portal.example{href}"
            for href in links
        ]
    )
    return page | {
        "candidates": len(links),
        "fallback": not heading_links,
        "link": link,
        "title": first(titles),
    }
