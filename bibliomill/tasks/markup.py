"""A minimal HTML parser that extracts text and links from a stored page and tolerates malformed markup.

As in a browser, entities are decoded, scripts and comments contain no elements, missing end tags are implied and
unmatched ones are ignored. Unlike in a browser, an unclosed inline element ends with its block and is not reopened.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Set
from html import unescape
from html.entities import html5
from sys import getsizeof
from typing import Literal, NamedTuple

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title xmp".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
SCOPE_TAGS = frozenset("button caption object table td template th".split())
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
CONTAINER_TAGS = BLOCK_TAGS | SCOPE_TAGS | TABLE_TAGS

# A start tag implicitly closes an open element in the first set, unless one in the second set lies between them.
_ITEM_SCOPE_TAGS = CONTAINER_TAGS - {"address", "div", "p"}
IMPLIED_END_TAGS = {
    "a": ({"a"}, CONTAINER_TAGS),
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
# Scope boundaries that an end tag cannot cross. For inline elements, every container is a boundary.
END_TAG_SCOPES = {
    **dict.fromkeys(CONTAINER_TAGS, SCOPE_TAGS),
    **dict.fromkeys(TABLE_TAGS, {"table"}),
    "li": SCOPE_TAGS | {"ol", "ul"},
}

DOCUMENT_SELECTOR = ("#document",)

# A reader clears its cache above this size. The limit is in bytes rather than entries because links, form tokens and
# inline images produce unique tags of arbitrary length.
_MAX_BYTES_KNOWN = 4 * 2**20
# Approximate memory overhead of a cached transition and a parser state, excluding their strings.
_STEP_BYTES, _PLACE_BYTES = 120, 4_000

# Captures a tag or comment, the name and content of a raw text element (such as a script) if the tag opens one, and
# the text up to the next tag or comment.
_MARKUP_RE = re.compile(
    rf"""<( (?:({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]) | /?[a-z]) [^>=]*+ (?:=\s*+(?:"[^"]*+"? | '[^']*+'?)? [^>=]*+)*+ >?
          | !--(?:-?> | .*?(?:--!?>|\Z))
          | [!?/][^>]*>? )
         (?(2)(.*?)(?=</\2[\s/>]|\Z))
         ([^<]*+ (?:<(?![a-z!?/]) [^<]*+)*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_RE = re.compile(r"(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.ASCII | re.DOTALL)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(?:(#[0-9a-zA-Z]+;?)|([0-9a-zA-Z]++(?:;|(?!=))))")
_CLASS_NAME_RE = re.compile(r"\S+", re.ASCII)


class Extractor(NamedTuple):
    """An extraction rule for elements matching the selector ``kind``: a tag (None for any) followed by classes.

    ``take`` is 'own_texts' for direct child text nodes, 'full_text' for all text concatenated, or 'href' for the link.
    """

    take: Literal["own_texts", "full_text", "href"]
    kind: tuple[str | None, ...]
    inside: tuple[str | None, ...] = (None,)


def _get_attribute(attributes: str, name: str) -> str | None:
    """Return an attribute's decoded value. URL parameters such as ``&copy=1`` are not treated as entities."""
    for attribute_name, *value in _ATTRIBUTE_RE.findall(attributes):
        if attribute_name.lower() == name:
            return _ENTITY_RE.sub(
                lambda m: unescape(m[0]) if m[1] or m[2] in html5 else m[0],
                "".join(value),
            )
    return None


class _Place:
    """A parser state: an element's tag and classes, its ancestors, and the fields extracted at that path."""

    def __init__(
        self,
        reader: "PageReader",
        parent: "_Place | None",
        tag: str,
        classes: frozenset[str],
    ):
        self.parent = parent
        self.tag = tag
        self.classes = classes
        self.is_item = self.is_a(*reader.item)
        self.enclosing_items = self.is_item + (parent.enclosing_items if parent else 0)
        self.is_foreign = tag in ("svg", "math") or bool(parent and parent.is_foreign)
        in_scope, inherited_full_text = (
            (parent.allows, parent.gathering) if parent else ((), ())
        )
        self.allows = [
            name
            for name, rule in reader.picks.items()
            if name in in_scope or self.is_a(*rule.inside)
        ]
        fields = defaultdict(list)
        for name in in_scope if self.enclosing_items else ():
            if self.is_a(*reader.picks[name].kind):
                fields[reader.picks[name].take].append(name)
        self.own_texts = fields["own_texts"]
        self.full_text = fields["full_text"]
        self.href = fields["href"]
        self.gathering = {*inherited_full_text, *self.full_text}
        self.text_fields = [*self.own_texts, *self.gathering]
        self.children = {}
        self.steps = {}
        self.nearest = {}

    def is_a(self, tag: str | None, *classes: str) -> bool:
        return tag in (None, self.tag) and self.classes.issuperset(classes)

    def leave(self, tags: Set[str], boundary_tags: Set[str]) -> "_Place":
        """Return the state after closing the nearest element in ``tags``, or ``self`` if none is in scope."""
        stop_tags = frozenset(tags | boundary_tags)
        state = self
        while state.parent and state.tag not in stop_tags:
            state = state.nearest.get(stop_tags, state.parent)
        self.nearest[stop_tags] = state
        return state.parent if state.tag in tags else self


class PageReader:
    """Extracts fields from each element matching ``item_selector``, which defaults to the whole page.

    Pages from one site repeat the same few tags at the same few paths, so the parser caches its state transitions
    and never builds a DOM tree.
    """

    def __init__(
        self,
        extractors: Mapping[str, Extractor],
        item_selector: tuple[str, ...] = DOCUMENT_SELECTOR,
    ):
        self.picks, self.item = extractors, item_selector
        self._root = _Place(self, None, *DOCUMENT_SELECTOR, frozenset())
        self._places, self._bytes_known = [self._root], 0

    def read(self, html: str | None) -> list[dict[str, list[str]]]:
        """Return the extracted field values for each item, in document order."""
        tags = _MARKUP_RE.finditer(
            "<!>" + (html or "").replace("\r\n", "\n").replace("\r", "\n")
        )
        items = [{name: [] for name in self.picks}] if self._root.is_item else []
        state = self._root
        open_items = list(items)
        in_text = False
        for markup, _, raw_text, text in map(re.Match.groups, tags):
            state, opened, href, ignored = state.steps.get(markup) or self._step(
                state, markup
            )
            if opened:
                if opened.is_item:
                    items.append({name: [] for name in self.picks})
                    open_items[opened.enclosing_items - 1 :] = items[-1:]
                for item in open_items[: opened.enclosing_items]:
                    for name in opened.full_text:
                        item[name].append("")
                    for name in opened.href if href is not None else ():
                        item[name].append(href)
            # An ignored tag does not split the surrounding text node.
            continues_text = ignored and in_text
            in_text = continues_text or text
            if state.text_fields and (text := raw_text or unescape(text)):
                for item in open_items[: state.enclosing_items]:
                    for name in state.text_fields:
                        if name in state.own_texts and not continues_text:
                            item[name].append(text)
                        elif item[name]:
                            item[name][-1] += text
        return items

    def _forget(self, current: _Place) -> None:
        """Clear the cache, keeping only open elements. Breaking reference cycles frees evicted states immediately."""
        for state in self._places:
            state.children, state.steps, state.nearest = {}, {}, {}
        self._places, self._bytes_known = [current], 0
        while current := current.parent:
            self._places.append(current)

    def _step(
        self, start: _Place, markup: str
    ) -> tuple[_Place, _Place | None, str | None, bool]:
        """Compute and cache a tag's transition: (next state, matching element opened, href, whether it is ignored)."""
        if self._bytes_known > _MAX_BYTES_KNOWN:
            self._forget(start)
        is_end, tag, attributes = (
            match.groups() if (match := _TAG_RE.fullmatch(markup)) else ("", "", "")
        )
        state, opened, tag = start, None, tag.lower()
        ignored = tag in ("body", "html")
        if is_end and not ignored:
            state = start.leave(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                END_TAG_SCOPES.get(tag, CONTAINER_TAGS),
            )
            ignored = state is start and tag not in ("p", "br")
        elif tag and not ignored:
            element = self._open(
                start,
                tag,
                frozenset(
                    _CLASS_NAME_RE.findall(_get_attribute(attributes, "class") or "")
                ),
            )
            is_self_closing = attributes.endswith("/") and element.is_foreign
            state = element.parent if tag in VOID_TAGS or is_self_closing else element
            opened = (
                element
                if element.is_item or element.full_text or element.href
                else None
            )
        href = _get_attribute(attributes, "href") if opened else None
        self._bytes_known += _STEP_BYTES + getsizeof(markup) + getsizeof(href)
        start.steps[markup] = state, opened, href, ignored
        return start.steps[markup]

    def _open(self, state: _Place, tag: str, classes: frozenset[str]) -> _Place:
        if tag in IMPLIED_END_TAGS:
            state = state.leave(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            state = state.leave({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and state.tag in HEADING_TAGS:
            state = state.parent
        if (tag, classes) not in state.children:
            state.children[tag, classes] = _Place(self, state, tag, classes)
            self._places.append(state.children[tag, classes])
            self._bytes_known += _PLACE_BYTES
        return state.children[tag, classes]
