"""Tests for parsing malformed HTML. All markup here is synthetic."""

import gc
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bibliomill.operators.listing import RESULT_SELECTOR, RESULT_EXTRACTORS
from bibliomill.operators.portal import DETAIL_EXTRACTORS
from bibliomill.tasks.markup import PageReader, Extractor

LISTING_READER = PageReader(RESULT_EXTRACTORS, RESULT_SELECTOR)


def extract_values(html, *extractor_args):
    [page] = PageReader({"values": Extractor(*extractor_args)}).read(html)
    return page["values"]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>one<p>two", ["one", "two"]),
        ("<p>one<div>block</div>after", ["one"]),
        ("<p>a<b>bold</b>c<br>d<!-- note -->e", ["a", "c", "d", "e"]),
        ("<p>a</span>b</p>", ["ab"]),
        ("<p>1 < 2 &amp; 3 <4 &#233;&eacute &bogus;</p>", ["1 < 2 & 3 <4 éé &bogus;"]),
        ("<p>line\r\nbreak\r</p>", ["line\nbreak\n"]),
        ("<P TITLE='a > b'>upper</P>", ["upper"]),
        ("<p/>not void", ["not void"]),
        ("<p>a<svg><path/></svg>b", ["a", "b"]),
        ("<script>'<p>no</p>'</SCRIPT ><textarea><p>no</textarea><p>yes", ["yes"]),
        ("<!-- <p>no --!><p>yes<!--><!-- <p>never closed", ["yes"]),
        ("<p>cut <a href='/x>y", ["cut "]),
        ("<ul><li><p>a<li>b</ul>c", ["a"]),
        ("<table><tr><td><p>a<td>b<tr><td><p>c</table>d", ["a", "c"]),
        ("<span><p>a</span>b", ["ab"]),
        ("<body><p>a</body>b", ["ab"]),
        # A browser would reopen the link in the second paragraph, leaving that paragraph with no direct text nodes.
        ("<p><a href=x>unclosed</p><p>title", ["title"]),
    ],
)
def test_own_texts_returns_direct_text_nodes(html, texts):
    assert extract_values(html, "own_texts", ("p",)) == texts


def test_full_text_returns_one_value_per_element():
    assert extract_values(
        "<p>a<b>b<i>c</i></b>&amp;<p></p><p>d", "full_text", ("p",)
    ) == ["abc&", "", "d"]


def test_extracts_attribute_values():
    html = "<a HREF=/a/>1</a><a href href=b><a id=x href = 'c?d&copy=1&amp;e&#47;&lt'><a data-href=n>"
    assert extract_values(html, "href", ("a",)) == ["/a/", "", "c?d&copy=1&e/<"]


def test_classes_match_as_whole_words():
    html = "<li class='arxiv-results'><li class='a\narxiv-result'><li class='ARXIV-RESULT'><div class='arxiv-result'>"
    assert len(LISTING_READER.read(html)) == 1


def test_nested_list_does_not_close_result_element():
    html = "<ol><li class=arxiv-result><ul><li>new</li></li></ul><p class='title is-5'>First<li class=arxiv-result>"
    assert [result["title_texts"] for result in LISTING_READER.read(html)] == [
        ["First"],
        [],
    ]


def test_nested_result_values_appear_in_inner_and_outer_results():
    title = "<p class='title is-5'>"
    html = f"<li class=arxiv-result><ul><li class=arxiv-result>{title}Inner</ul>{title}Outer</li>{title}Neither"
    assert [result["full_titles"] for result in LISTING_READER.read(html)] == [
        ["Inner", "Outer"],
        ["Inner"],
    ]


def test_nested_matches_return_text_in_document_order():
    pages = PageReader(DETAIL_EXTRACTORS).read(
        "<div class=document-title><span><span>inner</span>outer</span></div>"
    )
    assert pages == [{"heading_texts": [], "title_block_texts": ["inner", "outer"]}]


def test_very_deep_nesting():
    assert extract_values(
        "<div><span>" * 20_000 + "<h1>deep", "own_texts", ("h1",)
    ) == ["deep"]
    assert extract_values(
        "<div>" * 5_000 + "<p>a<b>bold</b>c", "full_text", ("p",)
    ) == ["aboldc"]


HTML_FRAGMENTS = [
    *"<>/=\"'&!- ax",
    "<p class=is-size-7",
    "<li class=arxiv-result>",
    "</",
    "<!--",
    "<script>",
    "<td>",
    "</b>",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_reused_reader_matches_fresh_reader(html):
    assert LISTING_READER.read(html) == PageReader(
        RESULT_EXTRACTORS, RESULT_SELECTOR
    ).read(html)


@pytest.mark.parametrize(
    "one_off",
    [
        pytest.param(lambda n: f"<img src='data:,{n}{'x' * 100_000}'>", id="long tag"),
        pytest.param(lambda n: f"<!-- {n}{'语' * 50_000} -->", id="long comment"),
        pytest.param(
            lambda n: "".join(
                f"<a href='/{'x' * 50}/{n}/{k}'></a>" for k in range(300)
            ),
            id="links",
        ),
        pytest.param(
            lambda n: "".join(f"<b class='c{n}-{k}'></b>" for k in range(60)),
            id="classes",
        ),
    ],
)
def test_unique_markup_does_not_leak_memory(one_off):
    reader = PageReader(
        {"titles": Extractor("own_texts", ("h1",)), "hrefs": Extractor("href", ("a",))}
    )
    # The cyclic garbage collector may run infrequently, so the reader must not rely on it to free memory.
    gc.disable()
    tracemalloc.start()
    try:
        for n in range(200):
            assert reader.read(f"<div>{one_off(n)}<h1>Page {n}")[0]["titles"] == [
                f"Page {n}"
            ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak < 8 * 2**20


@pytest.mark.parametrize(
    "tags", ["<b>bold</b> and", "<a href='/{}'></a>", "<b class='c{}'></b>"]
)
def test_large_page_has_bounded_memory_overhead(tags):
    count = 4_000 if "class" in tags else 60_000
    html = f"<li class=arxiv-result><div>{''.join(map(tags.format, range(count)))}</div><p class='title is-5'>Last"
    reader = PageReader(RESULT_EXTRACTORS, RESULT_SELECTOR)
    gc.disable()
    tracemalloc.start()
    try:
        assert [result["title_texts"] for result in reader.read(html)] == [["Last"]]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak < len(html) + 5 * 2**20


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<p class=is-size-7>", "<b>", "</p>", "<ul>", "</li>"]
        )
    ).map("".join)
)
def test_mid_page_cache_eviction_does_not_change_results(html):
    expected = LISTING_READER.read(f"<li class=arxiv-result>{html}")
    with patch("bibliomill.tasks.markup._MAX_BYTES_KNOWN", 0):
        assert (
            PageReader(RESULT_EXTRACTORS, RESULT_SELECTOR).read(
                f"<li class=arxiv-result>{html}"
            )
            == expected
        )
