"""Tests comparing the HTML scanner with a full element tree. The markup is synthetic and often intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import pages
from webtally.functions.markup import extract_from_pages
from webtally.operators.catalog.links import ANCHORS
from webtally.operators.catalog.listings import (
    FALLBACK_ROW_SELECTOR,
    PRIMARY_ROW_SELECTOR,
)
from webtally.operators.catalog.titles import TITLE_SELECTORS

TAG_NAMES = st.sampled_from(
    ["div", "DIV", "section", "h1", "h2", "tr", "a", "meta", "br", "p"]
)
ATTRIBUTES = st.sampled_from(
    [
        "class=row",
        'CLASS="odd\trow item"',
        "class='table-body'",
        "class=info-box",
        "class = title",
        "class=Title",
    ]
    + [
        "id=main-title",
        "onclick",
        "onclick=\"if(a>b)go('/x')\"",
        "onclick='go(&#39;/y&#39;)'",
        "href=/a/",
    ]
    + ['property="og:title"', 'content=" a &amp; <b> "', "content", 'title="<!--"']
)
EDGE_CASE_SCRIPTS = [
    "<script src=/a/><h1 class=title>s</h1></script>",
    "<script src='a'/>",
]
TAG_ENDINGS = st.sampled_from(["", "", "/"])
HTML_FRAGMENTS = st.one_of(
    st.builds(
        "<{} {}{}>".format,
        TAG_NAMES,
        st.lists(ATTRIBUTES, max_size=3).map(" ".join),
        TAG_ENDINGS,
    ),
    TAG_NAMES.map("</{} >".format),
    st.sampled_from(
        [
            " x ",
            "N/A",
            "&lt;é&nbsp;",
            "　",
            "<!-- <h1 class=title>c</h1> -->",
            "<!DOCTYPE html>",
        ]
    ),
    st.sampled_from(
        [
            "<script>'</div><h1 class=title>'</script>",
            "<STYLE media=all>h2>b{}</style >",
        ]
    ),
    st.sampled_from(EDGE_CASE_SCRIPTS),
)


def extract_from_page(html, *selectors):
    return next(extract_from_pages([html], selectors))


@given(st.lists(HTML_FRAGMENTS, max_size=40).map("".join))
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
def test_scanner_matches_element_tree(page):
    primary, fallback, anchors, *titles = extract_from_page(
        page,
        PRIMARY_ROW_SELECTOR,
        FALLBACK_ROW_SELECTOR,
        ANCHORS,
        *TITLE_SELECTORS.values(),
    )
    assert (primary or fallback) == pages.extract_onclick_handlers(page)
    assert anchors == pages.anchors(page)
    assert tuple(
        next(iter(matches), None) for matches in titles
    ) == pages.extract_title_candidates(page)


@pytest.mark.parametrize(
    "before", [*EDGE_CASE_SCRIPTS, "<!-->", "<!--->", "<!-- x --!>"]
)
def test_edge_case_scripts_and_comments_do_not_affect_extraction(before):
    assert extract_from_page(
        f"{before}<h1 class=title>Real</h1>", TITLE_SELECTORS["h1_text"]
    ) == (["Real"],)


def test_query_parameters_are_not_decoded_as_entities():
    assert extract_from_page(
        '<a href="/p?a=1&region=2&copy=3&amp;b=&lt">', ANCHORS
    ) == (["/p?a=1&region=2&copy=3&b=<"],)


def test_oversized_numeric_entity_does_not_break_parsing():
    entity = f"&#{'9' * 5000};"
    assert extract_from_page(
        f"<h1 class=title id={entity}>{entity}", TITLE_SELECTORS["h1_text"]
    ) == ([entity],)


def test_unescaped_angle_bracket_is_parsed_as_text():
    assert extract_from_page(
        "<h1 class=title> 1 < 2 </h1>", TITLE_SELECTORS["h1_text"]
    ) == (["1 < 2"],)


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a b="', "<!--", "<script>", "<script ", "<h1 class=title></p>", "<"],
)
def test_pathological_pages_are_scanned_in_linear_time(piece):
    start_time = time.process_time()
    extract_from_page(piece * 100_000, *TITLE_SELECTORS.values())
    assert time.process_time() - start_time < 10
