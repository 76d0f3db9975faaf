"""Extract attribute values and text from HTML, which Spark's XML functions can't parse.

Tag and attribute names are case-insensitive. Comments, scripts and styles are skipped, and an end tag also
closes any unclosed descendants. Further processing of the extracted values is left to Spark expressions.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# The HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_REST = rf"(?:[^>=]++|{_VALUE})*+"
# The rest of a non-self-closing tag. A trailing slash in an unquoted value doesn't make a tag self-closing.
_OPENING_REST = rf"(?=[\s>])(?:[^>=/]++|/(?!>)|{_VALUE})*+>"
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|script{_OPENING_REST}.*?(?:</script\s*>|\Z)"
    rf"|style{_OPENING_REST}.*?(?:</style\s*>|\Z)"
    rf"|(/?[a-z]{_TAG_REST})>|/?[a-z].*|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)")


class ElementMatcher(NamedTuple):
    """A predicate on a single element. All specified criteria must match."""

    tag: str | None = None
    css_class: str | None = None
    attribute: str | None = None
    equals: str | None = None

    def accepts(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an element with the given tag name and attributes matches."""
        return (
            self.tag in (None, tag)
            and (
                self.css_class is None
                or self.css_class in attributes.get("class", "").split()
            )
            and (self.attribute is None or self.attribute in attributes)
            and (self.equals is None or attributes[self.attribute] == self.equals)
        )


class Selector(NamedTuple):
    """Selects elements that satisfy any matcher in `any_of`, optionally limited to descendants of `inside`.

    Extracts the `take` attribute from every match or, if `take` is not set, the text of the first match.
    """

    any_of: Sequence[ElementMatcher]
    inside: ElementMatcher | None = None
    take: str | None = None


class _TagInfo(NamedTuple):
    """A classified tag. `container_for` and `match_for` are bitmasks with one bit per selector."""

    name: str = ""
    depth_change: int = 0
    container_for: int = 0
    match_for: int = 0


def _unescape_text(text: str) -> str:
    """Decode HTML entities, returning the text unchanged if a numeric entity exceeds Python's digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _decode_entity(entity: re.Match) -> str:
    """Decode an attribute entity only if it is complete, so `&reg` in `?a=1&region=2` is preserved."""
    return (
        _unescape_text(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )


def _parse_attributes(tag: str) -> dict[str, str]:
    raw_attrs = {
        key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(tag)[1:]
    }
    return (
        {key: _ENTITY.sub(_decode_entity, value) for key, value in raw_attrs.items()}
        if "&" in tag
        else raw_attrs
    )


def _classify_tag(selectors: Sequence[Selector], tag: str | None) -> _TagInfo:
    if tag is None:
        return _TagInfo()
    name = _NAME.match(tag)[1].lower()
    if tag[0] == "/":
        return _TagInfo(name, -1)
    attributes = _parse_attributes(tag)
    container_mask = 0
    match_mask = 0
    for index, selector in enumerate(selectors):
        if selector.inside:
            container_mask |= selector.inside.accepts(name, attributes) << index
        for matcher in selector.any_of:
            match_mask |= matcher.accepts(name, attributes) << index
    is_self_closing = tag[-1] == "/" and not _ATTRIBUTE.findall(tag)[-1][-1].endswith(
        "/"
    )
    return _TagInfo(
        name,
        0 if is_self_closing or name in _VOID_TAGS else 1,
        container_mask,
        match_mask,
    )


def _locate_matches(
    selectors: Sequence[Selector], tags: tuple[_TagInfo, ...]
) -> list[list[tuple[int, int]]]:
    """Return the opening and closing tag indices of each selector's matches."""
    matches = []
    closed_at = {}
    stack = []
    open_counts = defaultdict(int)
    scope_mask = sum(
        (selector.inside is None) << index for index, selector in enumerate(selectors)
    )
    for pos, (name, depth_change, container_mask, match_mask) in enumerate(tags):
        if match_mask & scope_mask:
            matches.append((pos, match_mask & scope_mask))
            closed_at[pos] = len(tags) if depth_change else pos
        if depth_change > 0:
            stack.append((name, pos, scope_mask))
            open_counts[name] += 1
            scope_mask |= container_mask
        elif depth_change < 0 and open_counts[name]:
            closed_name = None
            while closed_name != name:
                closed_name, opened_at, scope_mask = stack.pop()
                open_counts[closed_name] -= 1
                closed_at[opened_at] = pos
    return [
        [(pos, closed_at[pos]) for pos, mask in matches if mask >> index & 1]
        for index in range(len(selectors))
    ]


def extract_from_pages(
    pages: Iterable[str | None], selectors: Sequence[Selector]
) -> Iterator[tuple | None]:
    """Extract each selector's values from each page, in document order."""
    # A site's pages share a few templates, so cache the results for each distinct tag and page structure.
    classify = cache(partial(_classify_tag, selectors))
    locate = cache(partial(_locate_matches, selectors))

    def extract_values(page: str) -> Iterator[list]:
        tokens = _MARKUP.split(page)
        tags, following_texts = tokens[1::2], tokens[2::2]
        for selector, spans in zip(selectors, locate(tuple(map(classify, tags)))):
            if selector.take:
                yield [
                    _parse_attributes(tags[start]).get(selector.take)
                    for start, _ in spans
                ]
            else:
                yield [
                    "".join(
                        _unescape_text(text).strip() for text in following_texts[a:b]
                    )
                    for a, b in spans[:1]
                ]

    return (None if page is None else tuple(extract_values(page)) for page in pages)


def select_html(body: Column | str, **selectors: Selector) -> Column:
    """Return a struct with one array of extracted values per named selector, or null if `body` is null."""
    fields = ", ".join(f"{name}: array<string>" for name in selectors)

    def extract_batch(pages: pa.Array) -> pa.Array:
        extracted = extract_from_pages(pages.to_pylist(), list(selectors.values()))
        return pa.array(
            extracted, pa.struct(dict.fromkeys(selectors, pa.list_(pa.string())))
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a filter and parse pages twice.
    return arrow_udf(extract_batch, f"struct<{fields}>").asNondeterministic()(
        make_valid_utf8(body)
    )
