"""Flatten an HTML element tree into arrays that built-in Spark functions can query.

Matching start and end tags requires a stack, so that step alone runs in Python, as an Arrow UDF. All
extraction rules are column expressions over its output.
"""

import re
import sys
from collections.abc import Callable, Collection
from functools import cache, partial
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType
from pyspark.sql.pandas.types import to_arrow_type

from flatlake.functions.markup import COMMENT, TAG_BODY, TAG_NAME_END
from flatlake.functions.text import WHITE_SPACE
from flatlake.schema import INT, TEXT, struct_of

# Serialize the parser with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements are stored in document order, so an element's descendants follow it up to index ``end`` (exclusive).
_ELEMENT = struct_of(
    index=INT,
    tag=TEXT,
    attributes=MapType(TEXT, TEXT),
    parent=INT,
    first_node=INT,
    node_count=INT,
    text_length=INT,
    end=INT,
)
_OUTLINE = struct_of(
    nodes=ArrayType(TEXT), node_parents=ArrayType(INT), elements=ArrayType(_ELEMENT)
)

# An outline held as Python objects is many times larger than its page, so small batches limit memory use.
_PAGES_PER_BATCH = 50

_NO_PARENT = -1
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A token is a text span plus the markup that follows it. Script and style content is consumed with the start tag.
_TEXT = r"([^<]*+(?:<(?![a-z/!?])[^<]*+)*+)"
_TAG_NAME = r"[a-z][^\s/>]*+"
_END_TAG = rf"</({_TAG_NAME})[^>]*+>"
_START_TAG = rf"<((?P<hidden>script|style){TAG_NAME_END}|{_TAG_NAME})({TAG_BODY})>"
_RAW_TEXT_CONTENT = rf"(?(hidden).*?(?=</(?P=hidden){TAG_NAME_END}|\Z))"
_TOKEN = re.compile(
    rf"{_TEXT}(?:{_END_TAG}|{_START_TAG}{_RAW_TEXT_CONTENT}|{COMMENT}|<[^>]*+>?)?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)


def outline(html: Column, attributes: Collection[str]) -> Column:
    """Parse a page into trimmed, non-empty text nodes and elements, keeping only the given attributes.

    Comment, script and style content is skipped. An end tag closes the nearest matching open element and is
    ignored if there is none. Unclosed elements are closed at the end of input, so malformed HTML never raises.
    """
    arrow_type = to_arrow_type(_OUTLINE)
    attribute_names = frozenset(attributes)

    @arrow_udf(_OUTLINE)
    def scan_html(pages: pa.Array) -> pa.Array:
        # Pages from the same site share most of their tags, so cache parsed attributes per batch.
        parse_attributes = cache(partial(_parse_attributes, wanted=attribute_names))
        batches = (
            pages.slice(start, _PAGES_PER_BATCH).to_pylist()
            for start in range(0, len(pages), _PAGES_PER_BATCH)
        )
        chunks = [
            pa.array(
                [_parse_html(page or "", parse_attributes) for page in batch],
                arrow_type,
            )
            for batch in batches
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and parse each page twice.
    return scan_html.asNondeterministic()(html)


def _parse_html(
    html: str, parse_attributes: Callable[[str], list | None]
) -> tuple[list, list, list]:
    nodes, node_parents, elements = [], [], []
    open_tags = []
    current_index, char_count = _NO_PARENT, 0

    def close_element() -> str:
        nonlocal current_index
        tag, attributes, parent, first_node, start_offset = elements[current_index]
        node_count, text_length = len(nodes) - first_node, char_count - start_offset
        elements[current_index] = (
            current_index,
            tag,
            attributes,
            parent,
            first_node,
            node_count,
            text_length,
            len(elements),
        )
        current_index = parent
        return open_tags.pop()

    for text, end_tag, start_tag, _raw_text_tag, tag_body in _TOKEN.findall(html):
        if text and (text := _decode_entities(text).strip(WHITE_SPACE)):
            nodes.append(text)
            node_parents.append(current_index)
            char_count += len(text)
        if start_tag:
            tag = start_tag.lower()
            elements.append(
                (tag, parse_attributes(tag_body), current_index, len(nodes), char_count)
            )
            current_index = len(elements) - 1
            open_tags.append(tag)
            if (
                tag in _VOID_TAGS
                or tag_body == "/"
                or tag_body.endswith((" /", '"/', "'/"))
            ):
                close_element()
        elif (tag := end_tag.lower()) in open_tags:
            while close_element() != tag:
                pass
    while open_tags:
        close_element()
    return nodes, node_parents, elements


def _parse_attributes(
    inside_tag: str, wanted: frozenset[str]
) -> list[tuple[str, str]] | None:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(inside_tag):
        if name.lower() in wanted:
            attributes.setdefault(name.lower(), _decode_entities("".join(value_groups)))
    return list(attributes.items()) or None


def _decode_entities(text: str) -> str:
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return text


class Outline:
    """Column expressions for querying the output of ``outline``. A null element always produces null."""

    def __init__(self, column_name: str):
        self._column_name = column_name

    @property
    def nodes(self) -> Column:
        """The page's text nodes, in document order."""
        return col(f"{self._column_name}.nodes")

    @property
    def elements(self) -> Column:
        """The page's elements, in document order."""
        return col(f"{self._column_name}.elements")

    def tagged(self, *tags: str) -> Column:
        """Return the elements with any of the given tags, in document order."""
        return F.filter(self.elements, lambda element: element["tag"].isin(*tags))

    def text(self, element: Column, separator: str = "") -> Column:
        """Join the element's text nodes with ``separator``."""
        return array_join(
            _slice_array(self.nodes, element["first_node"], element["node_count"]),
            separator,
        )

    def spaced_text(self, element: Column) -> Column:
        """Join the element's text nodes with single spaces."""
        return self.text(element, " ")

    def initial(self, element: Column) -> Column:
        """Return the first character of the element's text without building the full string."""
        return when(
            element["node_count"] > 0,
            substring(get(self.nodes, element["first_node"]), 1, 1),
        )

    def opening(self, element: Column, length: int) -> Column:
        """Return at least the first ``length`` characters of the element's text without building the full string."""
        return array_join(
            _slice_array(
                self.nodes,
                element["first_node"],
                least(element["node_count"], lit(length)),
            ),
            "",
        )

    def first_containing(self, tags: Collection[str], pattern: str) -> Column:
        """Return the first element with any of the given tags whose text matches an unanchored regex.

        An element's text includes its descendants' text, so its subtree is skipped if it doesn't match. No text is
        searched twice, regardless of nesting depth.
        """

        # The accumulator holds the next index to check, or ``-1 - index`` once a match is found.
        def advance_search(acc: Column, element: Column) -> Column:
            return (
                when(
                    (acc < 0) | (element["index"] < acc) | ~element["tag"].isin(*tags),
                    acc,
                )
                .when(self.text(element).rlike(pattern), -1 - element["index"])
                .otherwise(element["end"])
            )

        return get(self.elements, -1 - aggregate(self.elements, lit(0), advance_search))

    @staticmethod
    def spaced_length(element: Column) -> Column:
        """Return the length of the element's ``spaced_text`` without building the string."""
        return greatest(
            element["text_length"] + element["node_count"] - 1, element["text_length"]
        )

    def short_texts(self, tags: Collection[str], max_length: int) -> Column:
        """Return the text of each element that has any of the given tags and 1 to ``max_length`` characters."""
        short_elements = F.filter(
            self.tagged(*tags),
            lambda element: element["text_length"].between(1, max_length),
        )
        return transform(short_elements, lambda element: self.text(element))

    def descendants(self, element: Column) -> Column:
        """Return the element's descendants, in document order."""
        start_index = element["index"] + 1
        return _slice_array(self.elements, start_index, element["end"] - start_index)

    def parent(self, element: Column) -> Column:
        """Return the element's parent."""
        return get(self.elements, element["parent"])

    def next_sibling(self, element: Column) -> Column:
        """Return the next element with the same parent."""
        next_element = get(self.elements, element["end"])
        return when(next_element["parent"] == element["parent"], next_element)

    def find_node(self, text: Column | str) -> Column:
        """Return the 1-based position of the first text node equal to ``text``, or null if there is none."""
        return nullifzero(array_position(self.nodes, text)).cast("int")

    def node_parent(self, position: Column) -> Column:
        """Return the parent element of the text node at a 1-based position."""
        return get(
            self.elements, get(f"{self._column_name}.node_parents", position - 1)
        )


def _slice_array(items: Column, start_index: Column, count: Column) -> Column:
    # Spark's ``slice`` unpacks the whole array on every call, which takes quadratic time on a large page.
    return transform(
        array_repeat(start_index, count),
        lambda start, offset: get(items, start + offset),
    )
