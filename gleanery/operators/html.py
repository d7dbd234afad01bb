"""Extract columns from raw HTML, which is rarely well formed enough for Spark's XPath functions.

A *selector* is a sequence of steps, each searching within the element matched by the previous one:

    div.price        the text of the first `div` with the class `price`
    nav a[1]@href    the `href` of the second `a` inside the first `nav`
    @href            an attribute of the enclosing element; an empty selector returns its text

Text values include all descendant text, untrimmed, with entities decoded. Comments, scripts and
styles are ignored. Unclosed elements end with their parent or the page. Missing values are null.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Void elements, which have no end tag in the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
MAX_CACHED_TAGS = 4096

# Matches an end tag, script or style block, start tag, comment or declaration, even if truncated.
_MARKUP = re.compile(
    r"""(<(?: /[^>]*>?
            | (?i:script(?=[\s/>]).*?(?:</script\s*>|\Z))
            | (?i:style(?=[\s/>]).*?(?:</style\s*>|\Z))
            | [a-zA-Z][^>=]*+(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*+>?
            | !--.*?(?:-->|\Z)
            | [!?][^>]*>? ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(
    r"(?ai)<(?P<slash>/?)(?!(?:script|style)[\s/>])(?P<name>[a-z][^\s/>]*)"
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?)\w+[;=]?", re.ASCII)
_STEP = re.compile(r"([\w-]+)(?:\.([\w-]+))?(?:\[(\d+)\])?")

# A (tag name, CSS class) pair. A class of None matches on the tag name alone.
ElementKind = tuple[str, str | None]


class _Selector(NamedTuple):
    steps: list[tuple[ElementKind, int]]
    attribute: str


def extract_html_fields(html: Column, fields: Mapping[str, str]) -> Column:
    """Return a struct column with one field per named selector."""
    selectors = [_parse_selector(text) for text in fields.values()]
    return_type = pa.struct([(name, pa.string()) for name in fields])

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [page.read(0, selectors) for page in _index_pages(pages, selectors)],
            return_type,
        )

    return F.arrow_udf(extract, from_arrow_type(return_type))(html)


def html_records(
    html: Column,
    parent: str,
    child: str,
    parent_fields: Mapping[str, str],
    child_fields: Mapping[str, str],
) -> Column:
    """Return an array column with one struct per `child` inside a `parent`, in document order.

    Each struct contains the nearest parent's fields, followed by the child's fields.
    """
    record_selectors = [_parse_selector(parent), _parse_selector(child)]
    if any(len(selector.steps) != 1 for selector in record_selectors):
        raise ValueError(
            "parent and child must each be one tag, with or without a class"
        )
    kinds = [selector.steps[0][0] for selector in record_selectors]
    parent_selectors = [_parse_selector(text) for text in parent_fields.values()]
    child_selectors = [_parse_selector(text) for text in child_fields.values()]
    return_type = pa.list_(
        pa.struct([(name, pa.string()) for name in [*parent_fields, *child_fields]])
    )

    def extract(pages: pa.Array) -> pa.Array:
        records = []
        for page in _index_pages(
            pages, record_selectors + parent_selectors + child_selectors
        ):
            parents = page.parents(*kinds)
            parent_values = {
                pos: page.read(pos, parent_selectors) for pos in set(parents.values())
            }
            records.append(
                [
                    parent_values[parents[pos]] + page.read(pos, child_selectors)
                    for pos in parents
                ]
            )
        return pa.array(records, return_type)

    return F.arrow_udf(extract, from_arrow_type(return_type))(html)


class _IndexedPage:
    """A page split into text and markup tokens, with start and end indexes of selected elements."""

    def __init__(self, html: str, classify_tag: Callable[[str], tuple]):
        self.pieces = tokens = _MARKUP.split(html)
        self.starts: dict[ElementKind, list[int]] = defaultdict(list)
        self.ends = ends = [len(tokens)] * len(tokens)
        tag_stack, start_stack = [], []
        for pos in range(1, len(tokens), 2):
            name, is_opening, is_closing, kinds = classify_tag(tokens[pos])
            if is_opening:
                tag_stack.append(name)
                start_stack.append(pos)
                for kind in kinds:
                    self.starts[kind].append(pos)
            if (
                is_closing
                and tag_stack
                and (tag_stack[-1] == name or name in tag_stack)
            ):
                while tag_stack.pop() != name:
                    ends[start_stack.pop()] = pos
                ends[start_stack.pop()] = pos

    def parents(self, parent: ElementKind, child: ElementKind) -> dict[int, int]:
        """Map each child's token index to its nearest parent's, omitting children without one."""
        elements = [(pos, False) for pos in self.starts[child]]
        elements += [(pos, True) for pos in self.starts[parent]]
        parent_stack, parent_by_child = [], {}
        for pos, is_parent in sorted(elements):
            while parent_stack and self.ends[parent_stack[-1]] < pos:
                parent_stack.pop()
            if is_parent:
                parent_stack.append(pos)
            elif parent_stack:
                parent_by_child[pos] = parent_stack[-1]
        return parent_by_child

    def read(self, pos: int, selectors: Iterable[_Selector]) -> tuple:
        """Evaluate selectors within the element starting at token `pos` (0 for the whole page)."""
        return tuple(self._value(pos, selector) for selector in selectors)

    def _value(self, pos: int, selector: _Selector) -> str | None:
        for kind, index in selector.steps:
            starts = self.starts[kind]
            match_idx = bisect_right(starts, pos) + index
            if match_idx >= len(starts) or starts[match_idx] > self.ends[pos]:
                return None
            pos = starts[match_idx]
        if selector.attribute:
            return (
                _parse_attributes(self.pieces[pos]).get(selector.attribute)
                if pos
                else None
            )
        return "".join(
            map(_safe_unescape, self.pieces[pos + pos % 2 : self.ends[pos] : 2])
        )


def _index_pages(
    pages: pa.Array, selectors: Iterable[_Selector]
) -> Iterator[_IndexedPage]:
    selected_kinds = {kind for selector in selectors for kind, _ in selector.steps}
    # Most tags repeat across a site's pages, but link and image tags vary, so bound the cache.
    classify_tag = lru_cache(MAX_CACHED_TAGS)(partial(_classify_tag, selected_kinds))
    return (_IndexedPage(html.as_py() or "", classify_tag) for html in pages)


def _classify_tag(
    wanted: set[ElementKind], markup: str
) -> tuple[str, bool, bool, set[ElementKind]]:
    """Return a tag's name, its opening and closing flags, and the kinds it matches in `wanted`."""
    tag = _TAG.match(markup) if markup.endswith(">") else None
    if tag is None:
        return "", False, False, set()
    name = tag["name"].lower()
    if tag["slash"]:
        return name, False, True, set()
    classes = [None, *_parse_attributes(markup).get("class", "").split()]
    is_self_closing = markup.endswith("/>") and _ATTRIBUTE.sub("", markup).endswith(
        "/>"
    )
    kinds = wanted.intersection((name, css_class) for css_class in classes)
    return name, True, is_self_closing or name in VOID_TAGS, kinds


def _parse_attributes(tag: str) -> dict[str, str]:
    pairs = _ATTRIBUTE.findall(tag)[1:]
    return {
        name.lower(): _ENTITY.sub(_decode_entity, "".join(value))
        for name, *value in pairs
    }


def _decode_entity(match: re.Match) -> str:
    """Decode only complete entities in attributes, preserving query strings like `?a=1&copy=2`."""
    return _safe_unescape(match[0]) if match[1] or match[0][1:] in html5 else match[0]


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric character references with thousands of digits exceed Python's int parsing limit.
        return text


def _parse_selector(text: str) -> _Selector:
    path, _, attribute = text.partition("@")
    steps = [_STEP.fullmatch(step) for step in path.split()]
    if not all(steps):
        raise ValueError(
            f"{text!r} is no selector; write steps like tag.class[index]@attribute"
        )
    return _Selector(
        [((s[1].lower(), s[2]), int(s[3] or 0)) for s in steps], attribute.lower()
    )
