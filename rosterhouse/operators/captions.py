"""Extract captioned images from a table of HTML pages.

Spark has no HTML tokenizer, so this step runs Python on the executors, over Arrow batches.
"""

import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A level caption such as "Level 3", "level 1-2" or "Level 4 & 5".
_CAPTION_PATTERN = re.compile(r"\bLevel\s*\d+(?:\s*[-–&]\s*\d+)?\b", re.IGNORECASE)
# The gallery ends at the first of these headings that contains "summary".
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4"})
# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_IMAGE_SCHEMA = pa.schema(
    {
        "title": pa.string(),
        "position": pa.int32(),
        "url": pa.string(),
        "caption": pa.string(),
    }
)


def extract_captioned_images(pages: DataFrame, look_ahead: int = 10) -> DataFrame:
    """Extract images of each page's subject that have a level caption within ``look_ahead`` nodes.

    ``pages`` has ``title`` and ``html``. Returns ``title``, ``position`` among the page's images,
    ``url`` and ``caption``. An image matches the subject if its URL or alt text contains the title
    with spaces replaced by underscores.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = [
                image
                for title, html in zip(*batch.columns)
                for image in _extract_page_images(
                    title.as_py(), html.as_py(), look_ahead
                )
            ]
            yield pa.RecordBatch.from_pylist(images, _IMAGE_SCHEMA)

    return (
        pages.select("title", "html")
        .dropna()
        .mapInArrow(extract, from_arrow_schema(_IMAGE_SCHEMA))
    )


def _extract_page_images(title: str, html: str, look_ahead: int) -> Iterator[dict]:
    page = _Page(html)
    subject = title.replace(" ", "_").lower()
    gallery = page.nodes_before_summary()
    images = ((index, node) for index, node in enumerate(gallery) if node.tag == "img")
    for position, (index, image) in enumerate(images):
        url = image.attributes.get("data-src") or image.attributes.get("src") or ""
        if any(
            subject in (text or "").lower()
            for text in (url, image.attributes.get("alt"))
        ):
            captions = map(page.caption_in, gallery[index + 1 : index + 1 + look_ahead])
            if caption := next(filter(None, captions), None):
                yield {
                    "title": title,
                    "position": position,
                    "url": url,
                    "caption": caption[0],
                }


@dataclass
class _Node:
    """An element, text or comment node, with its start and end offsets in the page text."""

    start: int
    end: int
    tag: str | None = None
    attributes: dict = field(default_factory=dict)
    comment: str = ""


class _Page(HTMLParser):
    """An HTML page parsed into a flat list of nodes and one string of their trimmed text.

    Nodes hold offsets rather than text, so deep or unclosed nesting costs no more than flat markup.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes: list[_Node] = []
        self._open: list[_Node] = []
        self._open_tags: Counter[str] = Counter()
        self._chunks: list[str] = []
        self._texts: list[str] = []
        self._length = 0
        self.feed(html)
        self.close()
        # Any data left in the tokenizer's buffer is the content of a truncated script.
        self.handle_data(self.rawdata)
        self._end_text()
        for element in self._open:
            element.end = self._length
        self.text = "".join(self._texts)
        self._caption_starts = [
            match.start() for match in _CAPTION_PATTERN.finditer(self.text)
        ]

    def nodes_before_summary(self) -> list[_Node]:
        for index, node in enumerate(self.nodes):
            if (
                node.tag in _HEADING_TAGS
                and "summary" in self.text[node.start : node.end].lower()
            ):
                return self.nodes[:index]
        return self.nodes

    def caption_in(self, node: _Node) -> re.Match | None:
        if node.comment:
            return _CAPTION_PATTERN.search(node.comment)
        caption_index = bisect_left(self._caption_starts, node.start)
        if caption_index == len(self._caption_starts):
            return None
        return _CAPTION_PATTERN.match(
            self.text, self._caption_starts[caption_index], node.end
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_text()
        self.nodes.append(_Node(self._length, self._length, tag, dict(attrs)))
        if tag not in _VOID_TAGS:
            self._open.append(self.nodes[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            element = self._open.pop()
            element.end = self._length
            self._open_tags[element.tag] -= 1

    def handle_data(self, data: str) -> None:
        self._chunks.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()
        self.nodes.append(_Node(self._length, self._length, comment=data))

    handle_decl = handle_pi = unknown_decl = handle_comment

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _end_text(self) -> None:
        raw, self._chunks, start = "".join(self._chunks), [], self._length
        if text := raw.strip():
            self._texts.append(text + " ")
            self._length += len(text) + 1
        if raw:
            self.nodes.append(_Node(start, self._length))
