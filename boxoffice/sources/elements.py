"""The marked elements of saved pages, for content that is laid out without tables.

One pass over a page lists the elements that carry a wanted attribute, each with the span of
the page's text inside it and the number of the last such element inside it. What they
mean is worked out with Spark expressions over that list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_ws
from .html import spread_for_python
from .tables import CAPTURE_RANK, with_body_hash

EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ELEMENTS = "array<struct<no: int, last: int, begin: int, end: int, attributes: map<string, string>>>"


class ElementList(HTMLParser):
    def __init__(self, wanted: tuple[str, ...]):
        super().__init__()
        self.wanted = wanted
        self.texts: list[str] = []
        self.length = 0
        self.open: list[tuple[str, dict | None]] = []
        self.found: list[dict] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = [(name, value or "") for name, value in dict(attrs).items() if name in self.wanted]
        element = None
        if marks:
            element = {"no": len(self.found), "last": len(self.found), "begin": self.length, "end": self.length, "attributes": marks}
            self.found.append(element)
        if tag not in EMPTY_TAGS:
            self.open.append((tag, element))

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest open element of this name and all that were left open in it."""
        if any(name == tag for name, _ in self.open):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.texts.append(data)
        self.length += len(data)

    def _close(self) -> str:
        tag, element = self.open.pop()
        if element:
            element.update(last=len(self.found) - 1, end=self.length)
        return tag

    def read(self, body: str) -> tuple[str, list[dict]]:
        self.feed(re.sub("<[^<>]*$", "", body))  # a page may end inside a tag
        self.close()
        while self.open:
            self._close()
        return "".join(self.texts), self.found


def page_elements(captures: DataFrame, wanted: tuple[str, ...]) -> DataFrame:
    """Each stored page's capture_id, the columns that rank its copies, page_text and elements.

    ``elements`` lists those with an attribute in ``wanted``, in page order. Callers take what they
    need from them before they settle repeated captures, so that no page texts are shuffled.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                texts, elements = zip(*(ElementList(wanted).read(body or "") for body in rows["body"].to_pylist()), strict=True)
                kind = pa.list_(pa.struct([("no", pa.int32()), ("last", pa.int32()), ("begin", pa.int32()), ("end", pa.int32()),
                                           ("attributes", pa.map_(pa.string(), pa.string()))]))
                others = [name for name in rows.schema.names if name != "body"]
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in others), pa.array(texts, pa.string()), pa.array(elements, kind)],
                                                 [*others, "page_text", "elements"])

    rows = spread_for_python(with_body_hash(captures).select("capture_id", *CAPTURE_RANK, "body"))
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in rows.columns if name != "body")
    return rows.mapInArrow(parse, f"{kinds}, page_text string, elements {ELEMENTS}")


def text_of(element: Column) -> Column:
    """An element's text with white space collapsed."""
    return collapse_ws(F.substr(F.col("page_text"), element["begin"] + 1, element["end"] - element["begin"]))


def has_class(element: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(F.split(element["attributes"]["class"], r"\s+"), name), F.lit(False))


def inside(outer: Column) -> Column:
    """The elements inside ``outer``, in page order."""
    return F.slice("elements", outer["no"] + 2, outer["last"] - outer["no"])
