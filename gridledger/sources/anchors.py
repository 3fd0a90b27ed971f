"""Link extraction from crawled HTML pages."""

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import WHITESPACE
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

# Capture the five URL components with their delimiters so that an empty query is preserved.
_URL_PATTERN = re.compile(
    r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)

# int() rejects strings with thousands of digits. Leading zeros do not affect an entity's value, and
# eight significant digits are enough to show that it exceeds the maximum Unicode code point.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_ANCHOR_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("pos", pa.int32()),
        ("href", pa.string()),
        ("link", pa.string()),
        ("anchor_text", pa.string()),
    ]
)


def extract_anchors(pages: DataFrame) -> DataFrame:
    """Extract each ``<a href>`` with its position in the document, absolute URL and text.

    Markup inside comments, scripts and styles is ignored.
    """
    anchors = (
        pages.select("page_id", "url", "html")
        .dropna(subset="html")
        .mapInArrow(
            _parse_anchor_batches,
            "page_id bigint, pos int, href string, link string, anchor_text string",
        )
    )
    normalized_text = F.trim(
        F.regexp_replace("anchor_text", r"\p{IsWhite_Space}+", " ")
    )
    return anchors.withColumn("anchor_text", normalized_text)


def resolve_url(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url`` according to RFC 3986, section 5.2.

    ``urllib`` deviates from the RFC by dropping empty queries, fragments and path segments.
    """
    if not href:
        return base_url
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url
    ).groups("")
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(href).groups("")
    if not (scheme or host):
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
            path = base_dir + path
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix(root).split("/")
    resolved_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return root + "/".join(resolved_segments)


class _AnchorCollector(HTMLParser):
    """HTML parser that collects the ``href`` and text fragments of each ``<a href>`` element."""

    def __init__(self) -> None:
        super().__init__()
        self.anchors: list[tuple[str, list[str]]] = []
        self._is_in_anchor = False
        self._is_in_code = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_data(" ")
        self._is_in_code = tag in ("script", "style")
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self._is_in_anchor = bool(hrefs)
            if hrefs:
                self.anchors.append((hrefs[-1].strip(WHITESPACE), []))

    def handle_endtag(self, tag: str) -> None:
        self._is_in_code = False
        self.handle_data(" ")
        if tag == "a":
            self._is_in_anchor = False

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_comment(self, data: str) -> None:
        self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._is_in_anchor and not self._is_in_code:
            self.anchors[-1][1].append(data)


def _parse_anchor_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page_id, url, html in zip(*batch.to_pydict().values()):
            collector = _AnchorCollector()
            collector.feed(_DECIMAL_ENTITY.sub(r"&#\1", html))
            collector.close()
            rows += [
                (page_id, pos, href, resolve_url(url, href), "".join(text_parts))
                for pos, (href, text_parts) in enumerate(collector.anchors, start=1)
            ]
        if rows:
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_ANCHOR_SCHEMA
            )
