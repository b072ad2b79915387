"""Derive metadata and plain-text records from archived web responses.

Every response gives two WARC records: ``metadata``, with its headers, digest,
title and links as JSON, and ``conversion``, its visible text. Both name the
response that they refer to, and each other.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.text import slices
from dosewise.session import ship_package

RESPONSE_COLUMNS = ("record_id", "uri", "date", "http_headers", "payload")
DERIVED = (
    "record_id string, type string, refers_to string, concurrent_to string, uri string, date string, "
    "source_digest string, block_digest string, content_type string, content string"
)
_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|svg|head)\b[^>]*>", re.I)
_ENDS = {"": re.compile("-->")} | {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "template", "svg", "head")}
_BREAKS = re.compile(r"<(?:br|/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre|title))\b[^>]*>", re.I)
_TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
_SPACES, _LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n\s*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
_LINKS = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def without_hidden(page: str) -> str:
    """The page without comments and elements that aren't shown.

    What is never closed stays. Its end is looked for once, so that a long page
    full of open comments takes no longer than another.
    """
    parts, kept, at, open_ended = [], 0, 0, set()
    last = page.rfind(">") + 1
    while found := _HIDDEN.search(page, at, last):
        name, at = (found[1] or "").lower(), found.end()
        end = None if name in open_ended else _ENDS[name].search(page, at)
        if end:
            parts += [page[kept : found.start()], " "]
            kept = at = end.end()
        else:
            open_ended.add(name)
    return "".join(parts) + page[kept:]


def visible_text(page: str) -> str:
    """The text that a reader of the page sees, a line for each block."""
    page = without_hidden(page)
    last = page.rfind(">") + 1  # no tag ends after it
    text = _TAGS.sub("", _BREAKS.sub("\n", page[:last])) + page[last:]
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def page_metadata(page: str, headers: str) -> dict:
    """Source headers, title and links of a page."""
    title = _TITLE.search(page)
    links = [html.unescape(a or b or c) for a, b, c in _LINKS.findall(page)]
    return {"http_headers": headers, "title": visible_text(title[1]) if title else None, "links": links}


def derive(record_id: str, uri: str | None, date: str | None, headers: str | None, payload: str | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    page, source = payload or "", digest((payload or "").encode())
    kinds = ("metadata", "conversion")
    ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>" for kind in kinds]
    contents = json.dumps(page_metadata(page, headers or ""), ensure_ascii=False), visible_text(page)
    types = "application/json", "text/plain"
    return [
        (ids[k], kinds[k], record_id, ids[1 - k], uri, date, source, digest(contents[k].encode()), types[k], contents[k])
        for k in (0, 1)
    ]


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses, whole payloads included.

    ``responses`` has record_id, uri, date, http_headers and payload, all
    strings; other columns are ignored. Record ids follow from the response's
    id, so a repeated run gives the same ones. A missing payload counts as an
    empty one; a response without record_id can't be referred to and gives no
    records. Repeated rows give repeated records.
    """
    ship_package(responses.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in DERIVED.split(", ")]
        for part in slices(batches, "payload"):
            rows = [r for row in zip(*(c.to_pylist() for c in part.columns)) for r in derive(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=names)

    return responses.select(*RESPONSE_COLUMNS).where("record_id is not null").mapInArrow(convert, DERIVED)


def record_text() -> Column:
    """A derived record in WARC 1.1 form, for text output with an empty line between records."""
    head = [("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Concurrent-To", "concurrent_to"),
            ("WARC-Target-URI", "uri"), ("WARC-Date", "date"), ("WARC-Source-Payload-Digest", "source_digest"),
            ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(c)) for name, c in head]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), F.col("content"), F.lit("\r\n\r\n"))


def responses_of(pages: DataFrame) -> DataFrame:
    """Crawled pages (page_id, url, html) as responses; their table keeps no headers or dates."""
    key = F.sha2(F.concat_ws(" ", F.col("page_id").cast("string"), "url"), 256)
    parts = [F.substring(key, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    record_id = F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))
    missing = F.lit(None).cast("string")
    return pages.select(record_id.alias("record_id"), F.col("url").alias("uri"), missing.alias("date"), missing.alias("http_headers"), F.col("html").alias("payload"))


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and text records of all crawled pages."""
    return derived_records(responses_of(spark.read.parquet(f"{sf_dir}/pages.parquet")))
