"""WARC derivatives: a metadata and a plain-text conversion record for each captured page.

Both name the response that they were made from, with its address, date and
payload digest, so a derivative can be traced without the original archive.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
TITLE = re.compile(r"<title[^>]*>([^<]*)", re.I)
PAGE_TAG = re.compile(r"<html[^>]*>", re.I)
LANGUAGE = re.compile(r"\slang\s*=\s*[\"']?([\w-]+)", re.I)
LINK_TAG = re.compile(r"<a\s[^>]*>", re.I)
ADDRESS = re.compile(r"href\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
HEAD, HEAD_END = re.compile(r"<head\b", re.I), re.compile(r"</head\s*>|(?=<body\b)", re.I)
#: The one element of a head that holds text, besides those of ``HIDDEN``; pages may leave out the tags around the head.
HEAD_TEXT, HEAD_TEXT_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINE_TEXT = re.compile(r"[^<]*")
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|hr)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
GAPS = re.compile(r"[^\S\n]+")

RECORDS = (
    "page_id {id_type}, record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_payload_digest string, content_type string, block_digest string, content_length long, block string"
)


def digest(data: bytes) -> str:
    """A SHA-1 digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_name(*parts: object) -> str:
    """A record identifier that is the same whenever the same parts are given."""
    return f"<urn:uuid:{uuid.UUID(hashlib.md5(repr(parts).encode()).hexdigest(), version=4)}>"


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def without(page: str, opening: re.Pattern, closing: re.Pattern, unclosed: re.Pattern | None = None) -> str:
    """``page`` without the elements from ``opening`` to ``closing``.

    Where no end follows, only what ``unclosed`` matches goes with the opening
    tag; without it the tag stays. Each end is looked for once, so the time is
    in proportion to the page however its tags are broken.
    """
    parts, at, ends = [], 0, True
    for start in opening.finditer(page):
        if start.start() < at:
            continue
        end = closing.search(page, start.end()) if ends else None
        ends = end is not None
        end = end or (unclosed and unclosed.match(page, start.end()))
        if end is None:
            break
        parts.append(page[at : start.start()])
        at = end.end()
    return "".join([*parts, page[at:]])


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    page = without(page, HEAD, HEAD_END)
    # Behind the last bracket no tag can end, and looking for one there would take long.
    last = page.rfind(">") + 1
    flat = TAG.sub("", BREAK.sub("\n", without(page[:last], HEAD_TEXT, HEAD_TEXT_END, LINE_TEXT))) + page[last:]
    lines = (line.strip() for line in GAPS.sub(" ", html.unescape(flat)).split("\n"))
    return "\n".join(line for line in lines if line)


def page_fields(page: str, address: str) -> str:
    """Title, language and outgoing links, in the form of WARC metadata fields."""
    fields = []
    tags = page[: page.rfind(">") + 1]
    title = TITLE.search(tags)
    language = next(filter(None, (LANGUAGE.search(tag[0]) for tag in PAGE_TAG.finditer(tags))), None)
    for name, found in (("title", title), ("language", language)):
        if found and one_line(found[1]):
            fields.append(f"{name}: {one_line(found[1])}")
    for tag in LINK_TAG.finditer(tags):
        start = ADDRESS.search(page, *tag.span())
        found = start and VALUE.match(page, start.end())
        if not found:
            continue
        link = one_line(found[1] or found[2] or found[3] or "")
        try:
            fields.append(f"outlink: {urljoin(address, link)} L a/@href")
        except ValueError:  # not an address
            fields.append(f"outlink: {link} L a/@href")
    return "".join(f"{f}\r\n" for f in fields)


def derive_records(pages: DataFrame, captured_at: str | None = None) -> DataFrame:
    """Two rows of ``RECORDS`` for each row of ``pages(page_id, url, html)``.

    ``captured_at`` is the WARC-Date of pages without a ``captured_at`` column
    of their own; where neither tells a date, it stays null. A column ``record_id`` names the response; without it, or
    where it is null, the identifier comes from the page's ID, address and
    payload. A null page counts as an empty one, and a null address stays
    null. Equal input rows give equal records.
    """
    own = {c: F.col(c).cast("string") for c in ("record_id", "captured_at") if c in pages.columns}
    source = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\s\x00-\x1f]+", "%20").alias("url"),
        "html",
        own.get("record_id", F.lit(None).cast("string")).alias("response"),
        F.coalesce(own.get("captured_at", F.lit(None)), F.lit(captured_at)).cast("string").alias("date"),
    )

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        for batch in batches:
            rows = []
            for page_id, url, page, response, date in batch.itertuples(index=False, name=None):
                page_id = None if pd.isna(page_id) else page_id
                payload = (page or "").encode()
                source_digest = digest(payload)
                response = response or record_name("response", page_id, url, source_digest)
                shown = HIDDEN.sub("", page or "")
                for kind, mime, block in (
                    ("metadata", "application/warc-fields", page_fields(shown, url or "")),
                    ("conversion", "text/plain", page_text(shown)),
                ):
                    data = block.encode()
                    rows.append((page_id, kind, record_name(kind, response), response, url, date, source_digest, mime, digest(data), len(data), block))
            yield pd.DataFrame(rows, columns=names)

    return source.mapInPandas(derive, RECORDS.format(id_type=source.schema["page_id"].dataType.simpleString()))


def record_text(version: str = "WARC/1.1") -> Column:
    """A record of ``derive_records`` as it stands in a WARC file, up to the blank lines that end it."""
    headers = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "warc_date",
        "WARC-Refers-To-Payload-Digest": "source_payload_digest",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
        "Content-Length": "content_length",
    }
    # A header whose value is null is left out.
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(version), *lines), F.lit("\r\n\r\n"), F.col("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes gzipped WARC files, one for each partition, into the new folder ``path``."""
    records.select(record_text().alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
