"""WARC archives of web pages and the ordered index of their captures.

Pages are written as WARC records, in archives of bounded size; a payload that several
pages share is stored once and the others revisit it. Reading the archives back
gives an index entry per record. Each archive's entries are sorted by URL key and
time, and such runs are merged through a loser tree, range by range of the key, so
the whole index is in order: all captures of a URL follow each other in time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import rows

#: Bytes of an archive before compression; only a record that is longer alone exceeds them.
ARCHIVE_BYTES = 64 << 20
#: Index entries that one task merges.
RANGE_ENTRIES = 100_000

INDEX = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "url_key string, captured_at string, url string, archive string, position long")
#: Between two records. Spark's text files put it after each.
BREAK = "\r\n\r\n"


def url_key(url: str) -> str:
    """A URL with its host's labels turned round, so that sorting brings a site's pages together."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    name = ",".join(reversed(host.removeprefix("www.").split(".")))
    port = f":{port}" if port and port != {"http": 80, "https": 443}.get(parts.scheme) else ""
    return f"{name}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, payload: str, sha1: str, refers_to: int | None, at: str) -> str:
    """One record without the break after it. A revisit keeps the HTTP head alone, which states the payload's length."""
    size = len(payload.encode())
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {at}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = head if refers_to is not None else head + payload
    lines.append(f"Content-Length: {len(head) + (size if refers_to is None else 0)}")
    return "\r\n".join(lines) + BREAK + block


def write_archives(pages: DataFrame, folder: str, captured_at: datetime) -> None:
    """Write a record per page, html in UTF-8, a null as an empty payload.

    Of pages with equal payloads the one with the largest id is stored. A repeated
    row of that page is stored again; pages without an id revisit it like others.
    """
    at = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    stored = (own.groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    dealt = own.join(stored, "sha1", "left").select("page_id", "url", "html", "sha1", refers_to.alias("refers_to"))

    schema = "archive int, value string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = 0, 0
        for batch in batches:
            out = []
            for page in zip(*(c.to_pylist() for c in batch.columns)):
                value = record(*page, at)
                size = len(value.encode()) + len(BREAK)
                if held and held + size > ARCHIVE_BYTES:
                    number, held = number + 1, 0
                held += size
                out.append((number, value))
            yield rows(schema, out)

    (dealt.mapInArrow(run, schema).write.partitionBy("archive").option("lineSep", BREAK).option("compression", "gzip")
     .text(folder))


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(data: bytes, archive: str = "") -> Iterator[tuple]:
    """Index entries, as in ``INDEX``, of an archive's records. Raises on a payload that its digest doesn't match."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields, start = _fields(data[at:end]), end + 4
        stop = start + int(fields["content-length"])
        body = data.index(b"\r\n\r\n", start, stop) + 4
        size, digest = int(_fields(data[start:body - 4])["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response":
            found = base64.b32encode(hashlib.sha1(data[body:stop]).digest()).decode()
            if (found, stop - body) != (digest, size):
                raise ValueError(f"damaged record at {at} of {archive}")
        url = fields.get("warc-target-uri")
        yield (_page(fields["warc-record-id"]), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to")),
               url_key(url or ""), fields["warc-date"], url, archive, at)
        at = stop + 4


def order(entry: tuple) -> tuple:
    """By URL key, time and page id, null ids first."""
    return entry[5], entry[6], entry[0] is not None, entry[0] or 0


def natural_runs(entries: Iterable[tuple]) -> list[list[tuple]]:
    """Split entries into runs that are in order."""
    out: list[list[tuple]] = []
    for e in entries:
        if out and order(out[-1][-1]) <= order(e):
            out[-1].append(e)
        else:
            out.append([e])
    return out


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs through a loser tree: each entry costs one comparison per level."""
    k = len(runs)
    after = ("\U0010ffff" * 2, "", True, 0)  # beyond all entries: keys come from URLs in ASCII
    heads = [(order(r[0]), i) for i, r in enumerate(runs)]
    place = [0] * k
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[best][place[best]]
        place[best] += 1
        heads[best] = (order(runs[best][place[best]]), best) if place[best] < len(runs[best]) else (after, best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(spark: SparkSession, folder: str, entries: int) -> DataFrame:
    """Read all archives below ``folder`` back as one index in global order; ``entries`` is about how many they hold.

    The archives may come from several crawls. A URL's captures then follow each other in time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name = "/".join(path.as_py().split("/")[-2:])
                yield rows(INDEX, sorted(read_records(gzip.decompress(content.as_py()), name), key=order))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = natural_runs(e for b in batches for e in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for entry in merge(runs) if runs else ():
            out.append(entry)
            if len(out) == 10_000:
                yield rows(INDEX, out)
                out = []
        yield rows(INDEX, out)

    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", "true").load(folder)
                .select("path", "content").mapInArrow(read, INDEX))
    return (archives.repartitionByRange(max(1, math.ceil(entries / RANGE_ENTRIES)), "url_key", "captured_at", "page_id")
            .mapInArrow(merged, INDEX))


def archive(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write ``pages`` to WARC archives in ``folder`` and return the index read from them."""
    write_archives(pages, folder, captured_at or datetime.now(timezone.utc))
    return capture_index(pages.sparkSession, folder, pages.count())
