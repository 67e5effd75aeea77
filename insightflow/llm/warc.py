"""Web archives (WARC 1.1): pages written as records, and records put together again from segments.

Long records are split into segments as the format provides: the first is a record of its own, the
others are continuation records that name its id as their origin and carry a segment number; the
last one states the total length. HTTP bodies are stored with chunked transfer framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm.storage import stored
from insightflow.session import fresh_path
from insightflow.sources.tables import read_raw

SEGMENT = 32 * 1024
CHUNK = 8 * 1024
FILE_RECORDS = 2000
REVISIT_BYTES = 1000
RECORD_END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PIECE = "origin string, type string, refers_to string, number int, total long, block binary"


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(payload[i : i + size]), payload[i : i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The body without its transfer framing; None where the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or len(body) < end + size + 4:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + size + 4


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", len(block))] if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block


def record_id(page_id: str | None, digest: str) -> str:
    """The id of a page's record. It names the payload too, so that pages with one id stay apart."""
    return f"<urn:page:{page_id or ''}:{digest}>"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples():
            origin, revisit = record_id(row.page_id, row.digest), not pd.isna(row.refers_to)
            uri = "".join((row.url or "").split()) or None
            block = HTTP_HEAD + (b"" if revisit else chunked(row.payload or b""))
            parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
            split = len(parts) > 1
            out.append(_record([("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", origin), ("WARC-Date", row.date), ("WARC-Target-URI", uri),
                                ("WARC-Refers-To", record_id(row.refers_to, row.digest) if revisit else None), ("WARC-Segment-Number", 1 if split else None)], parts[0]))
            for i, part in enumerate(parts[1:], 2):
                out.append(_record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"{origin[:-1]}:{i}>"), ("WARC-Date", row.date), ("WARC-Target-URI", uri),
                                    ("WARC-Segment-Origin-ID", origin), ("WARC-Segment-Number", i), ("WARC-Segment-Total-Length", len(block) if i == len(parts) else None)], part))
        yield pd.DataFrame({"record": out})


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``payload`` and ``refers_to``: of equal payloads of some length the largest page_id is kept, others refer to it."""
    held = pages.withColumn("payload", F.coalesce(F.col("html").cast("binary"), F.lit(b""))).withColumn("digest", F.sha1("payload"))
    long = held.where(F.length("payload") >= REVISIT_BYTES)
    owners = long.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1").select("digest", "owner")
    refers = F.when(~F.col("owner").eqNullSafe(F.col("page_id")), F.col("owner"))
    return held.join(owners, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record per row of ``with_revisits`` to gzip-compressed WARC files in a new folder.

    Ids travel as text: pandas would turn whole numbers beside a NULL into floats.
    """
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    dated = pages.withColumns(ids | {"date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")})
    records = dated.mapInPandas(_records, "record binary").select(F.col("record").cast("string"))
    records.write.options(lineSep=RECORD_END.decode(), compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def _pieces(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in files:
        for content in batch["content"]:
            data, at, out = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content, 0, []
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
                size = int(head["Content-Length"])
                total = head.get("WARC-Segment-Total-Length")
                out.append((head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), head["WARC-Type"], head.get("WARC-Refers-To"),
                            int(head.get("WARC-Segment-Number", 0)), int(total) if total else None, data[end + 4 : end + 4 + size]))
                at = end + 4 + size + len(RECORD_END)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECE.split(", ")])
            yield frame.astype({"total": "Int64"})


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins ordered segments, checks their length and takes the payload out of its framing."""
    for batch in batches:
        out = []
        for row in batch.itertuples():
            first = [s for s in row.segments if s["number"] <= 1]
            for i, head in enumerate(first):  # repeated records repeat every segment
                copies = row.segments[i :: len(first)] if len(row.segments) % len(first) == 0 else row.segments
                block, last = b"".join(s["block"] for s in copies), copies[-1]
                numbers = [s["number"] for s in copies]
                complete = numbers in ([0], list(range(1, len(copies) + 1))) and (numbers == [0] or last["total"] == len(block))
                http, _, body = block.partition(b"\r\n\r\n")
                if head["type"] == "revisit":
                    body = None
                elif b"transfer-encoding: chunked" in http.lower():
                    body = unchunked(body)
                    complete = complete and body is not None
                out.append((row.origin, head["type"], head["refers_to"], complete, body))
            if not first:
                out.append((row.origin, "continuation", None, False, None))
        yield pd.DataFrame(out, columns=["record_id", "type", "refers_to", "complete", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder: record_id, type, refers_to, complete and payload.

    Segments are grouped by the id of their first record and ordered by number. ``complete`` is
    false where segments are missing, the total length differs or the framing is broken; a revisit
    has no payload. Only segmented records are shuffled.
    """
    pieces = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_pieces, PIECE)
    segment = F.struct("number", "total", "type", "refers_to", "block")
    single = pieces.where("number = 0").select("origin", F.array(segment).alias("segments"))
    split = pieces.where("number > 0").groupBy("origin").agg(F.array_sort(F.collect_list(segment)).alias("segments"))
    return single.unionByName(split).mapInPandas(_whole, "record_id string, type string, refers_to string, complete boolean, payload binary")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists each page's payload and record type.

    Revisits take length and digest from the response they refer to. NULL html is an empty payload. A page
    without an id is archived too, and pages with one id are told apart by their payloads.
    """
    path = fresh_path(spark, "archives")
    write_archives(with_revisits(read_raw(spark, base, "pages")), path)
    number = lambda c: F.regexp_extract(c, r"page:(-?\d*)", 1).try_cast("long")
    read = read_archives(spark, path).select("record_id", F.col("refers_to").alias("response_id"), F.col("type").alias("record_type"),
                                             F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    read = stored(read, "archived-pages")
    described = ["payload_bytes", "payload_digest"]
    kept = read.where("record_type = 'response'").select(F.col("record_id").alias("response_id"), *described).dropDuplicates(["response_id"])
    revisits = read.where("record_type = 'revisit'").drop(*described).join(kept, "response_id", "left")
    rows = read.where("record_type <> 'revisit'").unionByName(revisits)
    return rows.select(number("record_id").alias("page_id"), *described, "record_type", number("response_id").alias("refers_to"))
