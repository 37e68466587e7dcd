"""Web archives: write pages as WARC records and read archives back, damaged ones too."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.storage import brief_shuffles, stored
from spendcast.session import work_path

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
          "payload binary, file string, gap_start long, gap_end long, problem string")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 100, file_bytes: int = 32 << 20, turns: int = 4) -> None:
    """Write one record per row of pages (page_id, url, html) to uncompressed WARC files.

    Of equal payloads of at least `least_bytes`, the one with the smallest
    page_id is written in full, the others as revisits of it. Null html is an
    empty payload. Rows that repeat the smallest page_id are written in full too.
    The records are written in turns, so that only a part of them is in a shuffle at a time.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), body.alias("html"),
                         F.sha2(body.cast("binary"), 256).alias("digest"), F.octet_length(body).alias("size"))
    groups = stored(
        pages.where(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))

    def line(name: str, *value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Refers-To", F.lit("<urn:page:"), F.when(revisit, F.col("original").cast("string")), F.lit(">")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    turn_of = F.pmod(F.xxhash64("page_id", "url"), F.lit(turns))
    with brief_shuffles(pages.sparkSession):
        total = pages.agg(F.sum("size")).first()[0] or 0
        files = max(1, -(-total // (turns * file_bytes)))
        for turn in range(turns):
            pages.where(turn_of == turn).join(groups, "digest", "left").select(record.alias("value")).repartition(files).write.mode(
                "append" if turn else "errorifexists").option("lineSep", "\r\n\r\n").text(path)


def parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record whose version line starts at `at`, and where it ends; ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("header without end")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload = data[head_end + 4:end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha256:")
    size = len(payload)
    if kind == "revisit":
        size = int(fields["x-payload-length"]) if fields.get("x-payload-length", "").isdecimal() else None
    elif digest not in ("", actual := hashlib.sha256(payload).hexdigest()) and len(digest) == 64:
        raise ValueError("payload digest differs")
    else:
        digest = actual

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload}, end + 4


def unpacked(data: bytes, at: int, piece: int = 1 << 16) -> tuple[bytes, int, bool]:
    """What the gzip member at `at` holds, where it ends, and whether it is whole. Reads no more than a piece beyond it."""
    member, parts = zlib.decompressobj(31), []
    while at < len(data) and not member.eof:
        parts.append(member.decompress(data[at:at + piece]))
        at = min(at + piece, len(data))
    return b"".join(parts), at - len(member.unused_data), member.eof


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and a row with gap_start, gap_end and problem per damaged stretch.

    After a failed check the search goes on at the next gzip member or version
    line behind the start of the bad record. Positions count bytes of the file.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, end, whole = unpacked(data, at)
                if not whole:
                    yield from (row for row in salvage(content) if "problem" not in row)
                    raise ValueError("cut gzip member")
                found = list(salvage(content))
                if any("problem" in row for row in found):
                    found = [row | {"gap_start": at, "gap_end": end} if "problem" in row else row for row in found]
            elif VERSION.match(data, at):
                record, end = parse(data, at)
                found = [record]
            else:
                raise ValueError("no record starts here")
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            line, member_at = VERSION.search(data, at + 1), data.find(MEMBER, at + 1)
            at = min([x for x in (line and line.start(), member_at) if x is not None and x >= 0], default=len(data))
            continue
        if gap is not None:
            yield {"gap_start": gap, "gap_end": at, "problem": problem}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"gap_start": gap, "gap_end": len(data), "problem": problem}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps (rows with a problem) of all archives in a folder; files may have up to 2 GB."""
    columns = [field.split()[0] for field in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows = []
                for row in salvage(data):
                    rows.append(row | {"file": name})
                    if len(rows) == 256:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in a new shared folder and list the records read back from them."""
    path = work_path(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archive(spark, path).where("problem IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
