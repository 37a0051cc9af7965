"""Web pages as WARC archives, and archives read back in parallel by verified record boundaries.

A reader that starts in the middle of an archive cannot tell a record from a page that contains one. So each task
emits every place of its split that looks like a record, with the place where its successor would be. Following the
successors from the start of each file, by pointer jumping over whole splits, keeps exactly the true records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.storage import new_folder, stored

MAGIC = b"WARC/1.1\r\n"
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
#: Bytes that are read for a header at first; longer ones are read on to their end.
HEADER_BYTES = 1 << 16

RECORD_SCHEMA = ("file string, split long, offset long, successor long, leaves long, page_id long, url string, "
                 "record_type string, refers_to long, payload_bytes long, payload_digest string, sound boolean")


def _open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pa.fs.LocalFileSystem(), uri)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header of the page and leaves out its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='!$%&()*+,/:;=?@[]~#')}")
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return MAGIC + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives below ``folder``; return their list: file, size.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is written as a
    response and the others as revisits of it. A null html is an empty payload. Rows that repeat a page_id are records of
    their own. Only files in the list are complete; a task that was run twice leaves one that is not in it. Without
    ``folder`` a new one in the shared folder is used.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    digest = F.unhex(F.sha1(F.encode("html", "UTF-8")))
    digests = stored(rows.where(F.octet_length("html") >= least_bytes).select("page_id", digest.alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = stored(digests.join(first.where("refers_to != last").drop("last"), "digest")
                      .where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name, stream, size = "", None, 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if stream is None:
                    name, size = f"{uuid.uuid4().hex}.warc", 0
                    stream = system.open_output_stream(f"{path}/{name}")
                record = _record(page_id, url, text.encode(), refers_to, date)
                stream.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "size": size}])
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "size": size}])

    return stored(rows.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
                  .mapInArrow(written, "file string, size long"), "archive-list")


def _number(pattern: bytes, header: bytes) -> int | None:
    found = re.search(pattern, header)
    return int(found[1]) if found else None


def _candidates(file: str, size: int, start: int, split_bytes: int) -> list[dict]:
    """Every place of a split that looks like a record, with the place after it and what its header says."""
    system, path = _open_folder(file)
    with system.open_input_file(path) as handle:
        split_end = min(start + split_bytes, size)
        data = handle.read_at(min(split_bytes + HEADER_BYTES, size - start), start)

        def piece(first: int, last: int) -> bytes:
            if last <= start + len(data):
                return data[first - start:last - start]
            return handle.read_at(last - first, first)

        found, at = [], data.find(MAGIC)
        while at >= 0 and start + at < split_end:
            offset = start + at
            taken = HEADER_BYTES
            header = piece(offset, min(offset + taken, size))
            while (end := header.find(b"\r\n\r\n")) < 0 and offset + len(header) < size:
                taken *= 2
                header = piece(offset, min(offset + taken, size))
            length = _number(rb"\r\nContent-Length: (\d{1,18})\r\n", header[:end + 2]) if end > 0 else None
            successor = offset + end + 4 + (length or 0) + 4
            if length is not None and successor <= size and piece(successor - 4, successor) == b"\r\n\r\n":
                block = piece(offset + end + 4, successor - 4)
                header = header[:end + 2]
                body = block.find(b"\r\n\r\n") + 4
                kind = re.search(rb"\r\nWARC-Type: (\w+)\r\n", header)
                digest = re.search(rb"\r\nWARC-Payload-Digest: sha1:(\w+)\r\n", header)
                url = re.search(rb"\r\nWARC-Target-URI: ([^\r]*)\r\n", header)
                digest = digest[1].decode() if digest else None
                kind = kind[1].decode() if kind else None
                actual = base64.b32encode(hashlib.sha1(block[body:]).digest()).decode()
                found.append({
                    "file": file, "split": start // split_bytes, "offset": offset, "successor": successor,
                    "page_id": _number(rb"\r\nWARC-Record-ID: <urn:page:(-?\d+)>\r\n", header),
                    "url": url[1].decode("utf-8", "replace") if url else None, "record_type": kind,
                    "refers_to": _number(rb"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", header),
                    "payload_bytes": _number(rb"\r\nContent-Length: (\d{1,18})\r\n", block[:body]),
                    "payload_digest": digest, "sound": kind == "revisit" or digest == actual})
            at = data.find(MAGIC, at + 1)
    leaves: dict[int, int] = {}
    for record in reversed(found):
        record["leaves"] = leaves[record["offset"]] = leaves.get(record["successor"], record["successor"])
    return found


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the listed archives (file, size): columns of ``RECORD_SCHEMA`` but split and leaves.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, for revisits too; ``sound`` says that a
    response's payload has the digest that its header names. An archive whose records do not lead to its end raises an
    error, so a damaged one loses nothing unnoticed.
    """
    fields = [part.strip().split(" ") for part in RECORD_SCHEMA.split(",")]
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                yield pa.RecordBatch.from_pylist(_candidates(file, size, start, split_bytes), schema)

    splits = archives.where("size > 0").select("file", "size", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    count = max(1, splits.count())
    found = stored(splits.repartition(min(count, 100_000), "file", "start").mapInArrow(scanned, RECORD_SCHEMA), "records")

    # where the chain enters each split: jumps double in length until no further split is reached
    jumps = found.select("file", "offset", F.col("leaves").alias("next"))
    targets = jumps.select("file", F.col("next").alias("offset")).unionAll(
        archives.select("file", F.lit(0).cast("long").alias("offset"))).distinct()
    jumps = stored(jumps.join(targets, ["file", "offset"], "left_semi"), "jumps")
    entries, before = jumps.where("offset = 0").select("file", "offset"), 0
    while (now := entries.count()) > before:
        before = now
        further = entries.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        entries = stored(entries.unionAll(further.join(jumps, ["file", "offset"], "left_semi")).distinct(), "entries")
        jumps = stored(jumps.join(jumps.toDF("file", "next", "beyond"), ["file", "next"], "left").select(
            "file", "offset", F.coalesce("beyond", "next").alias("next")), "jumps")

    reached = entries.join(found, ["file", "offset"]).groupBy("file").agg(F.max("leaves").alias("reached"))
    broken = archives.where("size > 0").join(reached, "file", "left").where("not (reached <=> size)").first()
    if broken:
        raise ValueError(f"{broken['file']} has no record at {broken['reached'] or 0}, before its end at {broken['size']}")

    def walked(part: pd.DataFrame) -> pd.DataFrame:
        after = dict(zip(part.offset, part.successor))
        at, chain = part.entry.iloc[0], set()
        while at in after:
            chain.add(at)
            at = after[at]
        return part[part.offset.isin(chain)].drop(columns="entry")

    entries = entries.select("file", F.floor(F.col("offset") / split_bytes).alias("split"), F.col("offset").alias("entry"))
    chained = found.join(entries, ["file", "split"]).select(*(name for name, _ in fields), "entry")
    # a group is one split of an archive
    return chained.groupBy("file", "split").applyInPandas(walked, RECORD_SCHEMA).drop("split", "leaves")
