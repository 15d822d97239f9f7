"""WARC archives with a two-level capture index.

Tasks write archives of separately compressed records.  The index sorts all captures by reversed-host URL key into
compressed blocks, and a sparse directory keeps the first key of every block.  A lookup searches the directory by
bisection, reads only the blocks and then only the records it needs, each by its place in the file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import materialize, small_side, whole_text

ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
# The directory has at most about this many entries; for more captures, blocks grow instead.
DIRECTORY_ENTRIES = 100_000
CAPTURES = "id long, url string, key string, file string, offset long, length long"


def url_key(url: str) -> str:
    """A sortable key: the host's names in reverse, then the path and query; hosts sort by domain."""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a valid address: the text itself is the key
        return url
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{port}){rest}"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


class _Writer:
    """Appends separately compressed members to files of its own; no retry ever shares a file."""

    def __init__(self, folder: str, suffix: str, limit: int):
        self.store, self.path = _open(folder)
        self.folder, self.suffix, self.limit, self.out = folder, suffix, limit, None

    def write(self, data: bytes) -> tuple[str, int, int]:
        """Where the data went: file, offset, length."""
        if self.out is None or self.at >= self.limit:
            self.close()
            name = f"{uuid.uuid4().hex}.{self.suffix}"
            self.store.create_dir(self.path, recursive=True)
            self.file, self.at = f"{self.folder}/{name}", 0
            self.out = self.store.open_output_stream(f"{self.path}/{name}", compression=None)
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        place = self.file, self.at, len(packed)
        self.at += len(packed)
        return place

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


class _Reader:
    """Reads members by their place, keeping the last file open."""

    def __init__(self):
        self.name, self.source = None, None

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file != self.name:
            if self.source is not None:
                self.source.close()
            store, path = _open(file)
            self.name, self.source = file, store.open_input_file(path)
        return zlib.decompress(self.source.read_at(length, offset), 31)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(capture: int, url: str, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record; with ``original`` a revisit, which has the payload's headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:capture:{capture}>"]
    lines += [f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:capture:{original}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record; header names in lower case."""

    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.partition(": ") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
        return {name.lower(): value for name, _, value in pairs}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page into archives under ``folder`` and return the captures: ``id``, ``url``, ``key``,
    ``file``, ``offset``, ``length``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id is stored as a
    response and the others as revisits of it.  A null payload or address counts as empty.  ``folder`` must be one that
    all executors share.  A repeated task writes new files; only those of finished tasks are among the captures.
    """
    payload = whole_text(payload_col)
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(url_col).alias("url"), payload.alias("payload"))
    prints = materialize(rows.select("id", F.sha2("payload", 256).alias("print"), F.octet_length("payload").alias("bytes")), "payload-digests")
    groups = prints.filter(F.col("bytes") >= min_revisit_bytes).groupBy("print").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    again = prints.join(groups.filter("n > 1"), "print").filter("id != original").select(F.col("id").alias("again"), "original")
    rows = rows.join(small_side(again.distinct(), "revisits"), F.col("id") == F.col("again"), "left").drop("again")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = _Writer(folder, "warc.gz", ARCHIVE_BYTES)
        for batch in batches:
            places = []
            for row in batch.astype({"original": "Int64"}).itertuples(index=False):
                original = None if row.original is pd.NA else int(row.original)
                places.append(writer.write(_record(row.id, row.url, row.payload.encode("utf-8", "surrogatepass"), original, date)))
            captures = batch[["id", "url"]].assign(key=[url_key(u) for u in batch["url"]])
            captures[["file", "offset", "length"]] = pd.DataFrame(places, index=batch.index, columns=["file", "offset", "length"])
            yield captures
        writer.close()

    return materialize(rows.mapInPandas(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str) -> pd.DataFrame:
    """Sort the captures into compressed blocks under ``folder``; returns the directory: ``key`` (the first of the
    block), ``file``, ``offset``, ``length``, in key order.

    Equal keys may run over several blocks.
    """
    lines = max(BLOCK_LINES, -(-captures.count() // DIRECTORY_ENTRIES))
    rows = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, block = _Writer(folder, "cdx.gz", ARCHIVE_BYTES), []

        def close_block() -> pd.DataFrame:
            place = writer.write("\n".join(json.dumps(line) for line in block).encode())
            return pd.DataFrame([(block[0][0], block[0][1], *place)], columns=["key", "id", "file", "offset", "length"])

        for batch in batches:
            for line in zip(*(batch[c].tolist() for c in ("key", "id", "url", "file", "offset", "length")), strict=True):
                block.append(line)
                if len(block) == lines:
                    yield close_block()
                    block = []
        if block:
            yield close_block()
        writer.close()

    directory = materialize(rows.mapInPandas(write, "key string, id long, file string, offset long, length long"), "directory")
    # One row per block, a bounded number.  Python sorts text by code point, as Spark does.
    found = directory.toArrow().to_pandas()
    order = sorted(range(len(found)), key=lambda i: (found["key"][i], found["id"][i]))
    return found.iloc[order].reset_index(drop=True)


def find_captures(urls: DataFrame, directory: pd.DataFrame, url_col: str = "url") -> DataFrame:
    """All captures whose address has the same key as one of ``urls``, by way of the index.

    Keys are looked up in the directory by bisection; each block that may hold one is read once.
    """
    table = urls.sparkSession.sparkContext.broadcast(directory)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts = table.value["key"].tolist()
        for batch in batches:
            out = []
            for key in {url_key(u) for u in batch["url"]}:
                # The block before the first equal one may end with the key.
                for block in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    out.append((block, key))
            yield pd.DataFrame(out, columns=["block", "key"])

    def search(wanted: pd.DataFrame) -> pd.DataFrame:
        entry = table.value.iloc[int(wanted["block"].iloc[0])]
        lines = [json.loads(x) for x in _Reader().read(entry["file"], int(entry["offset"]), int(entry["length"])).split(b"\n")]
        keys, out = [x[0] for x in lines], []
        for key in wanted["key"]:
            out += lines[bisect_left(keys, key) : bisect_right(keys, key)]
        return pd.DataFrame(out, columns=["key", "id", "url", "file", "offset", "length"])[["id", "url", "key", "file", "offset", "length"]]

    wanted = urls.select(whole_text(url_col).alias("url")).distinct().mapInPandas(route, "block int, key string").distinct()
    return wanted.groupBy("block").applyInPandas(search, CAPTURES)


def read_captures(captures: DataFrame) -> DataFrame:
    """The records at the captures' places: ``id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits).

    A response's digest is computed from what was read and must agree with its header.
    """
    columns = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                warc, http, payload = parse_record(reader.read(row.file, row.offset, row.length))
                digest = warc["warc-payload-digest"].removeprefix("sha1:")
                page = int(warc["warc-record-id"][len("<urn:capture:") : -1])
                if warc["warc-type"] == "revisit":
                    original = int(warc["warc-refers-to"][len("<urn:capture:") : -1])
                    out.append((page, row.url, int(http["content-length"]), digest, "revisit", original, None))
                    continue
                if payload_digest(payload) != digest:
                    raise ValueError(f"damaged record at {row.file}, {row.offset}")
                out.append((page, row.url, len(payload), digest, "response", None, payload))
            yield pd.DataFrame(out, columns=columns).astype({"refers_to": "Int64"})

    placed = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInPandas(
        read,
        "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
