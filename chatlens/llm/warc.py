"""Web archives: captures written as WARC records, read back and indexed by URL and time."""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.numbering import bucket_count
from chatlens.session import new_subdir, store
from chatlens.sources.tables import read_table

RECORDS_PER_ARCHIVE = 5_000
# Between records lies an empty gzip member, which readers of gzip pass over.
_GAP = gzip.compress(b"", mtime=0).decode("latin-1")
_READ_BYTES = 1 << 14
_ID = "<urn:x-capture:%s>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("archive string, offset long, length long, place int, url_key string, captured_at timestamp, id long, "
           "url string, record_type string, payload_digest string, payload_bytes long, refers_to long")


def _record(capture: dict) -> bytes:
    """One capture as a compressed WARC record; a revisit holds the headers only."""
    payload, seen = capture["payload"] or b"", capture["refers_to"]
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = answer if capture["revisit"] else answer + payload
    time = capture["captured_at"] or datetime(1970, 1, 1, tzinfo=UTC)
    fields = {
        "WARC-Type": "revisit" if capture["revisit"] else "response",
        "WARC-Record-ID": _ID % ("" if capture["id"] is None else capture["id"]),
        "WARC-Date": time.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        # A URL must not end its header line.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", capture["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(capture["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    if capture["revisit"]:
        fields |= {"WARC-Refers-To": _ID % seen, "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``captures`` (id, url, captured_at, payload) as compressed WARC files to ``path``.

    Of captures with equal payloads, the one with the largest id is a response. The
    others are revisits that name it, so each payload is stored once. If that row is
    repeated, so is the response. Null ids revisit any other; payloads that only
    have null ids are all responses. A null payload is empty, a null time is 1970.
    """
    digest = F.sha1(F.coalesce("payload", F.lit(b"")))
    largest = captures.groupBy(digest.alias("digest")).agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
    repeated = store(largest.where("n > 1 and refers_to is not null").drop("n"), "repeated-payloads")
    named = (captures.withColumn("digest", digest).join(repeated, "digest", "left")
             .withColumn("revisit", F.col("refers_to").isNotNull() & ~F.col("refers_to").eqNullSafe(F.col("id"))))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                made = [_record(row) for row in batch.slice(at, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    # The text writer puts out a string's bytes as they are.
    (named.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _GAP)
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def _members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content of each gzip member that is not empty."""
    at = 0
    while at < len(archive):
        start, parts, member = at, [], zlib.decompressobj(31)
        while not member.eof and at < len(archive):
            chunk = archive[at:at + _READ_BYTES]
            parts.append(member.decompress(chunk))
            at += len(chunk)
        at -= len(member.unused_data)
        if content := b"".join(parts):
            yield start, at, content


def _url_key(url: str) -> str:
    """A URL with its host's labels turned round, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = "?" + parts.query if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix(_ID[:-3]).rstrip(">")
    return int(digits) if digits else None


def _read(archive: memoryview) -> Iterator[tuple[dict, bytes]]:
    """Every record's index entry and its payload, which is empty for revisits."""
    for start, end, content in _members(archive):
        head, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        answer, _, payload = block.partition(b"\r\n\r\n")
        response = fields["WARC-Type"] == "response"
        url = fields["WARC-Target-URI"]
        yield {
            "offset": start, "length": end - start, "url": url, "url_key": _url_key(url),
            "captured_at": datetime.fromisoformat(fields["WARC-Date"]), "id": _number(fields["WARC-Record-ID"]),
            "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("WARC-Refers-To")),
            "payload_digest": b32encode(sha1(payload).digest()).decode() if response
            else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", answer)[1])}, payload


def _order(entry: dict) -> tuple:
    """Captures stand by URL key, time and id, with null ids first."""
    return entry["url_key"], entry["captured_at"], entry["id"] is not None, entry["id"] or 0


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index of each archive below ``path``: a run of captures, numbered by URL key, time and id."""
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("place", pa.int32()),
                        ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("id", pa.int64()),
                        ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                run = sorted((entry for entry, _ in _read(memoryview(content.as_buffer()))), key=_order)
                yield pa.RecordBatch.from_pylist(
                    [{**entry, "archive": name.as_py(), "place": i} for i, entry in enumerate(run)], schema)

    return _archives(spark, path).mapInArrow(index, CAPTURE)


def merge_runs(runs: list[range], keys: list) -> Iterator[int]:
    """The places of ``keys`` in rising order, where each range of ``runs`` rises already.

    A loser tree holds the heads of the runs. Every inner node keeps the run that lost
    there, so the next head only meets the losers on its way up. Ended runs lose to all
    others; of equal heads, the earlier run wins.
    """
    ahead, n = [iter(run) for run in runs], len(runs)

    def head(run: int) -> tuple:
        at = next(ahead[run], None)
        return (True, None, run, at) if at is None else (False, keys[at], run, at)

    losers, winners = [None] * n, [None] * n + [head(run) for run in range(n)]
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1]
    while not best[0]:
        yield best[3]
        node, best = (best[2] + n) // 2, head(best[2])
        while node:
            if losers[node] < best:
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures of ``runs`` in one order, by URL key, time and id; ``position`` rises with it.

    The keys are cut into ranges of about equal size, and each task merges what the
    runs have in its range. A URL captured very often is cut by time and id as well.
    """
    runs = store(runs, "capture-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        rows = pa.Table.from_batches(held)
        archives = rows["archive"].to_pylist()
        starts = [i for i in range(len(archives)) if i == 0 or archives[i] != archives[i - 1]]
        keys = [_order(row) for row in rows.select(["url_key", "captured_at", "id"]).to_pylist()]
        slices = [range(a, b) for a, b in zip(starts, [*starts[1:], len(archives)], strict=True)]
        yield from rows.take(pa.array(merge_runs(slices, keys), pa.int64())).combine_chunks().to_batches()

    merged = (runs.repartitionByRange(bucket_count(runs.count()), "url_key", "captured_at", "id")
              .sortWithinPartitions("archive", "place").mapInArrow(merge, runs.schema))
    return merged.withColumn("position", F.monotonically_increasing_id())


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """(id, url, captured_at, payload) of every record below ``path``; revisits get their response's payload."""
    kinds = "id long, url string, captured_at timestamp, payload binary, payload_digest string, refers_to long"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("captured_at", pa.timestamp("us", "UTC")),
                            ("payload", pa.binary()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for content in batch["content"]:
                for found in batched(_read(memoryview(content.as_buffer())), 50):
                    yield pa.RecordBatch.from_pylist([{**entry, "payload": payload} for entry, payload in found], schema)

    found = store(_archives(spark, path).mapInArrow(records, kinds), "records")
    responses = found.where("refers_to is null")
    whole = responses.groupBy(F.col("id").alias("refers_to"), "payload_digest").agg(F.first("payload").alias("payload"))
    columns = ["id", "url", "captured_at", "payload"]
    return responses.select(*columns).unionByName(
        found.where("refers_to is not null").drop("payload").join(whole, ["refers_to", "payload_digest"]).select(*columns))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, and return the merged index of what these hold."""
    path = new_subdir(spark, "archives")
    write_archives(read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"), "url", F.lit(None).cast("timestamp").alias("captured_at"),
        F.col("html").cast("binary").alias("payload")), path)
    return merge_index(read_runs(spark, path)).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "position")
