"""Web archives: round trips and the merged index."""

import datetime
import gzip
import random

import pytest

from chatlens.llm import warc
from chatlens.session import new_subdir

CAPTURES = "id long, url string, captured_at timestamp, payload binary, note string"


@pytest.fixture(scope="module")
def rows():
    noon = datetime.datetime(2024, 5, 1, 12, 0, 0, 250_000)
    rows = [(i, f"https://www.{'ab'[i % 2]}.org/p{i % 3}", noon - datetime.timedelta(hours=i), b"<p>%d" % (i % 20), "x")
            for i in range(90)]
    rows += [(200, None, None, None, None), (201, "http://[bad", None, b"", None), (None, "u\r\nWARC-Type: x", None, b"<p>1", None),
             (None, "v", None, b"only here", None), (7, "again", noon, b"<p>7", None), (7, "again", noon, b"<p>7", None)]
    # Payloads that look like the format itself.
    return rows + [(300, "w", None, b"WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n", None), (301, "w", None, b"\xff\x1f\x8b" * 40_000, None)]


def test_captures_come_back_whole(spark, rows, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ARCHIVE", 9)
    path = new_subdir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, CAPTURES).repartition(4), path)
    read = warc.read_captures(spark, path).collect()
    assert sorted((-1 if r.id is None else r.id, bytes(r.payload)) for r in read) == sorted(
        (-1 if r[0] is None else r[0], r[3] or b"") for r in rows)

    index = warc.merge_index(warc.read_runs(spark, path)).orderBy("position").collect()
    order = [(r.url_key, r.captured_at, r.id is not None, r.id) for r in index]
    assert order == sorted(order) and len(index) == len(rows)
    largest = {}
    for capture, _, _, payload, _ in rows:
        largest[payload or b""] = max(largest.get(payload or b"", -1), -1 if capture is None else capture)
    payloads = {(r[0], r[1]): r[3] or b"" for r in rows}
    for r in index:
        url = {"u%0D%0AWARC-Type:%20x": "u\r\nWARC-Type: x", "": None}.get(r.url, r.url)
        payload = payloads[r.id, url]
        first = largest[payload]
        assert r.payload_bytes == len(payload)
        assert r.refers_to == (None if first in (-1, r.id) else first)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
    # Each record can be read on its own.
    r = index[5]
    with open(r.archive.removeprefix("file:"), "rb") as archive:
        archive.seek(r.offset)
        assert gzip.decompress(archive.read(r.length)).startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())


def test_merging_runs():
    rng = random.Random(3)
    for sizes in ([5], [3, 0, 7], [1] * 33, [rng.randrange(9) for _ in range(20)]):
        keys, runs = [], []
        for n in sizes:
            runs.append(range(len(keys), len(keys) + n))
            keys += sorted(rng.randrange(12) for _ in range(n))
        merged = list(warc.merge_runs(runs, keys))
        assert merged == sorted(range(len(keys)), key=lambda i: (keys[i], i))


def test_no_captures(spark, rows):
    path = new_subdir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, CAPTURES).limit(0), path)
    assert warc.merge_index(warc.read_runs(spark, path)).count() == 0
    assert warc.read_captures(spark, path).count() == 0
