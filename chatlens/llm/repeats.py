"""Removing text that documents repeat from each other, by prefix-free parsing.

A rolling hash triggers the cuts that split every text into phrases, each running on
into the next so that any 50-byte string lies within one phrase. Equal phrases are found
by their hash, which settles long copies at once. What remains is the dictionary of
different phrases. Only the 50-byte beginnings of its suffixes can matter, and only where
two phrases have a trigger in common, so just these are brought together, and equal ones
get the first document in which they stand. Phrases pass the answer on to each place
where they occur.

Texts travel in compressed chunks. What has to be compared goes to buckets by hash, one
entry for each key and chunk, so that a passage found everywhere is no larger group than
there are chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import store
from chatlens.sources.tables import read_table

SPAN = 50
TRIGGER_BYTES = 20
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
# One in so many triggers ends a phrase.
PHRASE_TRIGGERS = 8
LAST = np.iinfo(np.int64).max

BYTE_HASH = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
CHUNK = "chunk long, n_bytes long, doc_ids binary, ends binary, texts binary"
ENTRIES = "kind string, bucket long, chunk long, keys binary, marks binary"
ANSWERS = "kind string, chunk long, keys binary, marks binary"


def _joined(left: np.ndarray, right: np.ndarray, width: int, right_width: int) -> np.ndarray:
    """Hashes of strings of ``width`` bytes, each followed by one of ``right_width``."""
    right = right[width:]
    return left[:len(right)] * np.uint64(pow(BASE, right_width, 2 ** 64)) + right


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


class Chunk:
    """Some documents' bytes, one after the other, with the hashes of their strings."""

    def __init__(self, row: dict):
        self.id = row["chunk"]
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.raw = zstandard.decompress(row["texts"])
        self.lengths = np.diff(self.ends, prepend=0)
        n = max(0, len(self.raw) - SPAN + 1)
        # Whether a string of SPAN bytes that starts here stays within its document.
        self.whole = np.arange(SPAN, SPAN + n) <= np.repeat(self.ends, self.lengths)[:n]
        self.doc = np.repeat(self.doc_ids, self.lengths)[:n]

    @cached_property
    def powers(self) -> dict[int, np.ndarray]:
        """Hashes of all strings of 1, 2, 4, 8 and 16 bytes."""
        hashes = {1: BYTE_HASH[np.frombuffer(self.raw, np.uint8)]}
        for width in (1, 2, 4, 8):
            hashes[2 * width] = _joined(hashes[width], hashes[width], width, width)
        return hashes

    @cached_property
    def triggers(self) -> np.ndarray:
        """For each string of SPAN bytes the least hash among its parts of TRIGGER_BYTES."""
        least = _mixed(_joined(self.powers[16], self.powers[4], 16, 4))
        for step in (1, 2, 4, 8, SPAN - TRIGGER_BYTES - 15):
            least = np.minimum(least[:-step], least[step:])
        return least

    @cached_property
    def strings(self) -> np.ndarray:
        """The hash of each string of SPAN bytes."""
        wide = _joined(self.powers[16], self.powers[16], 16, 16)
        wide = _joined(wide, self.powers[16], 32, 16)
        return _mixed(_joined(wide, self.powers[2], 48, 2))

    @cached_property
    def segments(self) -> np.ndarray:
        """Starts of the runs that share a trigger and a document."""
        edge = np.ones(len(self.doc), bool)
        edge[1:] = (self.triggers[1:] != self.triggers[:-1]) | (np.repeat(
            np.arange(len(self.ends)), self.lengths)[1:len(edge)] != np.repeat(
            np.arange(len(self.ends)), self.lengths)[:len(edge) - 1])
        return np.flatnonzero(edge & self.whole)

    @cached_property
    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every phrase; a phrase reaches into the next by SPAN - 1 bytes."""
        at = self.segments
        first = np.ones(len(at), bool)
        number = np.searchsorted(self.ends, at, side="right")
        first[1:] = number[1:] != number[:-1]
        cut = first | (self.triggers[at] % np.uint64(PHRASE_TRIGGERS) == 0)
        starts, ends = at[cut], self.ends[number[cut]]
        until = np.minimum(ends, np.append(starts[1:], len(self.raw)) + SPAN - 1)
        keys = [xxhash.xxh3_64_intdigest(self.raw[a:b]) for a, b in zip(starts, until, strict=True)]
        return starts, np.array(keys, np.uint64)

    def spread(self, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """``values`` of runs that begin at ``starts``, for every position from the first on."""
        return np.repeat(values, np.diff(np.append(starts, len(self.doc))))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, size = [], [], 0

    def packed() -> pa.RecordBatch:
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        row = {"chunk": int.from_bytes(os.urandom(8), "little", signed=True), "n_bytes": int(ends[-1]),
               "doc_ids": np.array(ids, np.int64).tobytes(), "ends": ends.tobytes(),
               "texts": zstandard.compress(b"".join(texts), 6)}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("chunk", pa.int64()), ("n_bytes", pa.int64()), ("doc_ids", pa.binary()), ("ends", pa.binary()),
            ("texts", pa.binary())]))

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids.append(LAST if doc_id.as_py() is None else doc_id.as_py())
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield packed()
                ids, texts, size = [], [], 0
    if ids:
        yield packed()


def _entries(kind: str, chunk: Chunk, keys: np.ndarray, marks: np.ndarray, buckets: int) -> Iterator[dict]:
    """Different (key, mark) pairs of one chunk, split by the bucket of the key."""
    bucket = (keys >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)):
        part = order[edges[b]:edges[b + 1]]
        yield {"kind": kind, "bucket": int(b), "chunk": chunk.id,
               "keys": keys[part].tobytes(), "marks": marks[part].tobytes()}


def _least_marks(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with its smallest mark."""
    order = np.lexsort((marks, keys))
    keys, marks = keys[order], marks[order]
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    return keys[first], marks[first]


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = list(rows)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


ENTRY_SCHEMA = pa.schema([("kind", pa.string()), ("bucket", pa.int64()), ("chunk", pa.int64()),
                          ("keys", pa.binary()), ("marks", pa.binary())])


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Answers for one bucket, to each chunk that asked.

    For triggers: those that stand in different phrases. For phrases and strings: those
    that stand in several chunks or documents, with the first document.
    """
    kind = group["kind"].iloc[0]
    key_type, mark_type = (np.uint32, np.uint32) if kind == "trigger" else (np.uint64, np.int64)
    sizes = group["keys"].str.len().to_numpy() // key_type().itemsize
    keys = np.frombuffer(b"".join(group["keys"]), key_type)
    marks = np.frombuffer(b"".join(group["marks"]), mark_type)
    asker = np.repeat(np.arange(len(group)), sizes)
    order = np.lexsort((marks, keys))
    keys, marks, asker = keys[order], marks[order], asker[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(starts, len(keys)))
    least, most = np.repeat(marks[starts], counts), np.repeat(marks[starts + counts - 1], counts)
    told = np.flatnonzero(least != most) if kind == "trigger" else np.flatnonzero(least < marks)
    told = told[np.argsort(asker[told], kind="stable")]
    edges = np.searchsorted(asker[told], np.arange(len(group) + 1))
    rows = [(kind, group["chunk"].iloc[i], keys[told[a:b]].tobytes(), least[told[a:b]].tobytes())
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pd.DataFrame(rows, columns=["kind", "chunk", "keys", "marks"])


def _answered(row: dict, kind: str, key_type: type) -> tuple[np.ndarray, np.ndarray]:
    """Keys with their first documents, or the triggers, that a chunk was told of."""
    told = [a for a in row["answers"] or [] if a["kind"] == kind]
    keys = np.frombuffer(b"".join(a["keys"] for a in told), key_type)
    return keys, np.frombuffer(b"".join(a["marks"] for a in told), np.uint32 if kind == "trigger" else np.int64)


def _earlier(chunk: Chunk, keys: np.ndarray, docs: np.ndarray, told: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which ``keys`` of documents ``docs`` stand in an earlier document, in this chunk or another."""
    known, first = _least_marks(np.append(keys, told[0]), np.append(docs, told[1]))
    return first[np.searchsorted(known, keys)] < docs


def _open_strings(chunk: Chunk, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string lies in a repeated phrase, and the places left to compare."""
    starts, keys = chunk.phrases
    repeated = np.zeros(len(chunk.doc), bool)
    if not len(starts):
        return repeated, np.zeros(0, int)
    copied = _earlier(chunk, keys, chunk.doc[starts], _answered(row, "phrase", np.uint64))
    repeated[starts[0]:] = chunk.spread(starts, copied)
    shared = np.isin(chunk.triggers[chunk.segments].astype(np.uint32), _answered(row, "trigger", np.uint32)[0])
    compare = np.zeros(len(chunk.doc), bool)
    compare[chunk.segments[0]:] = chunk.spread(chunk.segments, shared)
    return repeated & chunk.whole, np.flatnonzero(compare & ~repeated & chunk.whole)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a 50-byte string covers which a document with a smaller doc_id has too.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept: the remaining
    bytes, which may begin or end within a character. Strings are judged on the whole
    input texts in UTF-8. A null text is empty; a null doc_id counts as the largest.
    Documents that share a doc_id don't remove each other's text. A task holds about 100
    bytes for each byte of a chunk or of its longest text. Strings are equal if their
    64-bit hashes are.
    """
    chunks = store(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(_chunks, CHUNK), "chunks")
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = -(-total // BUCKET_BYTES) or 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            chunk = Chunk(row)
            starts, keys = chunk.phrases
            if not len(starts):
                continue
            yield from _batches(_entries(
                "phrase", chunk, *_least_marks(keys, chunk.doc[starts]), buckets), ENTRY_SCHEMA)
            at = chunk.segments
            phrase = keys[np.searchsorted(starts, at, side="right") - 1]
            # Half of the trigger's hash chooses the bucket, the other half is compared there.
            pairs = np.unique(np.stack([chunk.triggers[at], phrase & np.uint64(0xFFFFFFFF)], axis=1), axis=0)
            for entry in _entries("trigger", chunk, pairs[:, 0], pairs[:, 1], buckets):
                for name in ("keys", "marks"):
                    entry[name] = np.frombuffer(entry[name], np.uint64).astype(np.uint32).tobytes()
                yield from _batches([entry], ENTRY_SCHEMA)

    def compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            chunk = Chunk(row)
            at = _open_strings(chunk, row)[1]
            if len(at):
                yield from _batches(_entries(
                    "string", chunk, *_least_marks(chunk.strings[at], chunk.doc[at]), buckets), ENTRY_SCHEMA)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            chunk = Chunk(row)
            repeated, at = _open_strings(chunk, row)
            if len(at):
                repeated[at] = _earlier(chunk, chunk.strings[at], chunk.doc[at], _answered(row, "string", np.uint64))
            steps = np.zeros(len(chunk.raw) + 1, np.int32)
            steps[:len(repeated)] += repeated
            steps[SPAN:SPAN + len(repeated)] -= repeated
            removed = np.cumsum(steps[:-1]) > 0
            raw = np.frombuffer(chunk.raw, np.uint8)
            rows = []
            for doc_id, end, length in zip(chunk.doc_ids.tolist(), chunk.ends, chunk.lengths, strict=True):
                gone = removed[end - length:end]
                rows.append({"doc_id": None if doc_id == LAST else doc_id, "n_bytes": int(length),
                             "n_removed": int(gone.sum()),
                             "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             "kept": raw[end - length:end][~gone].tobytes()})
            yield from _batches(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                ("n_spans", pa.int64()), ("kept", pa.binary())]))

    def answers(entries: DataFrame) -> DataFrame:
        return store(entries.groupBy("kind", "bucket").applyInPandas(_compare, ANSWERS), "answers")

    def told(found: DataFrame) -> DataFrame:
        by_chunk = found.groupBy("chunk").agg(F.collect_list(F.struct("kind", "keys", "marks")).alias("answers"))
        return chunks.join(by_chunk, "chunk", "left")

    shared = answers(chunks.mapInArrow(parse, ENTRIES))
    strings = answers(told(shared).mapInArrow(compare_strings, ENTRIES))
    return told(shared.unionByName(strings)).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without text that earlier documents have, as a digest."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
