"""Packing tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm.numbering import bucket_count, number_rows
from chatlens.session import store
from chatlens.sources.tables import read_table

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Words that a Python worker remembers with their ids, before it starts anew.
WORDS_KEPT = 300_000
TEXTS_AT_ONCE = 500
_BETWEEN = b"\x1e"


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    For vocabularies that ignore case and whose tokens never cross white space or join
    letters with punctuation. Each word is tokenised once and remembered, without the
    full stops and commas after it, which is several times faster than whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._ids(_BETWEEN)
        self.known: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, bytes]:
        stem = word.rstrip(b".,")
        return (stem, word[len(stem):]) if stem[-1:].isalnum() else (word, b"")

    def _learn(self, words: list[bytes]) -> None:
        stems, tails = zip(*map(self._parts, words), strict=True)
        new = {*stems, *tails}.difference(self.known)
        if new:
            self._tokenise(list(new))
        known = self.known
        known.update({word: known[stem] + known[tail] for word, stem, tail in zip(words, stems, tails, strict=True) if tail})

    def _tokenise(self, words: list[bytes]) -> None:
        """Tokenise new words together, with a mark between them that no word holds."""
        plain = [w for w in words if _BETWEEN not in w]
        joined = b" " + b" %b " % _BETWEEN + b" "
        text = joined.join(plain).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        width = len(self.between)
        marks = np.flatnonzero(np.all([
            np.roll(ids, -i) == mark for i, mark in enumerate(self.between)], axis=0))
        starts, ends = [0, *(marks + width).tolist()], [*marks.tolist(), len(ids)]
        if len(starts) == len(plain):
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(plain, starts, ends, strict=True))
        for word in set(words).difference(self.known):
            self.known[word] = np.array(self._ids(word), "<u4").tobytes()

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text. Words are told apart in Arrow, so only different ones are looked up."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > WORDS_KEPT:
            self.known = {b"": b""}
        of_words = list(map(self.known.get, different))
        if None in of_words:
            self._learn([word for word, ids in zip(different, of_words, strict=True) if ids is None])
            of_words = list(map(self.known.get, different))
        ids = np.frombuffer(b"".join(of_words), "<u4")
        lengths = np.fromiter(map(len, of_words), np.int64, len(of_words)) // 4
        starts = np.cumsum(lengths) - lengths
        code = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[code])])
        # Where each token of the texts stands among the ids of the different words.
        found = np.repeat(starts[code] - ends[:-1], lengths[code]) + np.arange(ends[-1])
        tokens = ids[found].tobytes()
        edges = 4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return (tokens[a:b] for a, b in pairwise(edges.tolist()))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                 capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, ended by ``END_ID`` and cut where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids, packed as
    little-endian unsigned 32-bit numbers. A null or empty text is just the end mark.
    Every executor must have the vocabulary files in ``tokenizer_dir``, which is by
    default the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"]), strict=True):
                    ids += end
                    rows += [(doc_id, i, i * capacity, len(ids[a:a + width]) // 4, ids[a:a + width])
                             for i, a in enumerate(range(0, len(ids), width))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()),
                        strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECES)


class OpenBins:
    """Which remaining capacities have open bins: a segment tree over 0 to the capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = [False] * (2 * self.leaves)

    def set(self, room: int, some: bool) -> None:
        at = room + self.leaves
        self.some[at] = some
        while at > 1:
            at //= 2
            self.some[at] = self.some[2 * at] or self.some[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that an open bin has."""
        at = length + self.leaves
        while not self.some[at]:
            while at % 2:  # a right child: nothing larger below this parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.some[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over lengths instead of single documents.

    ``counts`` has the number of pieces of each length. Bins that hold the same are
    kept as one run, so the work depends on the capacity and not on the number of
    pieces. Each row (length, first, last, bin, each, used) says: the pieces of this
    length numbered ``first`` to ``last`` go, ``each`` to a bin, to the bins from
    ``bin`` on, in which ``used`` tokens are taken already.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    bins, opened, plan = OpenBins(capacity), 0, []

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            runs[room].append((first, n))
            bins.set(room, True)

    for length in sorted(counts, reverse=True):
        done = 0
        while left := counts[length] - done:
            room = bins.tightest(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = runs[room].pop()
                bins.set(room, bool(runs[room]))
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, done, done + full * each - 1, first, each, capacity - room))
                keep(room - each * length, first, full)
                done += full * each
            rest = min(counts[length] - done, each - 1) if full < n else 0
            if rest:
                plan.append((length, done, done + rest - 1, first + full, rest, capacity - room))
                keep(room - rest * length, first + full, 1)
                done += rest
            keep(room, first + full + bool(rest), n - full - bool(rest))
    return plan


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset: where each piece lies, without gaps, in as few sequences as it can.

    ``pieces`` needs length, from 1 to ``capacity``; other columns stay. Pieces of the
    same length are interchangeable, so the driver plans with one count per length and
    Spark numbers the pieces and looks their places up. The plan has a few rows per
    length, whatever the amount of data. ``pieces`` is stored once.
    """
    spark = pieces.sparkSession
    order = [F.col(c) for c in pieces.columns if c not in ("length", "ids")]
    pieces = store(pieces.withColumns({"_salt": F.xxhash64(*order), "_row": F.monotonically_increasing_id()}), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity),
        "_length long, _first long, _last long, _bin long, _each long, _used long")
    buckets = bucket_count(sum(counts.values()))
    numbered = number_rows(pieces.drop("ids"), "_n", F.pmod("_salt", F.lit(buckets)), ["_salt", *order], "length")
    found = (F.col("length") == F.col("_length")) & F.col("_n").between(F.col("_first"), F.col("_last"))
    placed = (numbered.join(F.broadcast(plan), found)
              .withColumn("sequence_id", F.expr("_bin + (_n - _first) div _each"))
              .withColumn("offset", F.expr("_used + (_n - _first) % _each * length")))
    if "ids" in pieces.columns:
        # The tokens themselves are moved once, in evenly sized parts.
        placed = placed.join(pieces.select("_row", "ids"), "_row")
    return placed.drop("_salt", "_n", "_row", *plan.columns)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048."""
    pieces = token_pieces(read_table(spark, root, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_best_fit(digests)
