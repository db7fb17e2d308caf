"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.session import store
from chatlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
# A block shared by more fingerprints than this is searched by neighbours instead of pairs.
DENSE_BLOCK = 64

_shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def _fingerprint(text: str | None, width: int) -> int:
    """The bits that more than half of the shingle hashes have set, as a signed number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(_shingle_hash, shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles.

    Letters A to Z are lower-cased and words end at ASCII white space. A text with
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of_texts(text)


def _close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): first documents of distinct fingerprints that differ in at most ``max_bits``.

    The bits are split into ``max_bits + 2`` blocks. Differences touch at most
    ``max_bits`` of them, so a close pair agrees on two whole blocks and meets in
    the join on those. Where many fingerprints share such blocks, comparing all
    of them would grow with their square. These are grouped instead by every value
    one bit away: close pairs have such a value in common, and at most 65
    fingerprints can lie around one value.
    """
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [sum(1 << bit for i in pair for bit in range(edges[i], edges[i + 1]))
             for pair in combinations(range(max_bits + 2), 2)]
    masks = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]
    blocks = prints.select("print", "first_doc", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("block", "shared"))
    key = ["block", "shared"]
    sizes = blocks.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = store(blocks.join(sizes, key), "blocks")

    def differ(x: str, y: str) -> Column:
        return F.bit_count(F.col(x).bitwiseXOR(F.col(y)))

    sparse = blocks.where(F.col("n") <= DENSE_BLOCK)
    other = sparse.select(*key, F.col("print").alias("other"), F.col("first_doc").alias("b"))
    pairs = (sparse.join(other, key).where(F.col("print") < F.col("other"))
             .where(differ("print", "other") <= max_bits)
             .select(F.col("first_doc").alias("a"), "b"))

    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    dense = blocks.where(F.col("n") > DENSE_BLOCK).select("print", "first_doc").distinct()
    around = (dense.select(F.struct("print", "first_doc").alias("member"), F.explode(F.array(
        *[F.col("print").bitwiseXOR(F.lit(f)) for f in flips])).alias("centre"))
        .groupBy("centre").agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1))
    near = (around.select("members", F.explode("members").alias("x"))
            .select("x", F.explode("members").alias("y"))
            .where("x.print < y.print").where(differ("x.print", "y.print") <= max_bits)
            .select(F.col("x.first_doc").alias("a"), F.col("y.first_doc").alias("b")))
    return pairs.unionByName(near)


def link_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, print (its SimHash) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits
    (0 to 2). component_id is the smallest doc_id reached over links, so the documents
    with ``doc_id = component_id`` are one of each group. Equal fingerprints are
    compared once, whatever their number. Null and empty texts have fingerprint 0 and
    are linked like any other. A null doc_id is never a component's name, except
    where no document of its fingerprint has an id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    docs = store(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")),
                 "fingerprints")
    prints = store(docs.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "prints")
    components = connected_components(_close_pairs(prints, max_bits))
    named = prints.join(components, F.col("first_doc") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first_doc").alias("component_id"))
    return docs.join(named, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates.

    Rows are told apart by a number of their own, so ids may repeat or be null, and
    columns may have any names. A document without an id stays only if none of its
    group has one.
    """
    rows = store(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = link_near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = (rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id")
            .agg(first.alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    linked = link_near_duplicates(read_table(spark, root, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")
