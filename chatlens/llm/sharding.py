"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.numbering import bucket_count, number_rows
from chatlens.session import store
from chatlens.sources.tables import read_table

SHARDS = 40
SEED = 17


def assign_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add shard (from 0) and slot (the row's place in its shard, without gaps).

    ``rows`` needs doc_id and source. Each source is shuffled by a seeded hash and
    its rows are ranked; a rank divided by the source's size says how far into the
    source a row stands. Sorted by that fraction, the sources interleave in
    proportion, and equal cuts give shards whose row counts differ by at most one.
    The same rows and seed give the same shards. A null source is a source of its
    own. A column ``row`` may tell equal rows apart. ``rows`` should be narrow: it is
    stored once.
    """
    mixed = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns if c != "row"])
    rows = store(rows.withColumn("_mixed", mixed), "to-shard")
    total = rows.count()
    buckets = bucket_count(total)
    # The upper 53 bits of the hash, as a number from 0 to 1.
    share = F.shiftrightunsigned("_mixed", 11) / F.lit(float(1 << 53))
    ids = [F.col(c) for c in rows.columns if c != "_mixed"]
    ranked = number_rows(rows, "_rank", F.floor(share * buckets), [share, "_mixed", *ids], "source")
    sizes = rows.groupBy("source").agg(F.count("*").alias("_size"))
    ranked = ranked.join(sizes.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = store(ranked.withColumn("_depth", (F.col("_rank") + 0.5) / F.col("_size"))
                   .drop("_rank", "_size"), "ranked")
    placed = number_rows(ranked, "_at", F.floor(F.col("_depth") * buckets),
                         ["_depth", "source", "_mixed", *ids])
    shard = F.expr(f"_at * {shards} div {max(total, 1)}").cast("int")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - first)
            .drop("_at", "_depth", "_mixed"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write whole documents to ``path``/shard=N. A shard's files, by name, hold its rows in the order of their slots.

    Ids may repeat or be null. Large shards are written by several tasks.
    """
    rows = store(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    placed = assign_shards(rows.select("row", "doc.doc_id", "doc.source"), shards, seed).select("row", "shard", "slot")
    tasks = max(shards, bucket_count(rows.count()))
    (rows.join(placed, "row").repartitionByRange(tasks, "shard", "slot").sortWithinPartitions("shard", "slot")
     .select("doc.*", "shard").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts per shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
