"""Merkle manifest of a document set: one digest vouches for every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.numbering import bucket_count, number_rows
from chatlens.session import store

FAN_OUT = 16
# Nodes of one tree that a task hashes at a time when it builds a level.
NODES_PER_WINDOW = FAN_OUT ** 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's fields; ``replaced`` gives other values for some of them.

    Each field is written as its length in bytes, a colon and its value, so no two
    different documents are written alike. A null is a hyphen.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return _digest(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values])


def _with_siblings(nodes: DataFrame, window: Column) -> DataFrame:
    """Add ``left`` and ``right``: the digests around each node in its run of ``FAN_OUT``.

    Every offset is a lag or lead column. The node's slot in its run masks those that
    reach into the run before or after; a run cut short by the end of its tree has
    nothing there to lead to. ``window`` may hold many runs, but none in part.
    """
    over = Window.partitionBy("tree", window).orderBy("at")
    slot = F.col("at") % FAN_OUT
    steps = range(1, FAN_OUT)
    left = [F.when(slot >= k, F.lag("digest", k).over(over)) for k in reversed(steps)]
    right = [F.when(slot + k < FAN_OUT, F.lead("digest", k).over(over)) for k in steps]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Levels of all trees over ``nodes`` (tree, at, digest), and each tree's top (tree, digest, level).

    The number of levels grows with the logarithm of the largest tree.
    """
    levels, tops = [], None
    while True:
        hashed = _with_siblings(nodes, F.floor(F.col("at") / NODES_PER_WINDOW)).where(F.col("at") % FAN_OUT == 0)
        alone = (F.col("at") == 0) & (F.col("right") == "")
        above = store(hashed.select(
            "tree", F.floor(F.col("at") / FAN_OUT).alias("at"), alone.alias("top"),
            F.when(alone, F.col("digest")).otherwise(_digest(F.col("digest"), F.col("right"))).alias("digest")), "level")
        done = above.where("top").select("tree", "digest", F.lit(len(levels)).alias("level"))
        levels.append(nodes)
        tops = done if tops is None else tops.unionByName(done)
        nodes = above.where("not top").drop("top")
        if nodes.isEmpty():
            return levels, tops


def _descend(levels: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """The lowest level's nodes with ``path``, their siblings from there to the root.

    ``crowns`` has what is above each tree's top (tree, level, path) and further
    columns that all nodes of the tree take over. A parent's path is joined to its
    run as a whole, so upper siblings are not repeated before the last step.
    """
    below = None
    for level in reversed(range(len(levels))):
        parents = crowns.where(F.col("level") == level).drop("level").withColumn("at", F.lit(0).cast("long"))
        if below is not None:
            parents = parents.unionByName(below.select(*parents.columns))
        run = F.floor(F.col("at") / FAN_OUT)
        nodes = _with_siblings(levels[level].withColumn("run", run), F.col("run"))
        joined = nodes.join(parents.withColumnsRenamed({"at": "run", "path": "above"}), ["tree", "run"])
        siblings = F.array(F.struct("left", "right"))
        # A tree's top has no run of its own: nothing was hashed there.
        first_alone = (F.col("at") == 0) & (F.col("right") == "")
        below = joined.withColumn("path", F.when(first_alone, F.col("above")).otherwise(
            F.concat(siblings, "above"))).drop("run", "left", "right", "above")
        if level:
            below = store(below, "paths")
    return below


def _number_leaves(leaves: DataFrame) -> DataFrame:
    """Add tree and at: each leaf's source, and its place there by doc_id, then by digest."""
    order = ["source", "doc_id", "digest", "_row"]
    leaves = store(leaves.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    ranges = bucket_count(leaves.count())
    ranged = store(leaves.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "ranged")
    return (number_rows(ranged, "at", F.col("_range"), order, "source")
            .withColumn("tree", F.struct("source")).drop("_row", "_range"))


def build_manifest(docs: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root and path.

    ``leaf`` is the document's digest. Within a source, leaves stand by doc_id (null
    first, equal ids by digest) and every 16 neighbours are hashed into one, level by
    level, up to the source's ``subroot``. Subroots, by source with null first, give
    ``root`` in the same way. ``path`` lists the siblings per level, from the leaf to
    the root: enough to check one document without the others. ``keep`` names further
    columns to compute from ``docs`` and return. An empty table has no rows.
    """
    keep = keep or {}
    leaves = docs.select("doc_id", "source", leaf_digest().alias("digest"),
                         F.struct(F.lit(0), *[c.alias(n) for n, c in keep.items()]).alias("kept"))
    levels, subroots = _grow(store(_number_leaves(leaves), "numbered"))
    subroots = store(subroots, "subroots")
    places = number_rows(store(subroots.repartitionByRange(bucket_count(subroots.count()), "tree").withColumn(
        "_range", F.spark_partition_id()), "ranged"), "at", F.col("_range"), ["tree"])
    named = store(places.withColumnRenamed("tree", "source_tree").withColumn("tree", F.struct(F.lit(0))), "subroots")
    upper, top = _grow(named.drop("level"))
    crown = top.select("tree", "level", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    crowns = _descend(upper, crown).select(
        F.col("source_tree").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    crowns = store(crowns.join(subroots.select("tree", "level"), "tree"), "crowns")
    return _descend(levels, crowns).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col("kept")[n].alias(n) for n in keep])


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x.left, x.right)), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda below, x: _digest(x.left, below, x.right))


def verify_texts(docs: DataFrame) -> DataFrame:
    """Check received texts against the manifest of the documents as they were sent.

    ``docs`` has the documents' columns and received_text. Each received document is
    hashed and folded with the siblings of the sent one. Returns doc_id, leaf, subroot,
    root, proof_sha256, folded_root and verified (whether the roots agree).
    """
    same = F.col("received_text").eqNullSafe(F.col("text"))
    received = F.when(~same, leaf_digest(text=F.col("received_text")))
    folded = folded_root(F.coalesce("received_leaf", "leaf"), F.col("path"))
    return (build_manifest(docs, {"received_leaf": received})
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
