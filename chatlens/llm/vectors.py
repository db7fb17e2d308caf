"""Near-duplicate embeddings: cells from spherical k-means, compared block by block."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.session import store
from chatlens.sources.tables import read_table

SIMILARITY = 0.95
# k-means is fitted on about this many vectors for each cell.
FIT_PER_CELL = 64
# Vectors placed or compared at once.
TILE_ROWS = 1024
# Vectors of a cell that travel together; a cell has about as many of its own.
BLOCK_ROWS = 8192
SEED = 17


def _cell_centres(vectors: DataFrame, total: int) -> np.ndarray:
    """Unit centres of the cells: one for each block, but at most half the square root of ``total``."""
    cells = max(1, round(min(math.sqrt(total) / 2, total / BLOCK_ROWS)))
    if cells == 1:
        return np.zeros((1, 1))
    sample = (vectors.orderBy(F.xxhash64(F.lit(SEED), "vector"), "vector").limit(cells * FIT_PER_CELL)
              .select(array_to_vector("vector").alias("features")))
    model = KMeans(k=cells, maxIter=5, seed=SEED, distanceMeasure="cosine").fit(store(sample, "sample"))
    return np.array(model.clusterCenters())


def _place_in_cells(vectors: DataFrame, centres: np.ndarray, similarity: float) -> DataFrame:
    """A row for each cell in which a vector has to be compared; home marks its own cell.

    A vector can only be similar to one in another cell if it lies near the border
    between the two. There it is copied into that cell, so that a vector meets the
    similar ones in its home cell. The margin is the sine of the largest angle between
    similar vectors, which is as far as one can lie from a border and the other beyond it.
    """
    reach = math.sqrt(1 - similarity ** 2) if similarity > 0 else 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                unit = np.array(part["vector"].to_pylist(), dtype=np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                if len(centres) > 1:
                    near = unit @ centres.T
                    home = near.argmax(axis=1)
                    lead = near.max(axis=1, keepdims=True) - near
                    own, at_own = np.unique(home, return_inverse=True)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[own] @ centres.T))
                    rows, cells = np.nonzero(lead <= reach * apart[at_own] + 1e-9)
                else:
                    home, rows = np.zeros(len(unit), int), np.arange(len(unit))
                    cells = home
                packed = [u.tobytes() for u in unit]
                yield pa.RecordBatch.from_arrays([
                    pa.array(cells, pa.int64()), part["first_id"].take(pa.array(rows)),
                    part["n_rows"].take(pa.array(rows)), pa.array(cells == home[rows]),
                    pa.array([packed[i] for i in rows], pa.binary())],
                    ["cell", "first_id", "n_rows", "home", "unit"])

    return vectors.select("first_id", "n_rows", "vector").mapInArrow(
        place, "cell long, first_id long, n_rows long, home boolean, unit binary")


def _compare(similarity: float):
    def links(a: np.ndarray, b: np.ndarray, a_id: np.ndarray, b_id: np.ndarray, b_rows: np.ndarray) -> pd.DataFrame:
        """Links of one tile of vectors with another."""
        linked = (a @ b.T >= similarity) & (a_id[:, None] != b_id)
        a_any, b_any = linked.any(axis=1), linked.any(axis=0)
        linked, a_id, b_id = linked[a_any][:, b_any], a_id[a_any], b_id[b_any]
        n_links = linked @ b_rows[b_any]
        # Spread the smallest id over links, until each connected part of the tile has one.
        a_root, b_root, none = a_id, b_id, np.iinfo(np.int64).max
        while len(a_id):
            a_new = np.minimum(a_root, np.where(linked, b_root, none).min(axis=1))
            b_new = np.minimum(b_root, np.where(linked, a_new[:, None], none).min(axis=0))
            if (a_new == a_root).all() and (b_new == b_root).all():
                break
            a_root, b_root = a_new, b_new
        return pd.DataFrame({"id": np.concatenate([a_id, b_id]), "root": np.concatenate([a_root, b_root]),
                             "n_links": np.concatenate([n_links, np.zeros(len(b_id), int)])})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of one block of home vectors with one block of their cell."""
        sides = []
        for side in (block[block["asks"]], block[~block["asks"]]):
            tiles = [side.iloc[at:at + TILE_ROWS] for at in range(0, len(side), TILE_ROWS)]
            sides.append([(np.frombuffer(b"".join(t["unit"])).reshape(len(t), -1), t["first_id"].to_numpy(),
                           t["n_rows"].to_numpy()) for t in tiles])
        found = [links(a, b, a_id, b_id, b_rows) for a, a_id, _ in sides[0] for b, b_id, b_rows in sides[1]]
        none = pd.DataFrame({"id": [], "root": [], "n_links": []}).astype("int64")
        return pd.concat([none, *found]).groupby(["id", "root"], as_index=False)["n_links"].sum()
    return compare


def link_similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with a cosine of at least ``similarity`` are linked. The search finds all
    such pairs. The more evenly vectors spread over many dimensions, the fewer
    comparisons the cells save; at worst every vector meets every other.
    component_id is the smallest vec_id reached over links; that vector is kept. Ids may
    repeat or be null; null names a component only if none of its vectors has an id. Equal
    vectors are compared once. Vectors that are null, zero, or hold null or non-finite
    numbers link with nothing; shorter ones are filled up with zeros. ``vectors`` needs
    vec_id and embedding. Work within a cell is split into blocks of about
    ``BLOCK_ROWS`` vectors, however many a cell has.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = store(vectors.select("vec_id", F.when(sound, vector).alias("vector")).withColumn(
        "key", F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.hash("vector")))), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    unique = store(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("n_rows"), F.first(filled).alias("vector"))
        .withColumn("first_id", F.monotonically_increasing_id()), "unique")
    centres = _cell_centres(unique, unique.count())
    placed = store(_place_in_cells(unique, centres, similarity), "cells")

    def blocks(rows: Column) -> Column:
        return F.ceil(F.count(rows) / BLOCK_ROWS).cast("int")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("first_id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    # A cell without vectors of its own has nothing to ask.
    sizes = placed.groupBy("cell").agg(blocks(F.when(F.col("home"), 1)).alias("lefts"),
                                       blocks(F.lit(1)).alias("rights")).where("lefts > 0")
    placed = placed.join(F.broadcast(sizes), "cell")
    asking = placed.where("home").select("*", own("lefts").alias("left"), every("rights").alias("right"),
                                         F.lit(True).alias("asks"))
    asked = placed.select("*", every("lefts").alias("left"), own("rights").alias("right"), F.lit(False).alias("asks"))
    found = store(asking.unionByName(asked).select("cell", "left", "right", "asks", "first_id", "n_rows", "unit")
                  .groupBy("cell", "left", "right")
                  .applyInPandas(_compare(similarity), "id long, root long, n_links long"), "links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    named = (unique.select("key", "first_id", "least_id", "n_rows")
             .join(counts.withColumnRenamed("id", "first_id"), "first_id", "left")
             .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("key", "least_id", (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component")))
    named = store(named, "named")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("key", "n_links", "component_id")
    return (rows.join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return link_similar_vectors(read_table(spark, root, "embeddings"))
