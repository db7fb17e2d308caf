"""Gapless row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def bucket_count(n_rows: int) -> int:
    """Buckets that hold about ``ROWS_PER_BUCKET`` rows each."""
    return max(1, -(-n_rows // ROWS_PER_BUCKET))


def number_rows(rows: DataFrame, name: str, bucket: Column, order: list,
                group: str | None = None) -> DataFrame:
    """Add column ``name``: each row's place, from 0, in its group (or in the table).

    ``bucket`` must not fall while ``order`` rises. Each bucket is numbered on
    its own and starts where the buckets before it end, so no task sorts a whole
    group, however large. ``rows`` is read twice and must give the same rows both
    times, as a stored table does. Rows that tie on ``order`` should be equal.
    """
    rows = rows.withColumns({"_bucket": bucket,
                             "_group": F.struct(F.col(group) if group else F.lit(0))})
    keys = ["_group", "_bucket"]
    before = W.partitionBy("_group").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count("*").alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(W.partitionBy(*keys).orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop(*keys, "_start", "_place"))
