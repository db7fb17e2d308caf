"""Stored tables that grow by loads: new keys only, or changed days only."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import remove_folder, store

KEY_BUCKETS = 64
_BUCKET = "key_bucket"


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table under ``path``, or None before its first row."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_new_keys(frame: DataFrame, path: str, keys: list[str], together: str,
                    partition_by: tuple[str, ...] = ()) -> None:
    """Append rows of ``frame`` whose key is not yet stored under ``path``.

    Running a load again therefore adds nothing. Rows are stored in hash buckets of
    the SQL expression ``together``, which should be equal for rows that arrive together, such as the lines
    of a file. A load reads the keys of only those buckets and partitions that its own
    rows fall into. ``frame`` is read twice, so it should be stored or cheap.
    """
    parts = [*partition_by, _BUCKET]
    frame = frame.withColumn(_BUCKET, F.pmod(F.xxhash64(F.expr(together)), F.lit(KEY_BUCKETS)).cast("int"))
    stored = read_stored(frame.sparkSession, path)
    if stored is not None:
        # At most as many rows as there are partitions in the store.
        touched = frame.select(*parts).distinct().collect()
        if not touched:
            return
        near = reduce(Column.__and__, (F.col(part).isin(list({row[part] for row in touched})) for part in parts))
        on = [*parts, *keys]
        frame = frame.join(stored.where(near).select(*on).distinct(), on, "left_anti")
    (frame.hint("rebalance", *parts).write.mode("append").option("compression", "zstd")
     .partitionBy(*parts).parquet(path))


class DayTable:
    """A stored table that micro-batches update by key, rewriting only the days they touch.

    Each batch writes its days to ``rows/batch=N/day=D`` and then a list of the newest
    batch of every day to ``current/batch=N``. A reader follows the newest list, so it
    never sees half a batch, and a batch that is run again starts from the list before
    it. What a batch replaced is removed when the next batch begins, if this object wrote
    it. Replaced days that an earlier run wrote stay.
    """

    def __init__(self, path: str, keys: list[str], day: Column, empty: DataFrame):
        self.path, self.keys, self.day, self.empty = path, keys, day, empty
        # Folders that this object wrote, and those of them that a batch has replaced.
        self.written: set[str] = set()
        self.listed = ""
        self.replaced: dict[str, int] = {}

    def _current(self, spark: SparkSession, before: int | None = None) -> dict[str, int]:
        """The newest batch that wrote each day."""
        lists = read_stored(spark, f"{self.path}/current")
        if lists is None:
            return {}
        if before is not None:
            lists = lists.where(F.col("batch") < before)
        newest = lists.agg(F.max("batch")).first()[0]
        return {row.day: row.written for row in lists.where(F.col("batch") == newest).collect()}

    def _folder(self, day: str, batch: int) -> str:
        return f"{self.path}/rows/batch={batch}/day={day}"

    def _read(self, spark: SparkSession, days: dict[str, int]) -> DataFrame:
        if not days:
            return self.empty
        return spark.read.schema(self.empty.schema).parquet(*[self._folder(d, b) for d, b in days.items()])

    def read(self, spark: SparkSession, days: Collection | None = None, before: int | None = None) -> DataFrame:
        """The table, or only its rows of some ``days``, or as it was ``before`` a batch."""
        current = self._current(spark, before)
        if days is not None:
            wanted = {str(day) for day in days}
            current = {day: batch for day, batch in current.items() if day in wanted}
        return self._read(spark, current)

    def _remove_replaced(self, spark: SparkSession, batch_id: int) -> None:
        for folder in [f for f, by in self.replaced.items() if by < batch_id]:
            remove_folder(spark, folder)
            self.written.remove(folder)
            del self.replaced[folder]

    def update(self, changed: DataFrame, batch_id: int) -> None:
        """Put the rows of ``changed`` in place of those with the same keys."""
        spark = changed.sparkSession
        self._remove_replaced(spark, batch_id)
        changed = store(changed.withColumn("day", self.day.cast("string")), "changed")
        current = self._current(spark, before=batch_id)
        touched = [row.day for row in changed.select("day").distinct().collect()]
        if not touched:
            return
        columns = self.empty.columns
        kept = (self._read(spark, {d: current[d] for d in touched if d in current})
                .join(changed.select(*self.keys), self.keys, "left_anti").withColumn("day", self.day.cast("string")))
        (changed.select(*columns, "day").unionByName(kept.select(*columns, "day")).hint("rebalance", "day")
         .write.mode("overwrite").option("compression", "zstd").partitionBy("day").parquet(f"{self.path}/rows/batch={batch_id}"))
        listed = f"{self.path}/current/batch={batch_id}"
        now = current | dict.fromkeys(touched, batch_id)
        spark.createDataFrame(list(now.items()), "day string, written int").coalesce(1).write.mode("overwrite").parquet(listed)
        old = {self._folder(d, current[d]) for d in touched if d in current} | {self.listed}
        self.replaced |= dict.fromkeys(old & self.written - {listed}, batch_id)
        self.written |= {self._folder(d, batch_id) for d in touched} | {listed}
        self.listed = listed
