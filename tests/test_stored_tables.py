"""Stored tables under reruns, retried batches and restarts."""

import glob
import os

from pyspark.sql import functions as F

from chatlens.sources.stored import DayTable, append_new_keys, read_stored

LINES = "file string, line long, text string"


def _lines(spark, *files, n=5):
    return spark.createDataFrame([(f, i, f"{f}{i}") for f in files for i in range(n)], LINES)


def test_loads_add_only_new_keys(spark, tmp_path):
    path = str(tmp_path / "lines")
    load = lambda frame: append_new_keys(frame, path, ["file", "line"], "file")
    load(_lines(spark, "a", "b"))
    load(_lines(spark, "a", "b"))
    load(_lines(spark, "b", "c", n=7))
    load(_lines(spark, "a").limit(0))
    stored = sorted((r.file, r.line) for r in read_stored(spark, path).collect())
    assert stored == sorted([("a", i) for i in range(5)] + [(f, i) for f in "bc" for i in range(7)])


def test_a_load_reads_only_its_own_buckets(spark, tmp_path):
    path = str(tmp_path / "lines")
    append_new_keys(_lines(spark, *"abcdefgh"), path, ["file", "line"], "file")
    own = {r.key_bucket for r in read_stored(spark, path).where("file = 'a'").select("key_bucket").distinct().collect()}
    # Other buckets become unreadable: a load that opened them would fail.
    for part in glob.glob(f"{path}/key_bucket=*/*.parquet"):
        if int(part.split("key_bucket=")[1].split("/")[0]) not in own:
            with open(part, "r+b") as file:
                file.truncate(os.path.getsize(part) // 2)
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "false")
    before = len(glob.glob(f"{path}/*/*.parquet"))
    append_new_keys(_lines(spark, "a"), path, ["file", "line"], "file")
    assert len(glob.glob(f"{path}/*/*.parquet")) == before


def _table(spark, path):
    empty = spark.createDataFrame([], "at timestamp, n long")
    return DayTable(path, ["at"], F.to_date("at"), empty)


def _update(spark, table, batch, **hours):
    """``d2h5=7`` sets 05:00 of the second day to 7."""
    rows = [(f"2024-01-0{k[1]} 0{k[3]}:00:00", n) for k, n in hours.items()]
    table.update(spark.createDataFrame(rows, "at string, n long").select(F.col("at").cast("timestamp"), "n"), batch)


def _content(spark, table):
    return {f"d{r.at.day}h{r.at.hour}": r.n for r in table.read(spark).collect()}


def test_only_touched_days_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "hours")
    table = _table(spark, path)
    assert _content(spark, table) == {}
    _update(spark, table, 0, d1h1=1, d1h2=2, d2h1=3)
    _update(spark, table, 1, d2h1=4, d2h2=5)
    assert _content(spark, table) == {"d1h1": 1, "d1h2": 2, "d2h1": 4, "d2h2": 5}
    # The same batch again, as after a failure, gives the same table.
    _update(spark, table, 1, d2h1=4, d2h2=5)
    _update(spark, table, 2, d3h1=6)
    folders = {f"{f.split('batch=')[1]}" for f in glob.glob(f"{path}/rows/batch=*/day=*")}
    assert folders == {"0/day=2024-01-01", "1/day=2024-01-02", "2/day=2024-01-03"}
    # A new run goes on with the stored table and removes nothing of the run before.
    table = _table(spark, path)
    _update(spark, table, 3, d1h1=9)
    _update(spark, table, 4)
    _update(spark, table, 5, d1h2=8)
    assert _content(spark, table) == {"d1h1": 9, "d1h2": 8, "d2h1": 4, "d2h2": 5, "d3h1": 6}
    assert os.path.exists(f"{path}/rows/batch=0/day=2024-01-01")
