"""Raw JSON-lines log files: reading them as lines and writing log rows back.

Log files are rotated text files with one JSON object per line. Reading
keeps the file name and line number of every line, so later jobs can key
lines by (source_file, line_no) and report on each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatlens.functions import timecols as tc
from chatlens.sources.tables import RAW_LOG_LINES


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the JSON-lines files under ``path`` with file and line number.

    A missing path gives an empty table rather than an error, so a
    dashboard over a log that has not been written yet shows nothing.
    Line numbers are 1-based positions within each file.
    """
    try:
        lines = spark.read.option("wholetext", False).text(path)
    except AnalysisException:
        return spark.createDataFrame([], RAW_LOG_LINES)
    # A file may be split into blocks read by different tasks. Lines are
    # numbered within their block (read in order, so the generated id
    # rises with the line) and offset by the line counts of the file's
    # earlier blocks; no task ever holds a whole file.
    indexed = lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value"), F.monotonically_increasing_id().alias("_id"))
    sizes = indexed.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "source_file", "_block",
        (F.sum("_n").over(Window.partitionBy("source_file").orderBy("_block")) - F.col("_n")).alias("_offset"))
    numbered = indexed.withColumn(
        "_k", F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("_id")))
    return numbered.join(offsets, ["source_file", "_block"]).select(
        "source_file", (F.col("_offset") + F.col("_k")).cast("long").alias("line_no"), "value")


def write_log_lines(logs: DataFrame, path: str, partition_by_date: bool = True) -> None:
    """Append log rows as JSON lines (null fields omitted), one folder per UTC date."""
    out = logs
    writer_cols = logs.columns
    if partition_by_date and "ts" in logs.columns:
        out = logs.withColumn("date", tc.local_date("ts"))
    writer = out.write.mode("append").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if partition_by_date and "ts" in writer_cols:
        writer = writer.partitionBy("date")
    writer.json(path)
