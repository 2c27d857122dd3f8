"""Raw line files (lexicons, stopwords) as ``line_no, line`` tables.

Line numbers matter because a later line overrides an earlier one in some
lexicons.  A text scan exposes no row index, so numbering is rebuilt from the
scan itself without funnelling a file through one task: each split of a file
is a contiguous block of lines read in order, so a line's number is the count
of lines in earlier blocks of its file plus its position in its block.  Only
the small per-block count table is ordered with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_line_file(spark: SparkSession, path: str) -> DataFrame:
    """Read text file(s) at ``path`` into ``file, line_no, line`` (1-based per file).

    LF, CR and CRLF line ends are all accepted; empty lines are kept."""
    spark.catalog.refreshByPath(path)  # the file may have changed since it was last read
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    # Persisting pins the row ids: both branches below must see the same ones.
    raw = raw.persist()
    blocks = raw.groupBy("file", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")
    )
    w = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return raw.join(F.broadcast(blocks), ["file", "block_start"]).select(
        "file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
        "line",
    )
