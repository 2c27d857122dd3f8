"""Landing delivered post files into the clean posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.session import new_work_dir
from moodmill.sources.ingest import ingest, read_posts_table
from moodmill.sources.tables import table_path


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the data set's delivered posts (a file or a folder of files) into a fresh table and read it back."""
    table = new_work_dir(spark, "ingest_posts")
    ingest(spark, table_path(root, "posts"), table)
    return read_posts_table(spark, table)
