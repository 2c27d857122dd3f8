"""Post filters and per-post columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import place_label


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan is narrower than
    its parallelism (a few large files), so the per-row work after it uses
    every core.  Wide scans, the normal case at scale, are left alone."""
    n = df.rdd.getNumPartitions()
    p = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(p) if n < p else df


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id.  Redelivered rows are exact copies, so any copy serves."""
    return posts.dropDuplicates(["post_id"])


def filter_language(posts: DataFrame, langs=("en",)) -> DataFrame:
    """Exact match on the language tag given by the source; null is out."""
    return posts.where(F.col("lang").isin(list(langs)))


def drop_reposts(posts: DataFrame, prefix: str = "RT") -> DataFrame:
    """Drop reposts: raw text starting with the prefix, case-sensitive."""
    return posts.where(~F.col("text").startswith(prefix))


def unusable() -> Column:
    """Rows without text or language cannot be rated."""
    return F.col("text").isNull() | F.col("lang").isNull()


def drop_unusable(posts: DataFrame) -> DataFrame:
    """Drop rows that cannot be rated instead of failing."""
    return posts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())


def with_place(posts: DataFrame) -> DataFrame:
    return posts.withColumn("place", place_label("lat", "lon"))
