"""Activity sessions per account: posts separated by more than a gap of
silence start a new session.

A plain window over each account would send a busy account's whole history
to one task.  Instead posts are cut into (account, hour) chunks, sessions are
found inside each chunk in parallel, and only a small per-chunk summary
(first and last post time, number of local sessions) is ordered per account
to decide which chunk boundaries continue a session.  The summary has one
row per active hour of an account, however many posts it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.time import utc_hour


def session_keys(posts: DataFrame, gap_minutes: int = 30, chunk=None) -> DataFrame:
    """Add ``session_key``, a struct identifying each row's session within its
    author.  ``posts`` needs ``author_id, post_id, ts``."""
    gap = F.expr(f"interval {gap_minutes} minutes")
    chunk = chunk if chunk is not None else utc_hour("ts")
    p = posts.withColumn("_chunk", chunk)
    w = Window.partitionBy("author_id", "_chunk").orderBy("ts", "post_id")
    prev = F.lag("ts").over(w)
    p = p.withColumn("_new", F.when(prev.isNull() | (F.col("ts") > prev + gap), 1).otherwise(0))
    p = p.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    summary = p.groupBy("author_id", "_chunk").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_local").alias("_kmax")
    )
    ws = Window.partitionBy("author_id").orderBy("_chunk")
    prev_last = F.lag("_last").over(ws)
    brk = prev_last.isNull() | (F.col("_first") > prev_last + gap)
    e1 = F.when(brk, F.struct(F.col("_chunk").alias("c"), F.lit(0).cast("bigint").alias("i")))
    e2 = F.when(F.col("_kmax") > 0, F.struct(F.col("_chunk").alias("c"), F.col("_kmax").cast("bigint").alias("i")))
    summary = summary.withColumn("_e1", e1).withColumn("_e2", e2)
    upto = ws.rowsBetween(Window.unboundedPreceding, 0)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_start", F.greatest(F.max("_e1").over(upto), F.max("_e2").over(before))
    ).select("author_id", "_chunk", "_start")
    j = p.join(summary, ["author_id", "_chunk"])
    key = F.when(
        F.col("_local") == 0, F.col("_start")
    ).otherwise(F.struct(F.col("_chunk").alias("c"), F.col("_local").cast("bigint").alias("i")))
    return j.withColumn("session_key", key).drop("_chunk", "_new", "_local", "_start")


def author_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: start, end (last post plus the gap), posts,
    rated posts and the sum of their ratings.  ``posts`` needs
    ``author_id, post_id, ts, ratings`` (null ratings: not rated)."""
    k = session_keys(posts, gap_minutes)
    g = k.groupBy("author_id", "session_key").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("posts"),
        F.count("ratings").alias("rated"),
        F.coalesce(F.sum("ratings"), F.lit(0.0)).alias("net"),
    )
    return g.select(
        "author_id",
        "session_start",
        (F.col("_last") + F.expr(f"interval {gap_minutes} minutes")).alias("session_end"),
        "posts",
        "rated",
        F.col("net").cast("double").alias("net"),
    )
