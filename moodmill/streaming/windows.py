"""Event-time windows on the stream: sentiment counts and negative alerts.

Both keep their running state as a small table under the job's folder (see
:mod:`moodmill.streaming.state`).

* Windowed sentiment drops late rows: the watermark is the largest event time
  of earlier arrival batches minus the delay, and rows older than it are counted
  as late and left out.  The state holds the windows still open.  A window is
  written once, when the watermark passes its end.
* Alerts count every post, however late.  The state holds each window's totals
  (one row per 5-minute window, so its size follows the time span, not the number
  of batches), and a window raises an alert when they first reach the thresholds.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.time import epoch_window_start
from moodmill.operators.scoring import kept_posts, rate_posts
from moodmill.operators.watermarks import batch_watermarks, mark_late, window_sentiment
from moodmill.sources.tables import read_posts
from moodmill.streaming.dedupe import dedupe_stream
from moodmill.streaming.rating import start_writer
from moodmill.streaming.state import latest_state, state_before, state_path

log = logging.getLogger("moodmill.stream")


OPEN_WINDOWS = "epoch bigint, max_ts timestamp, window_start timestamp, positive bigint, negative bigint, neutral bigint"
WINDOW_TOTALS = "epoch bigint, window_start timestamp, posts bigint, negative bigint"


def windowed_sentiment_stream(
    spark: SparkSession,
    source: str,
    lexicons: DataFrame,
    stopwords: DataFrame,
    track_list: list,
    out_path: str,
    checkpoint: str,
    *,
    delay_seconds: int = 600,
    window_seconds: int = 600,
    width_seconds: int = 10,
    glob: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    # One copy of each post, also when a later file holds the other.
    posts = read_posts(spark, source, streaming=True, glob=glob, max_files_per_trigger=max_files_per_trigger)
    stream = dedupe_stream(posts)
    open_path = f"{out_path}/_open"
    delay = timedelta(seconds=delay_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = state_before(s, open_path, batch_id, OPEN_WINDOWS)
            floor = before.agg(F.max("max_ts")).first()[0]
            marks = batch_watermarks(rows, delay_seconds, width_seconds, floor)
            rated = rate_posts(kept_posts(rows, track_list), lexicons, stopwords, track_list)
            marked = mark_late(rated.select("post_id", "ts", "received_ts", "ratings"), marks, width_seconds)
            marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
            late = marked.where("late").count()
            log.info("batch %d: %d late rows dropped", batch_id, late)
            newest = max([x for x in (floor, rows.agg(F.max("ts")).first()[0]) if x is not None], default=None)
            counts = window_sentiment(marked.where(~F.col("late")), window_seconds)
            totals = before.where("window_start is not null").select(counts.columns).unionByName(counts)
            totals = totals.groupBy("window_start").agg(*(F.sum(c).alias(c) for c in counts.columns[1:]))
            totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
            end = F.col("window_start") + F.expr(f"interval {window_seconds} seconds")
            closed = F.lit(False) if newest is None else end <= F.lit(newest - delay)
            totals.where(closed).write.mode("overwrite").parquet(f"{out_path}/epoch={batch_id}")
            # A row without a window keeps the largest event time, also when no window is open.
            state = s.createDataFrame([(batch_id, newest, None, 0, 0, 0)], OPEN_WINDOWS).unionByName(
                totals.where(~closed).withColumns({"epoch": F.lit(batch_id), "max_ts": F.lit(newest).cast("timestamp")})
            )
            state.write.mode("overwrite").parquet(state_path(open_path, batch_id))
            s.createDataFrame([(batch_id, late)], "epoch bigint, late bigint").write.mode("overwrite").parquet(
                f"{out_path}/_late/epoch={batch_id}"
            )
            totals.unpersist()
            marked.unpersist()
        finally:
            rows.unpersist()

    return start_writer(stream, process, checkpoint, trigger_seconds, available_now)


def read_windowed(spark: SparkSession, out_path: str, final_only: bool = False) -> DataFrame:
    """Window counts: those written when their window closed and, unless
    ``final_only``, those of the windows still open, which the end of a finished
    stream closes."""
    columns = ["window_start", "positive", "negative", "neutral"]
    closed = spark.read.parquet(out_path).select(columns)
    if final_only:
        return closed
    still_open = latest_state(spark, f"{out_path}/_open", OPEN_WINDOWS)
    return closed.unionByName(still_open.where("window_start is not null").select(columns))


def alert_stream(
    spark: SparkSession,
    source: str,
    lexicons: DataFrame,
    stopwords: DataFrame,
    track_list: list,
    out_path: str,
    checkpoint: str,
    *,
    window_seconds: int = 300,
    min_posts: int = 30,
    share: float = 0.5,
    glob: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    posts = read_posts(spark, source, streaming=True, glob=glob, max_files_per_trigger=max_files_per_trigger)
    stream = dedupe_stream(kept_posts(posts, track_list))
    totals_path = f"{out_path}/_totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rated = rate_posts(batch, lexicons, stopwords, track_list)
        part = rated.groupBy(epoch_window_start("ts", window_seconds).alias("window_start")).agg(
            F.count(F.lit(1)).alias("posts"), F.count_if(F.col("ratings") < 0).alias("negative")
        )
        before = state_before(s, totals_path, batch_id, WINDOW_TOTALS)
        b = before.select("window_start", F.col("posts").alias("p0"), F.col("negative").alias("n0"))
        merged = b.join(part, "window_start", "full_outer").select(
            "window_start",
            "p0",
            "n0",
            (F.coalesce("p0", F.lit(0)) + F.coalesce("posts", F.lit(0))).alias("posts"),
            (F.coalesce("n0", F.lit(0)) + F.coalesce("negative", F.lit(0))).alias("negative"),
        )
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        hit = (F.col("posts") >= min_posts) & (F.col("negative") / F.col("posts") >= share)
        was = F.coalesce((F.col("p0") >= min_posts) & (F.col("n0") / F.col("p0") >= share), F.lit(False))
        alerts = merged.where(hit & ~was).select(
            "window_start", "posts", "negative", (F.col("negative") / F.col("posts")).alias("neg_share")
        )
        alerts.write.mode("overwrite").parquet(f"{out_path}/epoch={batch_id}")
        totals = merged.select(F.lit(batch_id).cast("bigint").alias("epoch"), "window_start", "posts", "negative")
        totals.write.mode("overwrite").parquet(state_path(totals_path, batch_id))
        merged.unpersist()

    return start_writer(stream, process, checkpoint, trigger_seconds, available_now)


def read_alert_windows(spark: SparkSession, out_path: str, min_posts: int = 30, share: float = 0.5) -> DataFrame:
    """Windows whose totals so far meet the alert thresholds."""
    g = latest_state(spark, f"{out_path}/_totals", WINDOW_TOTALS).select("window_start", "posts", "negative")
    g = g.withColumn("neg_share", F.col("negative") / F.col("posts"))
    return g.where((F.col("posts") >= min_posts) & (F.col("neg_share") >= share))
