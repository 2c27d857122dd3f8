"""Event-time lateness as a stream with arrival batches sees it.

Rows arrive in batches.  Before batch ``b`` the watermark is the largest
event time among rows of all earlier batches minus a delay; a row of ``b``
older than that is late.  On a table the batches are epoch-aligned windows of
arrival time, and the running maximum is taken in two levels (within each
day in parallel, plus the maximum of earlier days from a small table) so the
batch series never passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.time import epoch_window_start, utc_day


def running_max_before(per_batch: DataFrame, order_col: str, value_col: str, bucket: Column) -> DataFrame:
    """For each row of a one-row-per-batch table, the max of ``value_col`` over
    all earlier rows (null for the first)."""
    keyed = per_batch.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select("_bucket", order_col, F.max(value_col).over(within).alias("_local"))
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_prev"))
    out = local.join(F.broadcast(offsets), "_bucket")
    return out.select(order_col, F.greatest("_local", "_prev").alias("prior_max"))


def batch_watermarks(rows: DataFrame, delay_seconds: int, width_seconds: int = 10, floor_ts=None) -> DataFrame:
    """``batch_start, watermark`` for every arrival batch holding rows.

    ``floor_ts`` (optional literal) is the largest event time seen before
    these rows, as kept by a running stream."""
    per_batch = rows.groupBy(epoch_window_start("received_ts", width_seconds).alias("batch_start")).agg(
        F.max("ts").alias("max_ts")
    )
    prior = running_max_before(per_batch, "batch_start", "max_ts", utc_day("batch_start"))
    if floor_ts is not None:
        prior = prior.withColumn("prior_max", F.greatest("prior_max", F.lit(floor_ts).cast("timestamp")))
    delay = F.expr(f"interval {delay_seconds} seconds")
    return prior.select("batch_start", (F.col("prior_max") - delay).alias("watermark"))


def mark_late(rows: DataFrame, watermarks: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Add ``late``: event time before the watermark of the row's arrival batch."""
    r = rows.withColumn("batch_start", epoch_window_start("received_ts", width_seconds))
    j = r.join(watermarks, "batch_start", "left")
    return j.withColumn("late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)))


def window_sentiment(rated: DataFrame, width_seconds: int = 600) -> DataFrame:
    from moodmill.operators.reports import sentiment_counts

    return rated.groupBy(epoch_window_start("ts", width_seconds).alias("window_start")).agg(*sentiment_counts())
