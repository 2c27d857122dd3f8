"""Remove redelivered posts from the stream by post id.

Redelivered copies are identical, arrival time included, so the stream keeps
one row per ``post_id`` with state bounded by a watermark on ``received_ts``:
state for a post is dropped once the watermark passes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.sources.tables import read_posts


def dedupe_stream(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    return stream.withWatermark("received_ts", delay).dropDuplicatesWithinWatermark(["post_id"])


def start_dedupe(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    *,
    glob: str | None = None,
    delay: str = "10 minutes",
    available_now: bool = False,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    stream = dedupe_stream(read_posts(spark, source, streaming=True, glob=glob), delay)
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start(out_path)
