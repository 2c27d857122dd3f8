"""Sentiment of match phases while posts and phases both still arrive.

Posts and phases are two file streams.  A pair of them is counted when the later
of the two arrives, so posts may come before their phase.  What may still find a
partner is kept as state (see :mod:`moodmill.streaming.state`):

* ``out_path/_phases``: open phases with their counts so far.  A phase closes once
  posts arrive that could only belong to it by being too late; it is then written
  to ``out_path/epoch=<id>``, once.  Phases without an end stay open;
* ``out_path/_posts``: time and rating of posts newer than the newest phase, since
  phases arrive in the order of their start.

Posts that arrive more than ``late_seconds`` after they were written are left out
and counted in ``out_path/_late``."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.phases import in_intervals
from moodmill.operators.reports import SENTIMENTS, sentiment_counts, zero_fill
from moodmill.operators.scoring import kept_posts, rate_posts
from moodmill.sources.tables import read_posts
from moodmill.streaming.dedupe import dedupe_stream
from moodmill.streaming.rating import start_writer
from moodmill.streaming.state import latest_state, state_before, state_path

log = logging.getLogger("moodmill.stream")

PHASES = "phase_id bigint, match_id bigint, phase string, start_ts timestamp, end_ts timestamp"
COUNTS = [*(f"{name}_at_end" for name in SENTIMENTS), *SENTIMENTS]
# A row without a phase keeps the newest arrival of a post and the newest start of a phase, in microseconds.
OPEN = f"epoch bigint, newest_post bigint, newest_phase bigint, {PHASES}, " + ", ".join(f"{c} bigint" for c in COUNTS)
WAITING = "ts timestamp, received_ts timestamp, ratings double"


def count_members(posts: DataFrame, phases: DataFrame) -> DataFrame:
    """``phase_id`` and the counts of the posts in each phase: those that had
    arrived when it ended, and all."""
    members = in_intervals(posts, phases.select("phase_id", "start_ts", "end_ts"), ["phase_id"])
    in_time = F.when(F.col("received_ts") < F.col("end_ts"), F.col("ratings"))
    at_end = [c.alias(name) for c, name in zip(sentiment_counts(in_time), COUNTS, strict=False)]
    return members.groupBy("phase_id").agg(*at_end, *sentiment_counts())


def phase_stream(
    spark: SparkSession,
    posts_source: str,
    phases_source: str,
    lexicons: DataFrame,
    stopwords: DataFrame,
    track_list: list,
    out_path: str,
    checkpoint: str,
    *,
    late_seconds: int = 3 * 86_400,
    disorder_seconds: int = 600,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Start counting.  Posts may arrive out of order by ``disorder_seconds``, and
    so may phases.  Of several rows of an open phase the first one counts."""
    posts = read_posts(spark, posts_source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    phases = spark.readStream.schema(PHASES).parquet(phases_source)
    both = dedupe_stream(kept_posts(posts, track_list), f"{disorder_seconds} seconds").unionByName(
        phases, allowMissingColumns=True
    )
    late, disorder = late_seconds * 1_000_000, disorder_seconds * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        before = state_before(s, f"{out_path}/_phases", batch_id, OPEN)
        waiting = state_before(s, f"{out_path}/_posts", batch_id, WAITING)
        if rows.isEmpty():  # such a batch only lets Spark clean up its own state
            before = before.withColumn("epoch", F.lit(batch_id).cast("bigint"))
            before.write.mode("overwrite").parquet(state_path(f"{out_path}/_phases", batch_id))
            waiting.write.mode("overwrite").parquet(state_path(f"{out_path}/_posts", batch_id))
            rows.unpersist()
            return
        newest = rows.agg(F.max(F.unix_micros("received_ts")), F.max(F.unix_micros("start_ts"))).first()
        mark = before.where("phase_id is null").first()
        seen = (mark.newest_post, mark.newest_phase) if mark else (0, 0)
        newest_post, newest_phase = (max(a or 0, b) for a, b in zip(newest, seen, strict=True))

        open_phases = before.where("phase_id is not null").select("phase_id", "match_id", "phase", "start_ts", "end_ts", *COUNTS)
        new_phases = rows.where("phase_id is not null").select("phase_id", "match_id", "phase", "start_ts", "end_ts")
        new_phases = new_phases.dropDuplicates(["phase_id"]).join(open_phases, "phase_id", "left_anti")
        rated = rate_posts(rows.where("post_id is not null"), lexicons, stopwords, track_list)
        too_late = F.unix_micros("received_ts") - F.unix_micros("ts") > late
        rated = rated.select("ts", "received_ts", F.col("ratings").cast("double").alias("ratings"), too_late.alias("late"))
        rated = rated.persist(StorageLevel.MEMORY_AND_DISK)
        new_posts = rated.where("not late").drop("late")

        all_phases = open_phases.unionByName(new_phases, allowMissingColumns=True)
        found = count_members(new_posts, all_phases).unionByName(count_members(waiting, new_phases))
        found = found.unionByName(open_phases.select("phase_id", *COUNTS))
        totals = found.groupBy("phase_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
        totals = zero_fill(all_phases.drop(*COUNTS), totals, ["phase_id"], COUNTS).persist(StorageLevel.MEMORY_AND_DISK)

        closed = F.coalesce(F.unix_micros("end_ts") + late + disorder <= newest_post, F.lit(False))
        totals.where(closed).write.mode("overwrite").parquet(f"{out_path}/epoch={batch_id}")
        state = s.createDataFrame([(batch_id, newest_post, newest_phase)], "epoch bigint, newest_post bigint, newest_phase bigint")
        still_open = totals.where(~closed).withColumn("epoch", F.lit(batch_id).cast("bigint"))
        state = state.unionByName(still_open, allowMissingColumns=True)
        state.write.mode("overwrite").parquet(state_path(f"{out_path}/_phases", batch_id))
        still_waiting = waiting.unionByName(new_posts).where(F.unix_micros("ts") >= newest_phase - disorder)
        still_waiting.write.mode("overwrite").parquet(state_path(f"{out_path}/_posts", batch_id))
        n = rated.where("late").count()
        log.info("batch %d: %d posts left out as too late", batch_id, n)
        s.createDataFrame([(n,)], "late bigint").write.mode("overwrite").parquet(f"{out_path}/_late/epoch={batch_id}")
        for frame in (totals, rated, rows):
            frame.unpersist()

    return start_writer(both, process, checkpoint, trigger_seconds, available_now)


def read_phases(spark: SparkSession, out_path: str) -> DataFrame:
    """Counts of all phases so far, closed or open.  Without an end, a phase has
    no counts at its end."""
    columns = ["phase_id", "match_id", "phase", "end_ts", *COUNTS]
    still_open = latest_state(spark, f"{out_path}/_phases", OPEN).where("phase_id is not null")
    rows = spark.read.parquet(out_path).select(columns).unionByName(still_open.select(columns))
    ended = {c: F.when(F.col("end_ts").isNotNull(), F.col(c)) for c in COUNTS[: len(SENTIMENTS)]}
    return rows.withColumns(ended).drop("end_ts")
