"""Named match phases and time intervals around events.

A post is in an interval when ``start <= ts < end``; a null end means the
interval is still open.  Intervals are few and short, so membership is an
equi-join on the UTC hour: each interval is listed once per hour it touches
(open intervals up to the last hour holding a post), that list is broadcast,
and the exact bounds are checked after the join.  This replaces a
nested-loop range join with a hash lookup per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.time import utc_hour
from moodmill.operators.reports import ratio, sentiment_counts, zero_fill

REGULAR_PHASES = ("pre_match", "first_half", "half_time", "second_half", "post_match")
GOAL_PHASES = ("goal_for", "goal_against")




def in_intervals(posts: DataFrame, intervals: DataFrame, keys: list) -> DataFrame:
    """Posts joined to every interval holding their ``ts``.

    ``intervals`` has ``keys`` plus ``start_ts`` and ``end_ts`` (null = open)."""
    # Open intervals run to the last post: a scalar subquery over the posts.
    last_ts = posts.agg(F.max("ts")).scalar()
    stop = F.coalesce(F.col("end_ts") - F.expr("interval 1 microsecond"), last_ts)
    hours = intervals.where(stop >= F.col("start_ts")).select(
        *keys,
        "start_ts",
        "end_ts",
        F.explode(F.sequence(utc_hour("start_ts"), utc_hour(stop), F.expr("interval 1 hour"))).alias("_hour"),
    )
    p = posts.withColumn("_hour", utc_hour("ts"))
    j = p.join(F.broadcast(hours), "_hour")
    j = j.where((F.col("ts") >= F.col("start_ts")) & (F.col("end_ts").isNull() | (F.col("ts") < F.col("end_ts"))))
    return j.drop("_hour")


def sentiment_by_phase(rated: DataFrame, phases: DataFrame) -> DataFrame:
    ph = phases.select("phase_id", "match_id", "phase", "start_ts", "end_ts")
    m = in_intervals(rated.select("post_id", "ts", "ratings"), ph, ["phase_id"])
    counts = m.groupBy("phase_id").agg(*sentiment_counts())
    return zero_fill(
        F.broadcast(phases.select("phase_id", "match_id", "phase")),
        counts,
        ["phase_id"],
        ["positive", "negative", "neutral"],
    ).select("phase_id", "match_id", "phase", "positive", "negative", "neutral")


def phase_sentiment_by_lexicon(rated: DataFrame, phases: DataFrame) -> DataFrame:
    """Per phase label and lexicon, posts the lexicon alone rates each way.

    A post inside two phases with the same label counts once for it."""
    from moodmill.operators.lexicons import LEXICONS
    from moodmill.operators.reports import lexicon_scores_long

    ph = phases.select("phase_id", "phase", "start_ts", "end_ts")
    m = in_intervals(rated.select("post_id", "ts"), ph, ["phase_id", "phase"])
    members = m.select("phase", "post_id").distinct()
    long = lexicon_scores_long(rated)
    j = members.join(long, "post_id")
    counts = j.groupBy("phase", "lexicon").agg(*sentiment_counts("score"))
    # Every phase label with every lexicon.
    grid = phases.select("phase").distinct().withColumn("lexicon", F.explode(F.array(*[F.lit(n) for n in LEXICONS])))
    return zero_fill(grid, counts, ["phase", "lexicon"], ["positive", "negative", "neutral"])


def phase_shift(rated: DataFrame, phases: DataFrame) -> DataFrame:
    reg = phases.where(F.col("phase").isin(list(REGULAR_PHASES)))
    m = in_intervals(rated.select("post_id", "ts", "ratings"), reg.select("phase_id", "start_ts", "end_ts"), ["phase_id"])
    counts = m.groupBy("phase_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("ratings") > 0).alias("pos")
    )
    out = reg.select("phase_id", "match_id", "phase", "start_ts").join(counts, "phase_id", "left")
    out = out.select(
        "phase_id",
        "match_id",
        "phase",
        "start_ts",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        ratio(F.col("pos"), F.col("posts")).alias("pos_share"),
    )
    w = Window.partitionBy("match_id").orderBy("start_ts", "phase_id")
    return out.withColumn("delta", F.col("pos_share") - F.lag("pos_share").over(w)).drop("start_ts")


def match_spans(phases: DataFrame) -> DataFrame:
    """Each match from the start of its pre-match phase to the end of its post-match phase."""
    pre = phases.where(F.col("phase") == "pre_match").groupBy("match_id").agg(F.min("start_ts").alias("start_ts"))
    post = phases.where(F.col("phase") == "post_match").groupBy("match_id").agg(
        # A null end (still open) wins over any bound.
        F.when(F.count_if(F.col("end_ts").isNull()) > 0, F.lit(None)).otherwise(F.max("end_ts")).alias("end_ts")
    )
    return pre.join(post, "match_id", "left")


def match_sentiment_summary(rated: DataFrame, phases: DataFrame) -> DataFrame:
    spans = match_spans(phases)
    m = in_intervals(rated.select("post_id", "ts", "ratings"), spans, ["match_id"])
    counts = m.groupBy("match_id").agg(F.count(F.lit(1)).alias("posts"), *sentiment_counts())
    ids = phases.select("match_id").distinct()
    out = zero_fill(ids, counts, ["match_id"], ["posts", "positive", "negative", "neutral"])
    return out.withColumn("net", ratio(F.col("positive") - F.col("negative"), F.col("posts")))


def goal_reaction(rated: DataFrame, phases: DataFrame, minutes: int = 15) -> DataFrame:
    goals = phases.where(F.col("phase").isin(list(GOAL_PHASES))).select("phase_id", "match_id", "phase", "start_ts")
    span = F.expr(f"interval {minutes} minutes")
    windows = goals.select(
        "phase_id", F.lit("before").alias("side"), (F.col("start_ts") - span).alias("start_ts"), F.col("start_ts").alias("end_ts")
    ).unionByName(
        goals.select("phase_id", F.lit("after").alias("side"), "start_ts", (F.col("start_ts") + span).alias("end_ts"))
    )
    m = in_intervals(rated.select("post_id", "ts", "ratings"), windows, ["phase_id", "side"])
    counts = m.groupBy("phase_id").agg(
        F.count_if(F.col("side") == "before").alias("before"),
        F.count_if(F.col("side") == "after").alias("after"),
        F.count_if((F.col("side") == "before") & (F.col("ratings") < 0)).alias("nb"),
        F.count_if((F.col("side") == "after") & (F.col("ratings") < 0)).alias("na"),
    )
    out = goals.drop("start_ts").join(counts, "phase_id", "left")
    before = F.coalesce("before", F.lit(0)).cast("bigint")
    after = F.coalesce("after", F.lit(0)).cast("bigint")
    out = out.select(
        "phase_id",
        "match_id",
        "phase",
        before.alias("before"),
        after.alias("after"),
        ratio(F.col("nb"), before).alias("neg_before"),
        ratio(F.col("na"), after).alias("neg_after"),
    )
    return out.withColumn("shift", F.col("neg_after") - F.col("neg_before"))
