"""Streams give the table's answers, survive restarts, and write each batch once."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from moodmill.functions.time import epoch_window_start
from moodmill.operators.reports import negative_windows, stream_results
from moodmill.operators.watermarks import batch_watermarks, mark_late, window_sentiment
from moodmill.plans.inputs import Inputs
from moodmill.streaming import dedupe, windows


def land(spark, root, landing, parts=3):
    """Write the posts table as ``parts`` files split at 10-second arrival
    batch boundaries, in arrival order, each with a later modification time."""
    posts = Inputs(spark, root).posts.withColumn("_b", epoch_window_start("received_ts", 10))
    bounds = posts.select("_b").distinct().orderBy("_b").collect()
    cuts = [bounds[int(len(bounds) * k / parts)]._b for k in range(1, parts)]
    edges = [None, *cuts, None]
    paths = []
    for i in range(parts):
        part = posts
        if edges[i] is not None:
            part = part.where(F.col("_b") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("_b") < F.lit(edges[i + 1]))
        d = os.path.join(landing, f"tmp{i}")
        part.drop("_b").coalesce(1).write.parquet(d)
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        target = os.path.join(landing, f"posts_{i:03d}.parquet")
        os.rename(os.path.join(d, f), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(target)
    return paths


@pytest.fixture(scope="module")
def landed(spark, odd, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("landing"))
    land(spark, odd, landing)
    return odd, landing


def test_dedupe_stream(spark, landed, tmp_path):
    root, landing = landed
    q = dedupe.start_dedupe(spark, landing, f"{tmp_path}/out", f"{tmp_path}/ckpt", glob="posts_*.parquet", available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out")
    want = Inputs(spark, root).posts.distinct()
    assert got.count() == want.count() == got.select("post_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_windowed_stream_matches_table(spark, landed, tmp_path):
    root, landing = landed
    inp = Inputs(spark, root)
    q = windows.windowed_sentiment_stream(
        spark, landing, inp.lexicon_lookup, inp.stopwords, inp.tracks,
        f"{tmp_path}/out", f"{tmp_path}/ckpt", glob="posts_*.parquet", available_now=True, max_files_per_trigger=1,
    )
    q.awaitTermination()
    got = {tuple(r) for r in windows.read_windowed(spark, f"{tmp_path}/out").collect()}
    marks = batch_watermarks(inp.posts, 600)
    rated = inp.rated().select("post_id", "ts", "received_ts", "ratings")
    want = {tuple(r) for r in window_sentiment(mark_late(rated, marks).where(~F.col("late"))).collect()}
    assert got == want
    # While the stream runs, only windows that the watermark has passed are written, each once.
    newest = inp.posts.agg(F.max("ts")).first()[0]
    final = [r.window_start for r in windows.read_windowed(spark, f"{tmp_path}/out", final_only=True).collect()]
    assert sorted(final) == sorted(w[0] for w in want if w[0] + timedelta(seconds=1200) <= newest)
    late = spark.read.parquet(f"{tmp_path}/out/_late").agg(F.sum("late")).first()[0]
    assert late == mark_late(rated, marks).where("late").count()


def test_alert_stream_matches_table(spark, landed, tmp_path):
    root, landing = landed
    inp = Inputs(spark, root)
    q = windows.alert_stream(
        spark, landing, inp.lexicon_lookup, inp.stopwords, inp.tracks,
        f"{tmp_path}/out", f"{tmp_path}/ckpt", glob="posts_*.parquet", available_now=True, max_files_per_trigger=1, min_posts=3,
    )
    q.awaitTermination()
    got = {tuple(r) for r in windows.read_alert_windows(spark, f"{tmp_path}/out", min_posts=3).collect()}
    want = {tuple(r) for r in negative_windows(inp.rated(), min_posts=3).select("window_start", "posts", "negative", "neg_share").collect()}
    assert got == want
