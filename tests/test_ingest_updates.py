"""Ingest is idempotent and resumable; lexicon refreshes and rescoring touch
only what changed."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from moodmill.operators.lexicon_updates import (
    apply_rescore,
    lexicon_changes,
    read_rated,
    refresh_lexicon_table,
    rescore_changed,
    store_lexicons,
)
from moodmill.operators.lexicons import build_lexicon_table
from moodmill.operators.scoring import lexicon_side, rate_posts
from moodmill.operators.tokens import tokenize
from moodmill.operators import versions as vt
from moodmill.plans.inputs import Inputs
from moodmill.sources.ingest import erase, ingest, read_posts_table, read_quarantine
from moodmill.sources.tables import POSTS_SCHEMA
from tests.test_streaming import land


def test_ingest_merges_quarantines_and_reruns(spark, odd, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    os.makedirs(landing)
    files = land(spark, odd, landing, parts=2)
    # A file whose schema is not the declared one, made up for the test.
    spark.createDataFrame([(1, "x")], "post_id bigint, body string").coalesce(1).write.parquet(os.path.join(landing, "foreign"))
    foreign = [os.path.join(landing, "foreign", f) for f in os.listdir(os.path.join(landing, "foreign")) if f.endswith(".parquet")][0]
    os.rename(foreign, os.path.join(landing, "posts_bad.parquet"))
    # First run sees only the first file.
    hidden = files[1] + ".later"
    os.rename(files[1], hidden)
    r1 = ingest(spark, landing, table, glob="posts_*.parquet")
    assert r1["files"] == 2 and r1["rejected"] == 1
    os.rename(hidden, files[1])
    r2 = ingest(spark, landing, table, glob="posts_*.parquet")
    assert r2["files"] == 1 and r2["rejected"] == 0
    posts = Inputs(spark, odd).posts
    usable = posts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    got = read_posts_table(spark, table)
    assert got.count() == usable.select("post_id").distinct().count()
    assert got.exceptAll(usable.distinct()).count() == 0
    assert read_quarantine(spark, table).count() == posts.where(F.col("text").isNull() | F.col("lang").isNull()).count()
    # Rerunning the same files changes nothing.
    versions = vt.committed_versions(spark, table)
    assert ingest(spark, landing, table, glob="posts_*.parquet") == {"files": 0}
    assert vt.committed_versions(spark, table) == versions


def test_latest_delivery_wins(spark, scratch):
    t = datetime(2026, 9, 1)
    rows = [
        (1, t, datetime(2026, 9, 1, 0, 1), 5, "first", "en", None, None),
        (1, t, datetime(2026, 9, 1, 0, 2), 5, "edited", "en", None, None),
        (2, t, datetime(2026, 9, 1, 0, 1), 5, None, "en", None, None),
    ]
    landing, table = os.path.join(scratch, "l"), os.path.join(scratch, "t")
    spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.parquet(landing)
    ingest(spark, landing, table)
    got = read_posts_table(spark, table).collect()
    assert [(r.post_id, r.text) for r in got] == [(1, "edited")]


def test_one_run_is_read_and_erased_without_a_merge(spark, scratch):
    landing, table = os.path.join(scratch, "l"), os.path.join(scratch, "t")

    def plan():
        return read_posts_table(spark, table)._jdf.queryExecution().optimizedPlan().toString()

    for run in range(2):
        t = datetime(2026, 9, 1, run)
        posts = [(i, t, t, i % 2, f"post {i} of run {run}", "en", None, None) for i in (1, 2, run + 3) for _ in range(2)]
        spark.createDataFrame(posts, POSTS_SCHEMA).write.mode("append").parquet(landing)
        ingest(spark, landing, table)
        assert ("Aggregate" in plan()) == bool(run)
    assert erase(spark, table, spark.createDataFrame([(1,)], "author_id long")) == 2
    assert "Aggregate" not in plan()
    got = sorted((r.post_id, r.text) for r in read_posts_table(spark, table).collect())
    assert got == [(2, "post 2 of run 1"), (4, "post 4 of run 1")]


def cut(lines, keep=0.9):
    m = lines.agg(F.max("line_no")).first()[0]
    return lines.where(F.col("line_no") <= int(m * keep))


def test_touched_posts_are_found_once(spark):
    tokens = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "post_id long, term string")
    changes = spark.createDataFrame([("polarity", "a")], "lexicon string, term string")
    rated, given = spark.createDataFrame([(1, 1.0), (2, 0.0)], "post_id long, ratings double"), []

    def rate_new(ids):
        given.append(ids)
        return ids.withColumn("ratings", F.lit(-1.0))

    assert [tuple(r) for r in rescore_changed(rated, tokens, changes, rate_new).collect()] == [(1, 1.0, -1.0, True)]
    assert "Join" not in given[0]._jdf.queryExecution().optimizedPlan().toString()


def test_refresh_and_rescore(spark, odd, scratch):
    inp = Inputs(spark, odd)
    new_files = inp.lexicon_files
    old_files = {k: cut(v) for k, v in new_files.items()}
    old, new = build_lexicon_table(old_files), build_lexicon_table(new_files)
    path = os.path.join(scratch, "lex")
    store_lexicons(old, path)
    changes = refresh_lexicon_table(spark, path, new)
    stored = vt.read_latest(spark, path)
    assert stored.exceptAll(new).count() == 0 and new.exceptAll(stored).count() == 0
    assert {tuple(r) for r in changes.collect()} == {tuple(r) for r in lexicon_changes(old, new).collect()}
    n_versions = len(vt.committed_versions(spark, path))
    assert refresh_lexicon_table(spark, path, new).count() == 0
    assert len(vt.committed_versions(spark, path)) == n_versions
    # Rescoring only touched posts equals rating everything with both versions.
    old_side, new_side = lexicon_side(old), lexicon_side(new)
    rated_old = rate_posts(inp.posts, old_side, inp.stopwords, inp.tracks)
    rated_new = rate_posts(inp.posts, new_side, inp.stopwords, inp.tracks)
    tokens = tokenize(rated_old.select("post_id", F.col("Tweet").alias("text")), inp.stopwords)

    def rate_new(ids):
        return rate_posts(inp.posts.join(ids, "post_id", "left_semi"), new_side, inp.stopwords, inp.tracks)

    out = rescore_changed(rated_old, tokens, changes, rate_new)
    terms = {r.term for r in changes.collect()}
    full_old = {r.post_id: r.ratings for r in rated_old.collect()}
    full_new = {r.post_id: r.ratings for r in rated_new.collect()}
    touched = {r.post_id for r in tokens.collect() if r.term in terms}
    got = {r.post_id: (r.old_ratings, r.new_ratings, r.changed) for r in out.collect()}
    assert set(got) == touched
    for pid, (o, n, c) in got.items():
        assert (o, n, c) == (full_old[pid], full_new[pid], full_old[pid] != full_new[pid])
    # Every post whose rating moved is among the touched ones.
    assert {p for p in full_old if full_old[p] != full_new[p]} <= touched
    # Writing only the re-rated rows leaves the table equal to a full re-rate.
    rpath = os.path.join(scratch, "rated")
    apply_rescore(spark, rpath, rated_old)
    apply_rescore(spark, rpath, rate_new(out.select("post_id")))
    merged = {r.post_id: r.ratings for r in read_rated(spark, rpath).collect()}
    assert merged == full_new
