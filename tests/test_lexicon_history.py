"""Scores by time equal a lexicon build at that time."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from moodmill.operators.lexicon_history import history_of_lines, history_of_versions, rate_at_arrival
from moodmill.operators.lexicons import build_lexicon_table
from moodmill.operators.scoring import lexicon_side, rate_posts
from moodmill.plans.inputs import Inputs
from moodmill.streaming.reload import LexiconVersions

START = datetime(2026, 8, 1)


def dated(lines, days=100):
    return lines.withColumn("valid_from", F.lit(START) + F.make_dt_interval((F.col("line_no") % days).cast("int")))


def in_force(history, time):
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(time))
    rows = history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
    return Counter(map(tuple, rows.select("lexicon", "term", "score").collect()))


def test_scores_at_any_time_equal_a_build(spark, odd):
    files = {name: dated(lines).persist() for name, lines in Inputs(spark, odd).lexicon_files.items()}
    history = history_of_lines(files).persist()
    for day in (0, 7, 50, 200):
        time = START + timedelta(days=day)
        built = build_lexicon_table({name: lines.where(F.col("valid_from") <= F.lit(time)) for name, lines in files.items()})
        assert in_force(history, time) == Counter(map(tuple, built.select("lexicon", "term", "score").collect()))
    assert in_force(history, START - timedelta(days=1)) == Counter()


def test_posts_are_rated_as_they_arrived(spark, odd):
    inp, time = Inputs(spark, odd), START + timedelta(days=30)
    files = {name: dated(lines) for name, lines in inp.lexicon_files.items()}
    found = rate_at_arrival(inp.posts, files, inp.lexicon_lookup, inp.stopwords, inp.tracks).persist()
    day = inp.posts.where((F.col("received_ts") >= F.lit(time)) & (F.col("received_ts") < F.lit(time + timedelta(days=1))))
    old = build_lexicon_table({name: lines.where(F.col("valid_from") <= F.lit(time)) for name, lines in files.items()})
    wanted = rate_posts(day, lexicon_side(old), inp.stopwords, inp.tracks).select(found.columns[:-1])
    assert wanted.count() and wanted.exceptAll(found.drop("current_ratings")).count() == 0
    assert found.count() == inp.rated().count()
    late = found.join(inp.posts.where(F.col("received_ts") >= F.lit(START + timedelta(days=99))), "post_id", "left_semi")
    assert late.where("ratings <> current_ratings").count() == 0


def test_a_hundred_versions_are_one_plan(spark, odd, tmp_path):
    inp = Inputs(spark, odd)
    # Made-up versions: each gives every word of one line another score.
    lines = spark.range(100).select(
        F.col("id").alias("version"),
        F.when(F.col("id") > 0, F.lit(START) + F.make_dt_interval(F.col("id").cast("int"))).alias("valid_from"),
        F.lit("hashtag").alias("lexicon"), F.lit(1).cast("bigint").alias("line_no"),
        F.concat(F.lit("joy\tthe\t"), F.col("id") + 1).alias("line"),
    )
    history = history_of_versions(lines)
    for day, score in ((-9, 1), (0, 1), (1, 2), (42, 43), (500, 100)):
        assert [*in_force(history, START + timedelta(days=day))] == [("hashtag", "the", score)]
    sizes = []
    for n in (2, 100):
        lines.where(F.col("version") < n).write.parquet(f"{tmp_path}/{n}")
        source = LexiconVersions(spark, f"{tmp_path}/{n}")
        rated = source.rate(inp.posts, inp.stopwords, inp.tracks)
        sizes.append(len(rated._jdf.queryExecution().analyzed().toString().splitlines()))
    assert sizes[0] == sizes[1]
