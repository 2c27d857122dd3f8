"""A small hand-made case covering the vote, tokens, duplicates and bad lines,
plus the full vote table and raw line files with both line ends."""

import itertools
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moodmill.functions.votes import anchored_vote, majority_vote
from moodmill.operators import lexicons as lx
from moodmill.operators import reports as rp
from moodmill.operators.scoring import SCORE_COLUMNS, kept_posts, lexicon_side, rate_posts
from moodmill.operators.tokens import read_stopwords
from moodmill.sources.lines import read_line_file
from moodmill.sources.tables import POSTS_SCHEMA

FILES = {
    "emotion": [
        "win\tjoy\t1", "win\tpositive\t1", "win\tfear\t0", "awful\tdisgust\t1",
        "awful\tnegative\t1", "tense\tfear\t1", "tense\tanticipation\t1", "upset\tsurprise\t1",
    ],
    "hashtag": [
        "joy\twin\t0.5", "anger\tref\t0.75", "fear\ttense\t0.5", "anticipation\ttense\t0.25",
        "sadness\tupset\t1.5", "joy\t#win\t2.0",
    ],
    "polarity": [
        "#cheer\t0.9\t#\t10", "win\t0.8\tN\t30", "cheer\t0.7\tV\t20", "fair\t0.2\tA\t5", "calm\t0.1\tA\t5",
        "so\t-0.1\tR\t90", "dull\t-0.3\tA\t5", "own goal\t-0.6\tA+N\t7", "awful\t-0.9\tA\t40", "broken line",
    ],
    "affect": [
        "term,c1,c2,weight", "win,x,x,1.0", "awful,x,x,-1.0", "cheer,x,x,0.5", "cheer,x,x,0.25", "overweight,x,x,-0.5",
    ],
}
STOPWORDS = ["a,is,it,so,the"]

WANT = {
    "emotion": {"win": 2, "awful": -2, "tense": 0, "upset": 1},
    "hashtag": {"win": 0.5, "ref": -0.75, "tense": -0.25, "upset": -1.5, "#win": 2},
    "polarity": {"cheer": 0.7, "win": 0.8, "fair": 0.2, "calm": 0.1, "so": -0.1, "dull": -0.3, "own goal": -0.6, "awful": -0.9},
    "affect": {"win": 1, "awful": -1, "cheer": 0.25, "overweight": -0.5},
}

T0 = datetime(2024, 1, 1)
# id, seconds after T0, lang, text, anchored, majority
POSTS = [
    (1, 1, "en", "Win WIN", 1, 1),
    (2, 2, "en", "awful", 0, -1),
    (3, 3, "en", "the ref", -1, -1),
    (4, 4, "en", "ref cheer", 0, 1),
    (5, 5, "en", "upset", -1, 0),
    (6, 6, "en", "win! #win @win http://x t.co/y", 0, 0),
    (7, 7, "en", "RTE win", None, None),
    (8, 8, "es", "win", None, None),
    (9, 9, "en", "so  own goal", 0, 0),
    (10, 11, "en", "calm fair dull", 0, 0),
    (11, 12, "en", "the ref", -1, -1),
    (12, 13, "en", "the ref", -1, -1),
    (13, 14, "en", "the ref", -1, -1),
    (14, 15, "en", "rt win ref", 1, 1),
    (15, 16, "en", "the", 0, 0),
    (16, 17, None, "win", None, None),
]

# A phrase track with an empty phrase matches every text, so the keyword
# filter keeps all posts here.
ALL_TRACKS = [(1, "phrase", "", [])]


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line string")


@pytest.fixture(scope="module")
def golden(spark):
    files = {k: lines_df(spark, v) for k, v in FILES.items()}
    lexicons = lx.build_lexicon_table(files)
    stop = read_stopwords(lines_df(spark, STOPWORDS))
    rows = [
        (pid, T0 + timedelta(seconds=s), T0 + timedelta(seconds=s), 7, text, lang,
         51.5 if pid == 13 else None, -0.25 if pid == 13 else None)
        for pid, s, lang, text, _, _ in POSTS
    ]
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    return files, lexicons, stop, posts


def as_dict(lexicons):
    out = {}
    for r in lexicons.collect():
        out.setdefault(r.lexicon, {})[r.term] = r.score
    return out


def test_golden_lexicons(golden):
    files, lexicons, _, _ = golden
    got = as_dict(lexicons)
    assert got == {k: {t: Decimal(str(v)).quantize(Decimal("0.000001")) for t, v in d.items()} for k, d in WANT.items()}
    pol = {(r.lexicon, r.term): r.sentiment for r in lx.term_polarity(files).collect()}
    assert pol[("emotion", "win")] == "positive"
    assert pol[("emotion", "awful")] == "negative"
    assert pol[("emotion", "tense")] == "positive"
    assert pol[("emotion", "upset")] == "surprise"
    audit = {(r.file, r.line_no): r.reason for r in lx.lexicon_line_audit(files).collect()}
    assert audit == {("polarity_lines", 10): "missing_field", ("affect_lines", 1): "bad_number"}


def test_golden_ratings(golden):
    _, lexicons, stop, posts = golden
    lk = lexicon_side(lexicons)
    for rule, idx in (("anchored", 4), ("majority", 5)):
        got = {r.post_id: r.ratings for r in rate_posts(posts, lk, stop, ALL_TRACKS, rule=rule).collect()}
        want = {p[0]: float(p[idx]) for p in POSTS if p[idx] is not None}
        assert got == want
    rated = rate_posts(posts, lk, stop, ALL_TRACKS)
    places = {r.post_id: r.place for r in rated.collect()}
    assert places[13] == "51.5 -0.25" and places[1] == "NONE"
    assert {r.batch_start.second: r.n for r in rp.batch_counts(kept_posts(posts, ALL_TRACKS)).collect()} == {0: 7, 10: 6}
    results = rp.stream_results(rated)
    assert sorted(r.n for r in results.groupBy("batch_start").count().withColumnRenamed("count", "n").collect()) == [5, 7]
    assert rp.distinct_results_overall(rated).count() == 11
    share = {r.sentiment: (r.n, r.pct) for r in rp.sentiment_share(results).collect()}
    assert share == {"positive": (2, 16.7), "negative": (4, 33.3), "neutral": (6, 50.0)}
    run = [(r.positive, r.negative, r.neutral) for r in rp.running_share(results).orderBy("batch_start").collect()]
    assert run == [(1, 2, 4), (2, 4, 6)]
    cmp = {r.lexicon: (r.positive, r.negative, r.neutral) for r in rp.compare_lexicons(rated).collect()}
    assert cmp["hashtag"] == (1, 7, 5)
    assert cmp["emotion"] == cmp["polarity"] == cmp["affect"] == (3, 1, 9)


def test_empty_share_has_three_rows(golden, spark):
    _, _, _, posts = golden
    empty = spark.createDataFrame([], "batch_start timestamp, Tweet string, ratings double, place string")
    got = {r.sentiment: (r.n, r.pct) for r in rp.sentiment_share(empty).collect()}
    assert got == {"positive": (0, None), "negative": (0, None), "neutral": (0, None)}


def test_vote_table(spark):
    combos = list(itertools.product((-1, 0, 1), repeat=4))
    df = spark.createDataFrame(combos, ", ".join(f"{c} int" for c in SCORE_COLUMNS))
    cols = [F.col(c) for c in SCORE_COLUMNS]
    out = df.select(anchored_vote(cols, F.col("hashtag_score")).alias("a"), majority_vote(cols).alias("m")).collect()
    a = [r.a for r in out]
    m = [r.m for r in out]
    assert (a.count(1.0), a.count(-1.0), a.count(0.0)) == (47, 20, 14)
    assert (m.count(1.0), m.count(-1.0), m.count(0.0)) == (31, 31, 19)
    assert sum(x != y for x, y in zip(a, m)) == 32


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_raw_line_files(spark, scratch, ending):
    files = {}
    for name, lines in FILES.items():
        path = os.path.join(scratch, f"{name}.txt")
        with open(path, "w", newline="") as f:
            f.write(ending.join(lines) + ending)
        files[name] = read_line_file(spark, path).select("line_no", "line")
        got = sorted((r.line_no, r.line) for r in files[name].collect())
        assert got == [(i + 1, l) for i, l in enumerate(lines)]
    assert as_dict(lx.build_lexicon_table(files)) == as_dict(
        lx.build_lexicon_table({k: lines_df(spark, v) for k, v in FILES.items()})
    )


def test_line_numbers_across_splits(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    n = 200_000
    with open(path, "w") as f:
        for i in range(n):
            f.write(f"term{i}\t{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        df = read_line_file(spark, path)
        assert df.rdd.getNumPartitions() > 4
        bad = df.where(F.col("line") != F.concat(F.lit("term"), (F.col("line_no") - 1).cast("string"), F.lit("\t"), (F.col("line_no") - 1).cast("string")))
        assert df.count() == n and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
