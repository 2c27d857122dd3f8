"""Sentiment reports over the rated table and hygiene reports over delivered posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.time import utc_day
from moodmill.functions.votes import majority_vote
from moodmill.operators import hourly
from moodmill.operators import reports as rp
from moodmill.operators import phases as ph
from moodmill.operators import token_reports as tr
from moodmill.operators.posts import dedupe_posts
from moodmill.operators.scoring import SCORE_COLUMNS, kept_posts, match_lexicons, rate_posts
from moodmill.operators.tokens import count_terms, tokenize
from moodmill.operators.tracks import matched_track_ids
from moodmill.plans.inputs import Inputs
from moodmill.session import new_work_dir


def _rated(spark, root):
    return Inputs(spark, root).rated("anchored")


# ------------------------------------------------------------ results


def rate_post_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch de-duplicated results computed on the table (10-second arrival batches)."""
    return rp.stream_results(_rated(spark, root))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return rp.batch_counts(kept_posts(inp.posts, inp.tracks))


def distinct_results_overall(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_results_overall(_rated(spark, root))


def distinct_results_daily(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_results_daily(_rated(spark, root))


def sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return rp.sentiment_share(rate_post_stream_table(spark, root))


def running_share(spark: SparkSession, root: str) -> DataFrame:
    return rp.running_share(rate_post_stream_table(spark, root))


def compare_lexicons(spark: SparkSession, root: str) -> DataFrame:
    return rp.compare_lexicons(_rated(spark, root))


def vote_rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    rated = _rated(spark, root)
    pairs = rated.select(
        majority_vote([F.col(c) for c in SCORE_COLUMNS]).alias("ratings"), F.col("ratings").alias("anchored")
    )
    return rp.vote_rule_confusion(pairs)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rp.score_quantiles(_rated(spark, root))


# ------------------------------------------------------------ time


def sentiment_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return rp.sentiment_by_hour(_rated(spark, root))


def update_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly report after taking in the deliveries of each month."""
    inp, work = Inputs(spark, root), new_work_dir(spark, "update_hourly_report")
    rate = lambda posts: rate_posts(posts, inp.lexicon_lookup, inp.stopwords, inp.tracks)
    months = inp.posts.select(F.last_day(utc_day("received_ts")).alias("last")).distinct().orderBy("last")
    for (last,) in months.collect():
        landed = inp.posts.where(utc_day("received_ts") <= F.lit(last))
        hourly.take_in_deliveries(landed, rate, f"{work}/rated", f"{work}/report")
    return hourly.read_report(spark, f"{work}/report")


def daily_sentiment_change(spark: SparkSession, root: str) -> DataFrame:
    return rp.daily_sentiment_change(_rated(spark, root))


def rolling_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return rp.rolling_sentiment_share(_rated(spark, root))


def sentiment_spikes(spark: SparkSession, root: str) -> DataFrame:
    return rp.sentiment_spikes(rp.sentiment_by_hour(_rated(spark, root)))


def stream_negative_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    return rp.negative_windows(_rated(spark, root))


# ------------------------------------------------------------ phases


def sentiment_by_phase(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ph.sentiment_by_phase(inp.rated(), inp.table("match_phases"))


def phase_sentiment_by_lexicon(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ph.phase_sentiment_by_lexicon(inp.rated(), inp.table("match_phases"))


def phase_shift(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ph.phase_shift(inp.rated(), inp.table("match_phases"))


def match_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ph.match_sentiment_summary(inp.rated(), inp.table("match_phases"))


def goal_reaction(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return ph.goal_reaction(inp.rated(), inp.table("match_phases"))


# ------------------------------------------------------------ places, tracks, tags, authors


def sentiment_by_place(spark: SparkSession, root: str) -> DataFrame:
    return rp.sentiment_by_place(_rated(spark, root))


def geo_grid_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return rp.geo_grid_sentiment(_rated(spark, root))


def sentiment_by_track(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    rated = inp.rated()
    per = rated.select("ratings", F.explode(matched_track_ids(inp.tracks, F.col("Tweet"))).alias("track_id"))
    counts = per.groupBy("track_id").agg(*rp.sentiment_counts())
    ids = spark.createDataFrame([(t[0],) for t in inp.tracks], "track_id bigint")
    return rp.zero_fill(F.broadcast(ids), counts, ["track_id"], list(rp.SENTIMENTS))


def author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return rp.author_sentiment(_rated(spark, root))


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return rp.hashtag_sentiment(_rated(spark, root))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    posts = dedupe_posts(Inputs(spark, root).posts.select("post_id", "ts", "text"))
    return rp.trending_hashtags(posts)


def top_mentions(spark: SparkSession, root: str) -> DataFrame:
    posts = dedupe_posts(Inputs(spark, root).posts.select("post_id", "text"))
    return rp.top_mentions(posts)


# ------------------------------------------------------------ delivered stream hygiene


def _distinct_posts(spark, root, cols):
    return dedupe_posts(Inputs(spark, root).posts.select(*cols))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    return rp.language_mix(_distinct_posts(spark, root, ["post_id", "lang", "text"]))


def late_post_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.late_post_report(_distinct_posts(spark, root, ["post_id", "ts", "received_ts"]))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.redelivery_report(Inputs(spark, root).posts)


def repost_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return rp.repost_share_by_hour(_distinct_posts(spark, root, ["post_id", "ts", "text", "lang"]))


def repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    return rp.repeated_texts(_distinct_posts(spark, root, ["post_id", "ts", "author_id", "text"]))


def approx_distinct_authors_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_authors_by_hour(Inputs(spark, root).posts)


# ------------------------------------------------------------ tokens and matches


def _rated_tokens(inp: Inputs):
    rated = inp.rated()
    tokens = tokenize(rated.select("post_id", F.col("Tweet").alias("text")), inp.stopwords)
    return rated, tokens


def _rated_terms(inp: Inputs) -> DataFrame:
    return count_terms(inp.rated().select("post_id", F.col("Tweet").alias("text")), inp.stopwords)


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    rated, tokens = _rated_tokens(inp)
    return tr.lexicon_coverage(rated, tokens, match_lexicons(tokens, inp.lexicon_lookup))


def unmatched_frequent_tokens(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    _, tokens = _rated_tokens(inp)
    return tr.unmatched_frequent_tokens(tokens, inp.lexicons)


def top_terms_by_lexicon(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return tr.top_terms_by_lexicon(match_lexicons(_rated_terms(inp), inp.lexicon_lookup))


def term_contributions(spark: SparkSession, root: str) -> DataFrame:
    from moodmill.operators.scoring import word_intensity

    inp = Inputs(spark, root)
    return tr.term_contributions(word_intensity(match_lexicons(_rated_terms(inp), inp.lexicon_lookup)))


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    tokens = tokenize(dedupe_posts(inp.posts.select("post_id", "text")), inp.stopwords)
    return tr.heavy_hitters(tokens)


# Reference SQL (DuckDB dialect) for the delivered-stream reports; tests
# compare the jobs with it.
_DISTINCT_POSTS = "(SELECT DISTINCT * FROM posts)"

REDELIVERY_REPORT_SQL = """
SELECT CAST(received_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT post_id) AS BIGINT) AS distinct_posts,
       CAST(count(*) - count(DISTINCT post_id) AS BIGINT) AS extra_copies
FROM posts GROUP BY 1
"""

LATE_POST_REPORT_SQL = f"""
SELECT day, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE lag > 60) AS BIGINT) AS late_1m,
       CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_1d,
       max(lag) AS max_lag_s
FROM (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
           (epoch_us(received_ts) - epoch_us(ts)) / 1000000.0 AS lag
    FROM {_DISTINCT_POSTS}
) GROUP BY day
"""

REPOST_SHARE_BY_HOUR_SQL = f"""
SELECT hour, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE starts_with(text, 'RT')) AS BIGINT) AS reposts,
       CAST(count(*) FILTER (WHERE lang IS NULL OR lang <> 'en') AS BIGINT) AS non_english,
       count(*) FILTER (WHERE starts_with(text, 'RT')) / count(*) AS repost_share
FROM (SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour, text, lang FROM {_DISTINCT_POSTS})
GROUP BY hour
"""

REPEATED_TEXTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posts DESC, text) AS INTEGER) AS rank, text, posts, authors, first_ts
FROM (
    SELECT text, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT author_id) AS BIGINT) AS authors, min(ts) AS first_ts
    FROM {_DISTINCT_POSTS} WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
)
QUALIFY rank <= 50
"""
