"""Jobs that tokenise, match and rate posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import scoring
from moodmill.operators.posts import dedupe_posts
from moodmill.operators.tokens import count_terms, tokenize
from moodmill.operators.tracks import match_tracked_posts as _match_tracked
from moodmill.plans.inputs import Inputs


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Scoring tokens of every distinct post with text, no other filter."""
    inp = Inputs(spark, root)
    return tokenize(dedupe_posts(inp.posts.select("post_id", "text")), inp.stopwords)


def match_tracked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Which active tracked phrases each post mentions."""
    inp = Inputs(spark, root)
    return _match_tracked(inp.posts.select("post_id", "text"), inp.tracks)


def match_lexicons(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring token of every post looked up in every lexicon."""
    inp = Inputs(spark, root)
    tokens = tokenize(dedupe_posts(inp.posts.select("post_id", "text")), inp.stopwords)
    return scoring.match_lexicons(tokens, inp.lexicon_lookup)


def word_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Each word's total contribution to each post's score per lexicon."""
    inp = Inputs(spark, root)
    terms = count_terms(dedupe_posts(inp.posts.select("post_id", "text")), inp.stopwords)
    return scoring.word_intensity(scoring.match_lexicons(terms, inp.lexicon_lookup))


def rate_post_table(spark: SparkSession, root: str) -> DataFrame:
    """Tracked English non-repost posts rated with the anchored vote."""
    return Inputs(spark, root).rated("anchored").select(*scoring.RATED_COLUMNS)


def rate_posts_majority(spark: SparkSession, root: str) -> DataFrame:
    """The same posts rated by the majority vote, beside the anchored rating."""
    rated = Inputs(spark, root).rated("anchored")
    scores = [F.col(c) for c in scoring.SCORE_COLUMNS]
    from moodmill.functions.votes import majority_vote

    return rated.select(
        "post_id", majority_vote(scores).alias("ratings"), F.col("ratings").alias("anchored")
    )


def track_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active tracks matching the same posts."""
    from moodmill.operators.tracks import track_overlap as _overlap

    inp = Inputs(spark, root)
    return _overlap(inp.posts.select("post_id", "text"), inp.tracks)


def lexicon_match_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of rated posts each lexicon matches, per month of creation."""
    from moodmill.operators.token_reports import lexicon_match_by_month as _by_month

    inp = Inputs(spark, root)
    rated = inp.rated().select("post_id", "ts", "Tweet")
    tokens = tokenize(rated.select("post_id", F.col("Tweet").alias("text")), inp.stopwords)
    return _by_month(rated, scoring.match_lexicons(tokens, inp.lexicon_lookup))
