"""Jobs that put ratings into context: phrases, negation, reposts, venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import phrases, spread_reports
from moodmill.operators.posts import dedupe_posts, with_place
from moodmill.operators.scoring import kept_posts, lexicon_side
from moodmill.operators.tokens import tokenize
from moodmill.plans.inputs import Inputs


def rate_with_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Ratings that count the polarity lexicon's phrases, beside those that don't."""
    inp = Inputs(spark, root)
    changes = phrases.phrase_changes(inp.lexicons, inp.stopwords)
    # A handful of numbers: how many words phrases have.
    sizes = sorted(r.size for r in changes.select("size").distinct().collect()) or [2]
    posts = kept_posts(inp.posts.select("post_id", "text", "lang"), inp.tracks)
    taken = phrases.taken_phrases(posts, lexicon_side(changes, bound=inp.lexicon_lines), sizes)
    return phrases.rate_with_phrases(inp.rated(), taken)


def negation_flip_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often a negation stands before a matched word, and would turn a score."""
    inp = Inputs(spark, root)
    kept = dedupe_posts(kept_posts(inp.posts.select("post_id", "text", "lang"), inp.tracks))
    return spread_reports.negation_flip_rate(kept, tokenize(kept, inp.stopwords), inp.lexicon_lookup)


def repost_amplification(spark: SparkSession, root: str) -> DataFrame:
    """Rated texts that reposts copy, with how far they spread."""
    inp = Inputs(spark, root)
    return spread_reports.repost_amplification(inp.rated(), dedupe_posts(inp.posts.select("post_id", "author_id", "text")))


def place_venue_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each match at venues against that of fans elsewhere."""
    inp = Inputs(spark, root)
    kept = kept_posts(inp.posts.select("post_id", "text", "lang", "lat", "lon"), inp.tracks)
    places = with_place(dedupe_posts(kept.select("post_id", "lat", "lon"))).select("place")
    return spread_reports.place_venue_sentiment(inp.rated(), places, inp.table("match_phases"))
