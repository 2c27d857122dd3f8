"""Where sentiment comes from and where it goes: reposts, venues, negation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.phases import in_intervals, match_spans
from moodmill.operators.reports import lexicon_names, ratio, sentiment_counts, zero_fill

# A repost starts with this, once for every hand it went through; \G goes on where the last match ended.
REPOST_PREFIX = r"\GRT @[^ ]*: "
NEGATIONS = ("no", "not", "never")
NEGATED_ENDINGS = ("n't", "n’t")


def repost_amplification(rated: DataFrame, posts: DataFrame) -> DataFrame:
    """Per rated text that reposts copy: its rating, the rated posts with it,
    the reposts of it and the accounts behind those.

    ``posts`` has one row per post.  Texts compare exactly, without any
    ``RT @name: `` in front.  Both sides are counted per text before they meet."""
    copied = F.regexp_replace("text", REPOST_PREFIX, "")
    reposts = posts.where(F.col("text").startswith("RT @")).where(copied != F.col("text"))
    reposts = reposts.groupBy(copied.alias("Tweet")).agg(
        F.count("*").alias("reposts"), F.count_distinct("author_id").alias("reposters")
    )
    texts = rated.groupBy("Tweet").agg(F.max("ratings").alias("ratings"), F.count("*").alias("posts"))
    return texts.join(reposts, "Tweet").select("Tweet", "ratings", "posts", "reposts", "reposters")


def place_venue_sentiment(rated: DataFrame, places: DataFrame, phases: DataFrame) -> DataFrame:
    """Per match, sentiment at each venue, elsewhere and without coordinates.

    ``places`` has the ``place`` of every rated post; two or more at exactly the
    same coordinates make a venue.  Posts are counted per place first, so the
    many without coordinates are one row when venues are looked up."""
    names = ["posts", "positive", "negative", "neutral"]
    inside = in_intervals(rated.select("place", "ts", "ratings"), match_spans(phases), ["match_id"])
    counts = inside.groupBy("match_id", "place").agg(F.count("*").alias("posts"), *sentiment_counts())
    shared = places.groupBy("place").agg((F.count("*") > 1).alias("shared"))
    venue = F.when(F.col("shared") | (F.col("place") == "NONE"), F.col("place")).otherwise("ELSEWHERE")
    out = counts.join(shared, "place").groupBy("match_id", venue.alias("place")).agg(*(F.sum(c).alias(c) for c in names))
    return out.withColumn("net", ratio(F.col("positive") - F.col("negative"), F.col("posts")))


def negated_tokens(tokens: DataFrame) -> DataFrame:
    """Adds ``negated``: whether the post's token before is a negation word."""
    before = F.lag("term").over(Window.partitionBy("post_id").orderBy("pos"))
    negates = before.isin(*NEGATIONS)
    for ending in NEGATED_ENDINGS:
        negates = negates | before.endswith(ending)
    return tokens.withColumn("negated", F.coalesce(negates, F.lit(False)))


def negation_flip_rate(rated: DataFrame, tokens: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Per lexicon, how many posts have a negated token of it, and how many
    scores would change sign if those tokens counted the other way round."""
    matches = negated_tokens(tokens).join(lexicons, "term")
    sums = matches.groupBy("post_id", "lexicon").agg(
        F.sum("score").alias("score"),
        F.sum(F.when(F.col("negated"), F.col("score")).otherwise(0)).alias("turned"),
        F.max("negated").alias("negated"),
    )
    flips = F.signum("score") != F.signum(F.col("score") - 2 * F.col("turned"))
    counts = sums.where("negated").groupBy("lexicon").agg(
        F.count("*").alias("negated_posts"), F.count_if(flips).alias("flipped_posts")
    )
    names = lexicon_names(rated.sparkSession).withColumn("posts", rated.agg(F.count("*")).scalar())
    out = zero_fill(names, counts, ["lexicon"], ["negated_posts", "flipped_posts"])
    return out.select(
        "lexicon", "posts", "negated_posts", "flipped_posts",
        ratio(F.col("negated_posts"), F.col("posts")).alias("negated_share"),
        ratio(F.col("flipped_posts"), F.col("posts")).alias("flipped_share"),
    )
