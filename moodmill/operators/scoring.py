"""Scoring: look tokens up in the lexicons, sum per post, and vote.

Plan shape, chosen for large inputs:

* Kept rows are de-duplicated by ``post_id``: the one shuffle of full post
  rows.  Copies collapse map-side first, so a hot group of copies never lands
  whole in one task.
* Tokens are exploded from the delivered rows, stopwords removed by a
  broadcast anti-join and looked up with one join against the union of all
  lexicons.  The scores of each delivered row are summed map-side, so a task
  holds and sends one row of sums for it, however many tokens match; then one
  of a post's copies counts.  Both sides end hash-partitioned by ``post_id``,
  so joining the sums back to the posts shuffles nothing more.
* The lexicon side is broadcast only when it is proven small (a row count
  against a bound); beyond that the lookup is a shuffle join, and adaptive
  execution splits hot tokens (skew join).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.numbers import SCORE_TYPE
from moodmill.functions.votes import anchored_vote, majority_vote
from moodmill.operators.lexicons import ANCHOR, LEXICONS
from moodmill.operators.posts import dedupe_posts, drop_reposts, drop_unusable, filter_language, spread, with_place
from moodmill.operators.tokens import tokenize
from moodmill.operators.tracks import filter_keywords

# Largest lexicon table (rows) that is broadcast to every task.
BROADCAST_LEXICON_ROWS = 2_000_000
# Largest choice of posts (ids) that is.
BROADCAST_POSTS = 2_000_000

SCORE_COLUMNS = tuple(f"{name}_score" for name in LEXICONS)


def lexicon_side(lexicons: DataFrame, max_rows: int = BROADCAST_LEXICON_ROWS, bound: int | None = None) -> DataFrame:
    """The lexicon table prepared for the token lookup.

    It is broadcast when its size is proven within ``max_rows``: ``bound`` is
    an upper bound on its rows known in advance (such as the number of lines
    of the lexicon files, which Parquet metadata gives without a scan);
    without one the built table is cached and counted.  Beyond the limit the
    lookup is left to a shuffle join."""
    if bound is not None and bound <= max_rows:
        return F.broadcast(lexicons)
    lex = lexicons.persist(StorageLevel.MEMORY_AND_DISK)
    if lex.count() <= max_rows:
        return F.broadcast(lex)
    return lex


def match_lexicons(tokens: DataFrame, lexicons: DataFrame) -> DataFrame:
    """One row per (token row, lexicon) whose lexicon holds a term equal to the token.

    Tokens of :func:`moodmill.operators.tokens.count_terms` keep their number ``n``
    in place of a position.
    Tokens that tell apart the copies of a post (``copy``) keep that.
    Tokens with a time ``at`` match the scores in force then; ``lexicons`` is a
    table of :mod:`moodmill.operators.lexicon_history`."""
    matches = tokens.join(lexicons, "term", "inner")
    if "at" in tokens.columns:
        begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("at"))
        matches = matches.where(begun & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    kept = ["copy"] if "copy" in tokens.columns else []
    return matches.select("post_id", *kept, "n" if "n" in tokens.columns else "pos", "term", "lexicon", "score")


def score_sums(matches: DataFrame, lexicon_names=LEXICONS) -> DataFrame:
    """Per post, the sum of matched scores of each lexicon (only posts with a match).

    ``matches`` may hold copies of a post (redeliveries) that ``copy`` tells
    apart; one of them counts."""
    sums = [
        F.sum(F.when(F.col("lexicon") == name, F.col("score"))).alias(f"{name}_score")
        for name in lexicon_names
    ]
    if "copy" not in matches.columns:
        return matches.groupBy("post_id").agg(*sums)
    each = matches.groupBy("post_id", "copy").agg(*sums)
    return each.groupBy("post_id").agg(*[F.first(f"{name}_score").alias(f"{name}_score") for name in lexicon_names])


def score_posts(posts: DataFrame, tokens_matches: DataFrame, lexicon_names=LEXICONS) -> DataFrame:
    """Add one exact decimal score per lexicon; no match scores 0."""
    sums = score_sums(tokens_matches, lexicon_names)
    out = posts.join(sums, "post_id", "left")
    for name in lexicon_names:
        c = f"{name}_score"
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(SCORE_TYPE))
    return out


def kept_posts(posts: DataFrame, track_list: list, langs=("en",), repost_prefix="RT") -> DataFrame:
    """Delivered rows that the job rates: text and language present, the
    language tag exactly one of ``langs``, not a repost, and mentioning an
    active track.  Copies are not removed here."""
    p = drop_unusable(posts)
    p = filter_language(p, langs)
    p = drop_reposts(p, repost_prefix)
    if not p.isStreaming:
        p = spread(p)
    return filter_keywords(p, track_list)


def chosen_posts(posts: DataFrame) -> DataFrame:
    """The ids of ``posts``, prepared for ``only`` of :func:`rate_posts`: stored,
    as they are read several times, and broadcast if they are few."""
    ids = posts.select("post_id").distinct().checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_POSTS else ids


def rate_posts(
    posts: DataFrame,
    lexicons: DataFrame,
    stopwords: DataFrame,
    track_list: list,
    rule: str = "anchored",
    langs=("en",),
    at: Column | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """The whole transform: filter, de-duplicate, tokenise, score, vote, place.

    ``lexicons`` should come from :func:`lexicon_side`.  With ``at``, a time for
    each post, it holds scores by time, and those in force then count.  With ``only``, from
    :func:`chosen_posts`, no other posts are rated.  Returns one row per
    kept post: ``post_id, ts, received_ts, author_id, Tweet, <lexicon>_score...,
    ratings, place`` (plus ``lat, lon`` for downstream reports)."""
    delivered = kept_posts(posts, track_list, langs).select(
        "post_id", "ts", "received_ts", "author_id", "text", "lat", "lon"
    )
    if only is not None:
        delivered = delivered.join(only, "post_id", "left_semi")
    kept = dedupe_posts(delivered)
    keys = {"post_id": F.col("post_id"), "copy": F.monotonically_increasing_id()} | ({} if at is None else {"at": at})
    rows = delivered.select("text", *[column.alias(name) for name, column in keys.items()])
    tokens = tokenize(rows, stopwords, keep=tuple(keys))
    matches = match_lexicons(tokens, lexicons)
    scored = score_posts(kept, matches)
    scores = [F.col(c) for c in SCORE_COLUMNS]
    if rule == "anchored":
        rating = anchored_vote(scores, F.col(f"{ANCHOR}_score"))
    elif rule == "majority":
        rating = majority_vote(scores)
    else:
        raise ValueError(f"unknown vote rule {rule!r}")
    return with_place(scored.withColumn("ratings", rating)).withColumnRenamed("text", "Tweet")


RATED_COLUMNS = (
    "post_id",
    "ts",
    "received_ts",
    "Tweet",
    *SCORE_COLUMNS,
    "ratings",
    "place",
)


def word_intensity(matches: DataFrame) -> DataFrame:
    """Each word's total contribution to each post's score in each lexicon.

    ``matches`` are those of counted terms, one row per post, lexicon and term."""
    intensity = (F.col("score") * F.col("n")).cast(SCORE_TYPE).alias("intensity")
    return matches.select("post_id", "lexicon", "term", "n", intensity)
