"""Rating with the polarity lexicon's multi-word phrases.

The scoring tokens are single words, so an entry such as ``not bad`` never
matches.  Here phrases are found in the text's words, and each one found
replaces the scores of the words it covers.  What that changes is the same for
every occurrence of a phrase, so it is worked out once per phrase, and posts
are only looked up by short word sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.numbers import SCORE_TYPE
from moodmill.functions.text import lower_text, split_spaces
from moodmill.functions.votes import anchored_vote
from moodmill.operators.lexicons import ANCHOR
from moodmill.operators.scoring import SCORE_COLUMNS, match_lexicons
from moodmill.operators.tokens import tokenize

PHRASE_LEXICON = "polarity"


def phrase_changes(lexicons: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``term, size, change`` of every phrase: its words, and its own score less
    the scores that its words would give as single tokens.

    A phrase is an entry of two or more words joined by single spaces."""
    entries = lexicons.where(F.col("lexicon") == PHRASE_LEXICON)
    pieces = split_spaces(F.col("term"))
    phrases = entries.where((F.size(pieces) > 1) & ~F.array_contains(pieces, ""))
    words = tokenize(phrases.select(F.col("term").alias("post_id"), F.col("term").alias("text")), stopwords)
    single = match_lexicons(words, entries).groupBy(F.col("post_id").alias("term")).agg(F.sum("score").alias("single"))
    change = F.col("score") - F.coalesce("single", F.lit(0))
    return phrases.join(single, "term", "left").select("term", F.size(pieces).alias("size"), change.cast(SCORE_TYPE).alias("change"))


def word_sequences(posts: DataFrame, sizes: list[int]) -> DataFrame:
    """``post_id, first, last, term``: every run of as many words as ``sizes``
    has, with the places of its first and last word.  Words are the non-empty
    pieces of the lower-cased text."""
    placed = F.transform(split_spaces(lower_text("text")), lambda w, i: F.struct(i.alias("at"), w.alias("w")))
    words = posts.select("post_id", F.filter(placed, lambda x: x["w"] != "").alias("words"))

    def runs(size: int):
        def run(i):
            part = F.slice("words", i + 1, size)
            return F.struct(part[0]["at"].alias("first"), part[size - 1]["at"].alias("last"), F.array_join(part["w"], " ").alias("term"))

        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
        return F.when(F.size("words") >= size, F.transform(starts, run)).otherwise(F.array())

    found = words.select("post_id", F.explode(F.concat(*map(runs, sizes))).alias("run"))
    return found.select("post_id", "run.*")


def taken_phrases(posts: DataFrame, phrases: DataFrame, sizes: list[int]) -> DataFrame:
    """``post_id, phrases, change`` of posts with a phrase: how many are taken,
    and what they change in total.

    From left to right, the longest phrase that starts at a word is taken, and
    the search goes on after its last word.  Copies of a post count once."""
    found = word_sequences(posts, sizes).join(phrases, "term")
    # Sorted by place, the longest first.
    found = found.groupBy("post_id").agg(
        F.array_sort(F.collect_set(F.struct("first", (-F.col("last")).alias("back"), "change"))).alias("found")
    )
    none = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("phrases"), F.lit(0).cast(SCORE_TYPE).alias("change"))

    def take(seen, x):
        more = F.struct(
            (-x["back"]).alias("last"),
            (seen["phrases"] + 1).alias("phrases"),
            (seen["change"] + x["change"]).cast(SCORE_TYPE).alias("change"),
        )
        return F.when(x["first"] > seen["last"], more).otherwise(seen)

    return found.select("post_id", F.aggregate("found", none, take).alias("t")).select("post_id", "t.phrases", "t.change")


def rate_with_phrases(rated: DataFrame, taken: DataFrame) -> DataFrame:
    """The anchored rating with phrases beside the one by words alone."""
    score = f"{PHRASE_LEXICON}_score"
    changed = (F.col(score) + F.coalesce("change", F.lit(0))).cast(SCORE_TYPE)
    both = rated.withColumnRenamed("ratings", "word_ratings").join(taken, "post_id", "left").withColumn(score, changed)
    return both.select(
        "post_id",
        F.coalesce("phrases", F.lit(0)).alias("phrases"),
        score,
        anchored_vote([F.col(c) for c in SCORE_COLUMNS], F.col(f"{ANCHOR}_score")).alias("ratings"),
        "word_ratings",
    )
