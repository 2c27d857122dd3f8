"""Stopwords and the scoring tokenizer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import NOISE_PREFIXES, counted, lower_text, split_spaces, starts_with_any


def read_stopwords(lines: DataFrame) -> DataFrame:
    """The distinct stopwords of a comma-separated stopword file.

    Pieces are kept exactly as written (no trimming or case folding); empty
    pieces are dropped."""
    pieces = lines.select(F.explode(F.split(F.col("line"), ",", -1)).alias("term"))
    return pieces.where(F.col("term") != "").distinct()


def split_pieces(posts: DataFrame, text: str = "text", keep=("post_id",)) -> DataFrame:
    """Every space-separated piece of the lower-cased text with its 0-based
    position; empty pieces are kept so positions count them."""
    return posts.select(
        *keep, F.posexplode(split_spaces(lower_text(text))).alias("pos", "term")
    )


def drop_noise_tokens(pieces: DataFrame, prefixes=NOISE_PREFIXES) -> DataFrame:
    """Drop empty pieces and links, mentions and hashtags."""
    t = F.col("term")
    return pieces.where((t != "") & ~starts_with_any(t, prefixes))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Anti-join against the stopword set, which is small and fixed, so it is broadcast."""
    return tokens.join(F.broadcast(stopwords.select("term")), "term", "left_anti")


def tokenize(posts: DataFrame, stopwords: DataFrame, prefixes=NOISE_PREFIXES, keep=("post_id",)) -> DataFrame:
    """Scoring tokens ``post_id, pos, term`` of posts (one row per kept piece),
    or with all the columns in ``keep`` instead of ``post_id``.

    The text is lower-cased and split on U+0020 only, so punctuation, tabs and
    newlines stay inside tokens and 'win!' is not 'win'."""
    pieces = split_pieces(posts.where(F.col("text").isNotNull()), keep=keep)
    tokens = remove_stopwords(drop_noise_tokens(pieces, prefixes), stopwords)
    return tokens.select(*keep, F.col("pos").cast("int").alias("pos"), "term")


def count_terms(posts: DataFrame, stopwords: DataFrame, prefixes=NOISE_PREFIXES) -> DataFrame:
    """The different scoring tokens of each post, ``post_id, term, n``: those of
    :func:`tokenize`, each with the number of its places.

    ``posts`` has one row per post.  Tokens are counted inside their row, so no
    task has to hold the words of many posts to group them."""
    pieces = F.filter(split_spaces(lower_text("text")), lambda t: (t != "") & ~starts_with_any(t, prefixes))
    terms = posts.where(F.col("text").isNotNull()).select("post_id", F.inline(counted(pieces)))
    return remove_stopwords(terms, stopwords).select("post_id", "term", "n")
