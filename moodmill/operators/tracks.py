"""Tracked phrases: which posts mention which active track.

Rules: phrase and text are lower-cased with the locale-free Unicode mapping
(no accent folding).  ``words`` tracks need every word of the phrase among the
words of the text, in any order; ``phrase`` tracks need the lower-cased phrase
as a substring.  A phrase without words never matches in ``words`` mode.

Tracks are a configuration list, so they are read once.  A short list goes into
the plan as literals: each post is tested against every track inside the scan's
generated code, with no join and no shuffle.

A long list is indexed.  Each track is found by one key that any matching text
holds: a word of it, or four characters in a row of a phrase, whichever the
fewest other tracks have.  A post looks its own keys up, and only the tracks that
these bring are tested.  So the cost hardly depends on the number of tracks.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import lower_text, words

# Tracks tested per generated expression; longer lists are indexed.
TRACK_CHUNK = 200
GRAM = 4


def active_tracks(tracks: DataFrame) -> list:
    """The active tracks as ``(track_id, mode, lowered phrase, distinct words)``.

    Lowering and word splitting run in Spark, with the same expressions as the
    text side."""
    rows = (
        tracks.where(F.col("active"))
        .select(
            "track_id",
            "mode",
            lower_text("phrase").alias("lp"),
            F.array_distinct(words(lower_text("phrase"))).alias("w"),
        )
        .orderBy("track_id")
        .collect()
    )
    return [(r.track_id, r.mode, r.lp, list(r.w)) for r in rows]


def _condition(mode: str, lp: str, w: list, ltext: Column, twords: Column) -> Column:
    if mode == "words":
        if not w:
            return F.lit(False)
        return F.size(F.array_except(F.array(*[F.lit(x) for x in w]), twords)) == 0
    if mode == "phrase":
        return ltext.contains(F.lit(lp))
    raise ValueError(f"unknown track mode {mode!r}")


def matched_track_ids(track_list: list, text: Column) -> Column:
    """Array of the ids of tracks whose rule matches ``text`` (null text: none).

    The lowered text and its words are computed once per row and bound to a
    lambda, so every track tests the same values."""
    empty = F.array().cast("array<bigint>")
    if not track_list:
        return empty

    def body(s):
        chunks = []
        for i in range(0, len(track_list), TRACK_CHUNK):
            part = track_list[i : i + TRACK_CHUNK]
            arr = F.array(
                *[F.when(_condition(m, lp, w, s["lt"], s["tw"]), F.lit(tid)) for tid, m, lp, w in part]
            )
            chunks.append(F.filter(arr, lambda x: x.isNotNull()))
        return chunks[0] if len(chunks) == 1 else F.concat(*chunks)

    lt = lower_text(text)
    bound = F.array(F.struct(lt.alias("lt"), words(lt).alias("tw")))
    ids = F.get(F.transform(bound, body), 0).cast("array<bigint>")
    return F.when(text.isNotNull(), ids).otherwise(empty)


def with_tracks(posts: DataFrame, track_list: list, col: str = "track_ids") -> DataFrame:
    return posts.withColumn(col, matched_track_ids(track_list, F.col("text")))


def _grams(s: str) -> set:
    return {s[i : i + GRAM] for i in range(len(s) - GRAM + 1)}


def track_keys(track_list: list) -> dict:
    """For each track's id, the key that finds it.  Phrases too short for one,
    and tracks that match nothing, have none."""
    held = {tid: {f"w{x}" for x in w} if mode == "words" else {f"g{x}" for x in _grams(lp)} for tid, mode, lp, w in track_list}
    tracks_of = Counter(key for keys in held.values() for key in keys)
    return {tid: min(keys, key=lambda key: (tracks_of[key], key)) for tid, keys in held.items() if keys}


def _text_keys(text: Column, grams: bool) -> Column:
    """The keys that a text holds."""

    def of(s: Column) -> Column:
        own = F.transform(words(s), lambda w: F.concat(F.lit("w"), w))
        if grams:
            starts = F.sequence(F.lit(1), F.greatest(F.char_length(s) - (GRAM - 1), F.lit(1)))
            own = F.concat(own, F.transform(starts, lambda i: F.concat(F.lit("g"), F.substring(s, i, F.lit(GRAM)))))
        return F.array_distinct(own)

    return F.transform(F.array(lower_text(text)), of)[0]


class TrackIndex:
    """Looks up the tracks of a long list that each post mentions."""

    def __init__(self, track_list: list):
        self.keys = track_keys(track_list)
        self.grams = any(key[0] == "g" for key in self.keys.values())
        self.indexed = [(self.keys[tid], tid, mode, lp, w) for tid, mode, lp, w in track_list if tid in self.keys]
        self.short = [track for track in track_list if track[1] == "phrase" and track[0] not in self.keys]

    def candidates(self, posts: DataFrame) -> DataFrame:
        """Posts that hold the key of any track: all that match, and some more."""
        held = F.exists(_text_keys(F.col("text"), self.grams), lambda key: key.isin(sorted({*self.keys.values()})))
        return posts.where(held | (F.size(matched_track_ids(self.short, F.col("text"))) > 0))

    def matches(self, posts: DataFrame) -> DataFrame:
        """``post_id, track_id``; copies of a post repeat their rows."""
        spark = posts.sparkSession
        tracks = spark.createDataFrame(self.indexed, "key string, track_id bigint, mode string, lp string, w array<string>")
        own = posts.select("post_id", "text", F.explode(_text_keys(F.col("text"), self.grams)).alias("key"))
        found = own.join(F.broadcast(tracks), "key")  # the list is in the driver's memory as it is
        text = lower_text("text")
        all_words = F.size(F.array_except("w", words(text))) == 0
        found = found.where(F.when(F.col("mode") == "words", all_words).otherwise(F.contains(text, F.col("lp"))))
        short = posts.select("post_id", F.explode(matched_track_ids(self.short, F.col("text"))).alias("track_id"))
        return found.select("post_id", "track_id").unionByName(short)


def filter_keywords(posts: DataFrame, track_list: list) -> DataFrame:
    """Keep posts that mention at least one active track.

    On a stream, a long list lets some other posts pass; rating a micro-batch
    filters it again."""
    if len(track_list) <= TRACK_CHUNK:
        return posts.where(F.size(matched_track_ids(track_list, F.col("text"))) > 0)
    index = TrackIndex(track_list)
    return index.candidates(posts) if posts.isStreaming else posts.join(index.matches(posts), "post_id", "left_semi")


def match_tracked_posts(posts: DataFrame, track_list: list) -> DataFrame:
    """One row per (post_id, track_id) where an active track matches the post."""
    posts = posts.where(F.col("text").isNotNull())
    if len(track_list) > TRACK_CHUNK:
        return TrackIndex(track_list).matches(posts).distinct()
    return posts.select("post_id", F.explode(matched_track_ids(track_list, F.col("text"))).alias("track_id")).distinct()


def track_overlap(posts: DataFrame, track_list: list) -> DataFrame:
    """For each pair of active tracks, the distinct posts both match, each
    one's total and the Jaccard overlap; only pairs sharing a post appear.

    A post matches at most the few configured tracks, so the pairs built
    inside one post are bounded by the track list, not by the data."""
    per = posts.where(F.col("text").isNotNull()).select(
        "post_id", F.array_sort(F.array_distinct(matched_track_ids(track_list, F.col("text")))).alias("t")
    ).dropDuplicates(["post_id"])
    per = per.persist()
    totals = per.select(F.explode("t").alias("track_id")).groupBy("track_id").agg(F.count(F.lit(1)).alias("posts"))
    pairs = per.where(F.size("t") >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda x, i: F.transform(
                        F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(1))),
                        lambda y: F.struct(x.alias("a"), y.alias("b")),
                    ),
                )
            )
        ).alias("p")
    ).where(F.col("p.a") < F.col("p.b"))
    both = pairs.groupBy(F.col("p.a").alias("track_a"), F.col("p.b").alias("track_b")).agg(
        F.count(F.lit(1)).alias("posts_both")
    )
    ta = F.broadcast(totals.select(F.col("track_id").alias("track_a"), F.col("posts").alias("posts_a")))
    tb = F.broadcast(totals.select(F.col("track_id").alias("track_b"), F.col("posts").alias("posts_b")))
    out = both.join(ta, "track_a").join(tb, "track_b")
    return out.select(
        "track_a",
        "track_b",
        "posts_both",
        "posts_a",
        "posts_b",
        (F.col("posts_both") / (F.col("posts_a") + F.col("posts_b") - F.col("posts_both"))).alias("jaccard"),
    )
