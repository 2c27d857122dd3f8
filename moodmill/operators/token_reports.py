"""Reports over scoring tokens and lexicon matches of rated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.numbers import SCORE_TYPE
from moodmill.operators.lexicons import LEXICONS
from moodmill.operators.reports import lexicon_names, rank_top, ratio, zero_fill


def lexicon_coverage(rated: DataFrame, tokens: DataFrame, matches: DataFrame) -> DataFrame:
    """Per lexicon: token rows and posts of rated posts, and how many it matches.

    ``tokens`` and ``matches`` must be restricted to the rated posts."""
    spark = rated.sparkSession
    n_tokens = tokens.agg(F.count(F.lit(1))).scalar()
    n_posts = rated.agg(F.count(F.lit(1))).scalar()
    per_lex = matches.groupBy("lexicon").agg(
        F.count(F.lit(1)).alias("matched_tokens"), F.count_distinct("post_id").alias("matched_posts")
    )
    out = zero_fill(F.broadcast(lexicon_names(spark)), per_lex, ["lexicon"], ["matched_tokens", "matched_posts"])
    out = out.withColumn("tokens", n_tokens).withColumn("posts", n_posts)
    return out.select(
        "lexicon",
        "tokens",
        "matched_tokens",
        "posts",
        "matched_posts",
        ratio(F.col("matched_tokens"), F.col("tokens")).alias("token_share"),
        ratio(F.col("matched_posts"), F.col("posts")).alias("post_share"),
    )


def unmatched_frequent_tokens(tokens: DataFrame, lexicons: DataFrame, k: int = 100) -> DataFrame:
    terms = lexicons.select("term").distinct()
    un = tokens.join(terms, "term", "left_anti")
    g = un.groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("post_id").alias("posts")
    )
    return rank_top(g, [], [F.desc("occurrences"), F.asc("term")], k).select("rank", "term", "occurrences", "posts")


def top_terms_by_lexicon(matches: DataFrame, k: int = 20) -> DataFrame:
    """``matches`` are those of counted terms, one row per post, lexicon and term."""
    g = matches.groupBy("lexicon", "term").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
        F.first("score").alias("score"),
    )
    return rank_top(g, ["lexicon"], [F.desc("occurrences"), F.asc("term")], k).select(
        "lexicon", "rank", "term", "occurrences", "posts", F.col("score").cast(SCORE_TYPE).alias("score")
    )


def term_contributions(intensity: DataFrame, k: int = 20) -> DataFrame:
    totals = intensity.groupBy("lexicon", "term").agg(F.sum("intensity").cast(SCORE_TYPE).alias("total"))
    # Both sides in one ranking, so that the posts are rated and split into words once.
    side = F.when(F.col("total") > 0, "positive").when(F.col("total") < 0, "negative")
    sides = totals.withColumn("side", side).where(F.col("side").isNotNull())
    top = rank_top(sides, ["lexicon", "side"], [F.desc(F.abs("total")), F.asc("term")], k)
    return top.select("lexicon", "side", "rank", "term", "total")


def heavy_hitters(tokens: DataFrame, support: float = 0.001, buckets: int = 1 << 20) -> DataFrame:
    """Tokens holding at least ``support`` of all token rows, with their counts.

    Memory is bounded whatever the vocabulary: tokens are first counted by a
    fixed number of hash buckets.  A frequent token makes its bucket frequent,
    and at most ``1 / support`` buckets can be, so only the tokens of those are
    counted one by one.  The counts given are exact."""
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket")
    sizes = tokens.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    least = sizes.agg(F.sum("n")).scalar() * support
    frequent = sizes.where(F.col("n") >= least).select("bucket")
    candidates = tokens.select("term", bucket).join(F.broadcast(frequent), "bucket", "left_semi")
    counts = candidates.groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= least)


def lexicon_match_by_month(rated: DataFrame, matches: DataFrame) -> DataFrame:
    """Per UTC month of creation and lexicon: rated posts, posts with at least
    one token found in the lexicon, and their share; every lexicon appears for
    every month with rated posts."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")), "month")
    months = rated.select("post_id", month.alias("month"))
    per_month = months.groupBy("month").agg(F.count(F.lit(1)).alias("posts"))
    hit = matches.select("post_id", "lexicon").distinct().join(months, "post_id")
    counts = hit.groupBy("month", "lexicon").agg(F.count(F.lit(1)).alias("matched_posts"))
    grid = per_month.withColumn("lexicon", F.explode(F.array(*[F.lit(n) for n in LEXICONS])))
    out = grid.join(counts, ["month", "lexicon"], "left").select(
        "month", "lexicon", "posts", F.coalesce("matched_posts", F.lit(0)).cast("bigint").alias("matched_posts")
    )
    return out.withColumn("share", ratio(F.col("matched_posts"), F.col("posts")))
