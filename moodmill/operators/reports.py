"""Sentiment reports over rated posts and hygiene reports over delivered posts.

Every report is an aggregate.  Group keys are small (hours, days, places,
lexicons), partial aggregation runs before every shuffle, and top-k lists are
ranked with a row-number limit that Spark applies per partition before the
exchange, so no report funnels a large group through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.text import lower_text, split_spaces
from moodmill.functions.time import epoch_window_start, utc_day, utc_hour
from moodmill.operators.lexicons import LEXICONS

SENTIMENTS = ("positive", "negative", "neutral")


def sentiment_counts(col: str | Column = "ratings") -> list:
    """Aggregates counting ratings above, below and equal to zero."""
    c = F.col(col) if isinstance(col, str) else col
    return [
        F.count_if(c > 0).alias("positive"),
        F.count_if(c < 0).alias("negative"),
        F.count_if(c == 0).alias("neutral"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def rank_top(df: DataFrame, partition: list, order: list, k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition by ``order`` with their rank."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    if not partition:
        # A global top-k: take the k rows first (a distributed top-k), then
        # number just those.
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(name) <= k)


# ---------------------------------------------------------------- results


def result_rows(rated: DataFrame) -> DataFrame:
    """The job's result record: ``Tweet, ratings, place``."""
    return rated.select("Tweet", "ratings", "place")


def stream_results(rated: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Results de-duplicated within each epoch-aligned arrival batch.

    Copies of a post are identical, arrival time included, so they fall in
    the same batch and collapse there."""
    return (
        rated.select(
            epoch_window_start("received_ts", width_seconds).alias("batch_start"),
            "Tweet",
            "ratings",
            "place",
        )
        .distinct()
    )


def results_by_account(rated: DataFrame, width_seconds: int = 10) -> DataFrame:
    """The rows of :func:`stream_results`, each with the accounts whose posts
    gave it, so that it can be taken back when all of them withdraw.

    An arrival batch is short, which bounds the accounts of one result."""
    batch = epoch_window_start("received_ts", width_seconds).alias("batch_start")
    accounts = F.collect_set("author_id").alias("accounts")
    return rated.groupBy(batch, "Tweet", "ratings", "place").agg(accounts)


def distinct_results_overall(rated: DataFrame) -> DataFrame:
    """Distinct results over the whole table with how many posts gave each.

    The rated table has one row per post, so counting rows counts posts."""
    return rated.groupBy("Tweet", "ratings", "place").agg(F.count(F.lit(1)).alias("n"))


def distinct_results_daily(rated: DataFrame) -> DataFrame:
    """Distinct results within each UTC arrival day."""
    return rated.select(
        utc_day("received_ts").alias("day"), "Tweet", "ratings", "place"
    ).distinct()


def json_records(results: DataFrame, cols=("Tweet", "ratings", "place")) -> Column:
    """One JSON object per result with keys in the given order."""
    return F.to_json(F.struct(*cols))


def batch_counts(kept_rows: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Kept delivered rows per arrival batch, copies counted again."""
    return kept_rows.groupBy(
        epoch_window_start("received_ts", width_seconds).alias("batch_start")
    ).agg(F.count(F.lit(1)).alias("n"))


def sentiment_share(results: DataFrame) -> DataFrame:
    """Counts of results by sign with percentages to one decimal (half up).

    All three sentiments always appear; percentages are null with no rows."""
    totals = results.agg(*sentiment_counts())
    long = totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("n")) for s in SENTIMENTS]
            )
        ).alias("r"),
        (F.col("positive") + F.col("negative") + F.col("neutral")).alias("total"),
    )
    # Half up to one decimal, in whole numbers: rounding a quotient would round twice.
    pct = F.expr("(r.n * 2000 + total) div nullif(2 * total, 0)") / 10
    return long.select(
        F.col("r.sentiment").alias("sentiment"),
        F.col("r.n").alias("n"),
        F.when(F.col("total") > 0, pct).alias("pct"),
    )


def running_totals(per_key: DataFrame, order_col: str, cols: list, bucket: Column) -> DataFrame:
    """Cumulative sums of ``cols`` in ``order_col`` order, computed in two levels
    so no single task sees the whole series: running sums within each bucket
    (in parallel across buckets), plus the total of all earlier buckets taken
    from a small per-bucket table."""
    keyed = per_key.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.select(
        "_bucket", order_col, *[F.sum(c).over(within).alias(c) for c in cols]
    )
    per_bucket = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    out = local.join(F.broadcast(offsets), "_bucket")
    return out.select(
        order_col, *[(F.col(c) + F.col(f"_off_{c}")).cast("bigint").alias(c) for c in cols]
    )


def running_share(results: DataFrame) -> DataFrame:
    """Cumulative positive, negative and neutral result counts after each batch."""
    per_batch = results.groupBy("batch_start").agg(*sentiment_counts())
    return running_totals(per_batch, "batch_start", list(SENTIMENTS), utc_day("batch_start"))


# ---------------------------------------------------------------- lexicon views


def lexicon_scores_long(rated: DataFrame, keep=("post_id",)) -> DataFrame:
    """One row per (post, lexicon) with that lexicon's score."""
    return rated.select(
        *keep,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("lexicon"), F.col(f"{n}_score").alias("score"))
                    for n in LEXICONS
                ]
            )
        ).alias("s"),
    ).select(*keep, "s.lexicon", "s.score")


def lexicon_names(spark) -> DataFrame:
    return spark.createDataFrame([(n,) for n in LEXICONS], "lexicon string")


def zero_fill(names: DataFrame, counts: DataFrame, keys: list, cols: list) -> DataFrame:
    """Left-join counts onto a complete key list, turning missing counts into 0."""
    out = names.join(counts, keys, "left")
    extra = [c for c in names.columns if c not in keys]
    return out.select(*keys, *extra, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def compare_lexicons(rated: DataFrame) -> DataFrame:
    """Per lexicon, how many rated posts it alone calls positive, negative, neutral."""
    long = lexicon_scores_long(rated)
    counts = long.groupBy("lexicon").agg(*sentiment_counts("score"))
    return zero_fill(F.broadcast(lexicon_names(rated.sparkSession)), counts, ["lexicon"], list(SENTIMENTS))


def vote_rule_confusion(pairs: DataFrame) -> DataFrame:
    """Counts of every (anchored, majority) rating pair, the nine pairs always present."""
    spark = pairs.sparkSession
    vals = (-1.0, 0.0, 1.0)
    grid = spark.createDataFrame([(a, m) for a in vals for m in vals], "anchored double, majority double")
    counts = pairs.groupBy("anchored", F.col("ratings").alias("majority")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return zero_fill(F.broadcast(grid), counts, ["anchored", "majority"], ["n"])


def score_quantiles(rated: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each lexicon's post scores (rank error at most n / accuracy)."""
    long = lexicon_scores_long(rated)
    g = long.groupBy("lexicon").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("score").cast("double"), list(qs), accuracy).alias("q"),
    )
    names = F.broadcast(lexicon_names(rated.sparkSession))
    out = names.join(g, "lexicon", "left")
    return out.select(
        "lexicon",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.get(F.col("q"), i).alias(f"q{int(round(q * 100))}") for i, q in enumerate(qs)],
    )


# ---------------------------------------------------------------- time


def sentiment_by_hour(rated: DataFrame) -> DataFrame:
    g = rated.groupBy(utc_hour("ts").alias("hour")).agg(*sentiment_counts())
    return g.withColumn("total", F.col("positive") + F.col("negative") + F.col("neutral"))


def daily_sentiment_change(rated: DataFrame) -> DataFrame:
    """Net sentiment per UTC day, every day from first to last, and its change."""
    daily = rated.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ratings") > 0).alias("pos"),
        F.count_if(F.col("ratings") < 0).alias("neg"),
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day")
    )
    out = days.join(daily, "day", "left").select(
        "day",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        ratio(F.col("pos") - F.col("neg"), F.col("total")).alias("net"),
    )
    # One row per calendar day: a short series, ordered in one window.
    w = Window.orderBy("day")
    return out.withColumn("change", F.col("net") - F.lag("net").over(w))


def rolling_sentiment_share(rated: DataFrame, width="1 hour", slide="10 minutes") -> DataFrame:
    g = rated.groupBy(F.window("ts", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("ratings") > 0).alias("pos"),
        F.count_if(F.col("ratings") < 0).alias("neg"),
    )
    return g.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
        ratio(F.col("pos"), F.col("posts")).alias("pos_share"),
        ratio(F.col("neg"), F.col("posts")).alias("neg_share"),
    )


def sentiment_spikes(hourly: DataFrame, min_total: int = 20, z_min: float = 2.0) -> DataFrame:
    """Hours whose negative share exceeds the period mean by ``z_min`` population
    standard deviations, among hours with at least ``min_total`` posts."""
    h = hourly.where(F.col("total") >= min_total).withColumn(
        "neg_share", F.col("negative") / F.col("total")
    )
    # Period mean and spread as scalar subqueries: each is one aggregate row.
    m = h.agg(F.avg("neg_share")).scalar()
    sd = h.agg(F.stddev_pop("neg_share")).scalar()
    j = h.where((sd > 0) & (F.col("neg_share") > m + sd * z_min))
    return j.select("hour", "total", "neg_share", ((F.col("neg_share") - m) / sd).alias("z"))


def negative_windows(rated: DataFrame, width_seconds: int = 300, min_posts: int = 30, share: float = 0.5) -> DataFrame:
    """Tumbling windows of creation time that are mostly negative."""
    g = rated.groupBy(epoch_window_start("ts", width_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("ratings") < 0).alias("negative")
    )
    g = g.withColumn("neg_share", F.col("negative") / F.col("posts"))
    return g.where((F.col("posts") >= min_posts) & (F.col("neg_share") >= share))


# ---------------------------------------------------------------- places


def sentiment_by_place(rated: DataFrame) -> DataFrame:
    return rated.groupBy("place").agg(F.count(F.lit(1)).alias("posts"), *sentiment_counts())


def geo_grid_sentiment(rated: DataFrame) -> DataFrame:
    geo = rated.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return geo.groupBy(
        F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("posts"), *sentiment_counts(), F.avg("ratings").alias("mean_rating"))


# ---------------------------------------------------------------- tags and mentions


def pieces(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """Space-separated pieces of the lower-cased text (text must be non-null)."""
    return posts.select(*keep, F.explode(split_spaces(lower_text("text"))).alias("piece"))


def post_hashtags(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """Distinct hashtags per post: pieces starting with '#' longer than one character."""
    p = pieces(posts.where(F.col("text").isNotNull()), keep)
    p = p.where(F.col("piece").startswith("#") & (F.length("piece") > 1))
    return p.select(*keep, F.col("piece").alias("tag")).distinct()


def trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    # One row per (post, tag), so rows count distinct posts.
    tags = post_hashtags(posts, keep=("post_id", "ts"))
    g = tags.groupBy(utc_day("ts").alias("day"), "tag").agg(F.count(F.lit(1)).alias("posts"))
    return rank_top(g, ["day"], [F.desc("posts"), F.asc("tag")], k).select("day", "rank", "tag", "posts")


def top_mentions(posts: DataFrame, k: int = 50) -> DataFrame:
    p = pieces(posts.where(F.col("text").isNotNull()))
    p = p.where(F.col("piece").startswith("@") & (F.length("piece") > 1))
    handle = F.when(F.col("piece").endswith(":"), F.left("piece", F.length("piece") - 1)).otherwise(F.col("piece"))
    m = p.select("post_id", handle.alias("handle")).distinct()
    g = m.groupBy("handle").agg(F.count(F.lit(1)).alias("posts"))
    return rank_top(g, [], [F.desc("posts"), F.asc("handle")], k).select("rank", "handle", "posts")


def hashtag_sentiment(rated: DataFrame, min_posts: int = 5) -> DataFrame:
    tags = post_hashtags(rated.select("post_id", F.col("Tweet").alias("text")))
    j = tags.join(rated.select("post_id", "ratings"), "post_id")
    g = j.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), *sentiment_counts())
    return g.where(F.col("posts") >= min_posts)


# ---------------------------------------------------------------- delivered stream hygiene


def language_mix(posts: DataFrame) -> DataFrame:
    blank = F.col("text").isNull() | F.col("text").rlike(r"(?U)^\s*$")
    return posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("text").startswith("RT")).alias("reposts"),
        F.count_if(blank).alias("no_text"),
    )


def late_post_report(posts: DataFrame) -> DataFrame:
    lag = (F.unix_micros("received_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    p = posts.select(utc_day("ts").alias("day"), lag.alias("lag"))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lag") > 60).alias("late_1m"),
        F.count_if(F.col("lag") > 3600).alias("late_1h"),
        F.count_if(F.col("lag") > 86400).alias("late_1d"),
        F.max("lag").alias("max_lag_s"),
    )


def redelivery_report(rows: DataFrame) -> DataFrame:
    g = rows.groupBy(utc_day("received_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("post_id").alias("distinct_posts")
    )
    return g.withColumn("extra_copies", F.col("rows") - F.col("distinct_posts"))


def repost_share_by_hour(posts: DataFrame) -> DataFrame:
    g = posts.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("text").startswith("RT")).alias("reposts"),
        F.count_if(F.col("lang").isNull() | (F.col("lang") != "en")).alias("non_english"),
    )
    return g.withColumn("repost_share", F.col("reposts") / F.col("posts"))


def repeated_texts(posts: DataFrame, k: int = 50, min_posts: int = 2) -> DataFrame:
    g = posts.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.min("ts").alias("first_ts"),
    )
    g = g.where(F.col("posts") >= min_posts)
    return rank_top(g, [], [F.desc("posts"), F.asc("text")], k).select(
        "rank", "text", "posts", "authors", "first_ts"
    )


def distinct_authors_by_hour(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct posts and HyperLogLog++ distinct authors per UTC hour.

    Copies of a post are identical and go first, so each hour needs one sketch."""
    posts = rows.select("post_id", "ts", "author_id").distinct().where("post_id is not null")
    return posts.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_est"),
    )


def author_sentiment(rated: DataFrame) -> DataFrame:
    return rated.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *sentiment_counts(),
        F.count_distinct("Tweet").alias("distinct_texts"),
    )
