"""Human sentiment labels: consensus, agreement, and a lexicon learned from them.

Every per-post step groups by ``post_id``; a post has a handful of labels, so
no group is large.  Agreement between annotators is counted from per-post
label counts rather than by pairing annotators, so nothing quadratic is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.lexicons import LEXICONS
from moodmill.operators.reports import ratio

LABELS = ("positive", "negative", "neutral")
LABEL_VALUES = {"positive": 1.0, "negative": -1.0, "neutral": 0.0}


def kept_labels(labels: DataFrame) -> DataFrame:
    """One label per (post, annotator): trimmed, lower-cased, in the vocabulary,
    the latest by ``labelled_ts`` with ties to the larger ``label_id``."""
    norm = labels.withColumn("label", F.lower(F.trim("label"))).where(F.col("label").isin(list(LABELS)))
    return norm.groupBy("post_id", "annotator_id").agg(
        F.max_by("label", F.struct("labelled_ts", "label_id")).alias("label")
    )


def label_consensus(labels: DataFrame) -> DataFrame:
    """Most frequent kept label per post (null on a tie), with its share of votes."""
    per = kept_labels(labels).groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("post_id")
    per = per.withColumn("votes", F.sum("c").over(w)).withColumn("top", F.max("c").over(w))
    g = per.groupBy("post_id").agg(
        F.first("votes").alias("votes"),
        F.first("top").alias("top"),
        F.count_if(F.col("c") == F.col("top")).alias("n_top"),
        F.max_by("label", "c").alias("best"),
    )
    label = F.when(F.col("n_top") == 1, F.col("best"))
    return g.select(
        "post_id",
        F.col("votes").cast("int").alias("votes"),
        label.alias("label"),
        F.when(label.isNotNull(), F.col("top") / F.col("votes")).alias("agreement"),
    )


def annotator_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: pairs with other annotators of the same posts and how many agree."""
    kept = kept_labels(labels)
    w_post = Window.partitionBy("post_id")
    w_label = Window.partitionBy("post_id", "label")
    k = kept.withColumn("n_post", F.count(F.lit(1)).over(w_post)).withColumn(
        "n_label", F.count(F.lit(1)).over(w_label)
    )
    g = k.groupBy("annotator_id").agg(
        F.sum(F.col("n_post") - 1).alias("pairs"), F.sum(F.col("n_label") - 1).alias("agree")
    )
    return g.select(
        "annotator_id",
        F.col("pairs").cast("bigint").alias("pairs"),
        F.col("agree").cast("bigint").alias("agree"),
        ratio(F.col("agree"), F.col("pairs")).alias("rate"),
    )


def label_value(c) -> F.Column:
    return F.when(c == "positive", 1.0).when(c == "negative", -1.0).when(c == "neutral", 0.0)


def label_agreement(rated: DataFrame, majority: DataFrame, consensus: DataFrame) -> DataFrame:
    """Accuracy of each vote rule and each lexicon alone against consensus labels."""
    lab = consensus.where(F.col("label").isNotNull()).select("post_id", label_value(F.col("label")).alias("truth"))
    j = rated.join(lab, "post_id").join(majority.select("post_id", F.col("ratings").alias("majority")), "post_id")
    preds = [("anchored", F.col("ratings")), ("majority", F.col("majority"))] + [
        (n, F.signum(F.col(f"{n}_score")).cast("double")) for n in LEXICONS
    ]
    long = j.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("method"), (p == F.col("truth")).alias("ok")) for m, p in preds])
        ).alias("r")
    ).select("r.method", "r.ok")
    counts = long.groupBy("method").agg(F.count(F.lit(1)).alias("posts"), F.count_if("ok").alias("correct"))
    spark = rated.sparkSession
    names = spark.createDataFrame([(m,) for m, _ in preds], "method string")
    out = names.join(counts, "method", "left").select(
        "method",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
    )
    return out.withColumn("accuracy", ratio(F.col("correct"), F.col("posts")))


def label_term_scores(terms: DataFrame, consensus: DataFrame, min_posts: int = 5) -> DataFrame:
    """Log-odds polarity of each token among positive versus negative labelled posts.

    score = log2(((pos + 0.5) / (P + 1)) / ((neg + 0.5) / (N + 1))).  ``terms`` has one
    row per post and term."""
    lab = consensus.where(F.col("label").isin("positive", "negative")).select("post_id", "label")
    p_total = lab.agg(F.count_if(F.col("label") == "positive")).scalar()
    n_total = lab.agg(F.count_if(F.col("label") == "negative")).scalar()
    post_terms = terms.select("post_id", "term").join(lab, "post_id")
    g = post_terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("label") == "positive").alias("pos"),
        F.count_if(F.col("label") == "negative").alias("neg"),
    ).where(F.col("n_posts") >= min_posts)
    score = F.log2(((F.col("pos") + 0.5) / (p_total + 1)) / ((F.col("neg") + 0.5) / (n_total + 1)))
    return g.select("term", "pos", "neg", score.alias("score"))
