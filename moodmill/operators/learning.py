"""Models learned from human labels with Spark ML.

Both models train on labelled posts whose ``post_id`` is not a multiple of 5
and are judged on the rest.  Both read the post's lexicon scores; the post
classifier also reads its words.  Training runs distributed (Spark ML's
optimisers aggregate gradients over partitions); scoring is a per-row
transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import NOISE_PREFIXES, lower_text, split_spaces, starts_with_any
from moodmill.functions.votes import anchored_vote, majority_vote
from moodmill.operators.lexicons import ANCHOR, LEXICONS


PARTS = 5  # by post_id; part 0 is held out
DOUBT = 10.0  # labelled posts that a word needs before its own shares count half


def holdout(col: str = "post_id", k: int = PARTS):
    return F.pmod(F.col(col), F.lit(k)) == 0


def _label_indexer(train: DataFrame):
    return StringIndexer(inputCol="label", outputCol="y", handleInvalid="error").fit(train)


def vote_features(df: DataFrame) -> tuple:
    """Feature columns computed from the four lexicon scores alone: the scores,
    their signs, the counts of positive and negative scores, and the two
    hand-written votes.  Returns ``(df with features, column names)``."""
    scores = [F.col(f"{n}_score") for n in LEXICONS]
    feats = []
    for n in LEXICONS:
        df = df.withColumn(f"_{n}_x", F.col(f"{n}_score").cast("double")).withColumn(
            f"_{n}_s", F.signum(F.col(f"{n}_score")).cast("double")
        )
        feats += [f"_{n}_x", f"_{n}_s"]
    df = (
        df.withColumn("_npos", sum(F.when(s > 0, 1.0).otherwise(0.0) for s in scores))
        .withColumn("_nneg", sum(F.when(s < 0, 1.0).otherwise(0.0) for s in scores))
        .withColumn("_majority", majority_vote(scores))
        .withColumn("_anchored", anchored_vote(scores, F.col(f"{ANCHOR}_score")))
    )
    return df, feats + ["_npos", "_nneg", "_majority", "_anchored"]


def _fit_label_model(train: DataFrame, feats: list, reg: float = 0.001):
    indexer = _label_indexer(train)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=200, regParam=reg, family="multinomial")
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"), lr]).fit(indexer.transform(train))
    return indexer, model


def learn_vote_weights(rated: DataFrame, consensus: DataFrame) -> DataFrame:
    """Learn to combine the four lexicon scores into a label.

    The features (:func:`vote_features`) let the model fall back on either
    hand-written rule and weigh the lexicons beyond them.  Returns a
    predicted label for every held-out labelled rated post."""
    lab = consensus.where(F.col("label").isNotNull()).select("post_id", "label")
    ex, feats = vote_features(rated.join(lab, "post_id"))
    indexer, model = _fit_label_model(ex.where(~holdout()), feats)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(model.transform(ex.where(holdout()))).select("post_id", "predicted")


def distinct_words(text: str) -> Column:
    """The different scoring tokens of a text, stopwords included."""
    pieces = split_spaces(lower_text(text))
    return F.array_distinct(F.filter(pieces, lambda t: (t != "") & ~starts_with_any(t, NOISE_PREFIXES)))


def label_counts(train: DataFrame, labels: list) -> DataFrame:
    """``term, seen``: how many training posts of each part and label hold a word."""
    rows = train.select(F.pmod("post_id", F.lit(PARTS)).alias("part"), "label", F.explode(distinct_words("text")).alias("term"))
    here = [[(F.col("part") == part) & (F.col("label") == label) for label in labels] for part in range(1, PARTS)]
    return rows.groupBy("term").agg(F.array(*[F.array(*map(F.count_if, row)) for row in here]).alias("seen"))


def word_features(posts: DataFrame, counts: DataFrame, shares: list) -> tuple:
    """For each label, how much the words of a post speak for it: the sum of
    log(share of the label among posts with the word / share among all posts).

    A training post's own part does not count, so that no post is judged by its
    own label.  Returns ``(posts with features, column names)``, one row per
    ``post_id``; unknown words say nothing.  Only ids travel with the words; the
    posts themselves meet the sums at the end."""
    part = F.pmod("post_id", F.lit(PARTS))
    rows = posts.select("post_id", part.alias("part"), F.explode(distinct_words("text")).alias("term")).join(counts, "term")
    seen = [
        sum(F.when(F.col("part") == p, 0).otherwise(F.col("seen")[p - 1][at]) for p in range(1, PARTS))
        for at in range(len(shares))
    ]
    names = [f"_words_{at}" for at in range(len(shares))]
    says = [F.log((n / share + DOUBT) / (sum(seen) + DOUBT)) for n, share in zip(seen, shares, strict=True)]
    sums = rows.groupBy("post_id").agg(*[F.sum(value).alias(name) for name, value in zip(names, says, strict=True)])
    return posts.join(sums, "post_id", "left").fillna(0.0, names), names


def train_post_classifier(labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Train a classifier on labelled posts and rate ``targets`` with it.

    Both inputs carry ``post_id``, ``text`` and the per-lexicon scores of that
    text (``<lexicon>_score``); ``labelled`` also has ``label``.  The features
    are what the words say for each label (:func:`word_features`), the
    dictionary scores and their vote summaries (:func:`vote_features`).
    Returns each target's label and that label's probability."""
    train = labelled.where(~holdout())
    found = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    labels = sorted(found)
    shares = [found[label] / sum(found.values()) for label in labels]
    counts = label_counts(train, labels)

    def features(posts: DataFrame) -> tuple:
        posts, words = word_features(posts, counts, shares)
        posts, votes = vote_features(posts)
        return posts, words + votes

    indexer, model = _fit_label_model(*features(train))
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels).transform(
        model.transform(features(targets)[0])
    )
    prob = F.array_max(vector_to_array("probability"))
    return scored.select("post_id", "predicted", prob.alias("probability"))
