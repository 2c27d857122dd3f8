"""Jobs over human labels: consensus, agreement and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.votes import majority_vote
from moodmill.operators import labels as lb
from moodmill.operators import learning as ml
from moodmill.operators.posts import dedupe_posts
from moodmill.operators.scoring import SCORE_COLUMNS, chosen_posts
from moodmill.operators.tokens import count_terms, tokenize
from moodmill.plans.inputs import Inputs


def label_consensus(spark: SparkSession, root: str) -> DataFrame:
    return lb.label_consensus(Inputs(spark, root).table("post_labels"))


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    return lb.annotator_agreement(Inputs(spark, root).table("post_labels"))


def _rated_and_labelled(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The rated posts that have a consensus label, and the labels.  Few posts have
    one, so the others are not rated; both are read several times, so they are stored."""
    inp = Inputs(spark, root)
    consensus = lb.label_consensus(inp.table("post_labels")).where(F.col("label").isNotNull()).checkpoint()
    return inp.rated(only=chosen_posts(consensus)).checkpoint(), consensus


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    rated, consensus = _rated_and_labelled(spark, root)
    majority = rated.select("post_id", majority_vote([F.col(c) for c in SCORE_COLUMNS]).alias("ratings"))
    return lb.label_agreement(rated, majority, consensus)


def label_term_scores(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    consensus = lb.label_consensus(inp.table("post_labels"))
    labelled = dedupe_posts(inp.posts.select("post_id", "text")).join(consensus, "post_id", "left_semi")
    return lb.label_term_scores(count_terms(labelled, inp.stopwords), consensus)


def learn_vote_weights(spark: SparkSession, root: str) -> DataFrame:
    return ml.learn_vote_weights(*_rated_and_labelled(spark, root))


def train_post_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on every labelled post with text (any language) and rate the kept posts."""
    from moodmill.operators.scoring import match_lexicons, score_posts

    inp = Inputs(spark, root)
    consensus = lb.label_consensus(inp.table("post_labels")).where(F.col("label").isNotNull())
    posts = inp.posts.where(F.col("text").isNotNull()).select("post_id", "text")
    labelled = dedupe_posts(posts.join(consensus.select("post_id", "label"), "post_id"))
    tokens = tokenize(labelled.select("post_id", "text"), inp.stopwords)
    # Training reads the labelled posts several times; they are found among all posts once.
    labelled = score_posts(labelled, match_lexicons(tokens, inp.lexicon_lookup)).checkpoint()
    return ml.train_post_classifier(labelled, inp.rated().withColumnRenamed("Tweet", "text"))


# Reference SQL (DuckDB dialect) for the label jobs; tests compare the jobs with it.
_KEPT_LABELS_SQL = """
kept AS (
    SELECT post_id, annotator_id, arg_max(lab, (labelled_ts, label_id)) AS label
    FROM (SELECT *, lower(trim(label)) AS lab FROM post_labels)
    WHERE lab IN ('positive', 'negative', 'neutral')
    GROUP BY post_id, annotator_id
)"""

LABEL_CONSENSUS_SQL = "WITH" + _KEPT_LABELS_SQL + """,
counts AS (SELECT post_id, label, count(*) AS c FROM kept GROUP BY post_id, label),
per AS (
    SELECT post_id, sum(c) AS votes, max(c) AS top, arg_max(label, c) AS best,
           count(*) FILTER (WHERE c = (SELECT max(c2.c) FROM counts c2 WHERE c2.post_id = counts.post_id)) AS n_top
    FROM counts GROUP BY post_id
)
SELECT post_id, CAST(votes AS INTEGER) AS votes,
       CASE WHEN n_top = 1 THEN best END AS label,
       CASE WHEN n_top = 1 THEN top / votes END AS agreement
FROM per
"""

ANNOTATOR_AGREEMENT_SQL = "WITH" + _KEPT_LABELS_SQL + """,
pairs AS (
    SELECT a.annotator_id, count(b.annotator_id) AS pairs, count(*) FILTER (WHERE a.label = b.label) AS agree
    FROM kept a LEFT JOIN kept b ON a.post_id = b.post_id AND a.annotator_id <> b.annotator_id
    GROUP BY a.annotator_id
)
SELECT annotator_id, CAST(pairs AS BIGINT) AS pairs, CAST(agree AS BIGINT) AS agree,
       CASE WHEN pairs > 0 THEN agree / pairs END AS rate
FROM pairs
"""
