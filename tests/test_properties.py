"""Ratings do not depend on how the input is partitioned or ordered, every
kept post gets one rating, and per-lexicon counts add up."""

import pytest
from pyspark.sql import functions as F

from moodmill.operators.reports import compare_lexicons
from moodmill.operators.scoring import rate_posts
from moodmill.plans.inputs import Inputs


@pytest.mark.parametrize("parts", [1, 5, 17])
def test_partitioning_and_order_do_not_matter(spark, odd, parts):
    inp = Inputs(spark, odd)
    base = {tuple(r) for r in inp.rated().collect()}
    shuffled = inp.posts.repartition(parts).orderBy(F.rand(parts))
    again = {tuple(r) for r in rate_posts(shuffled, inp.lexicon_lookup, inp.stopwords, inp.tracks).collect()}
    assert again == base


def test_one_rating_per_post_and_counts_add_up(spark, odd):
    inp = Inputs(spark, odd)
    rated = inp.rated()
    n = rated.count()
    assert rated.select("post_id").distinct().count() == n
    assert rated.where(F.col("ratings").isNull() | ~F.col("ratings").isin(-1.0, 0.0, 1.0)).count() == 0
    for r in compare_lexicons(rated).collect():
        assert r.positive + r.negative + r.neutral == n
