"""Vote rules that turn per-lexicon scores into one rating of -1, 0 or +1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _positives(scores) -> Column:
    total = F.lit(0)
    for s in scores:
        total = total + F.when(s > 0, 1).otherwise(0)
    return total


def anchored_vote(scores, anchor: Column) -> Column:
    """The anchored vote, the job's default.  Each lexicon votes up when its score is
    positive; otherwise it votes down only when the anchor lexicon's score is
    negative.  With p positive scores among k lexicons the rating is therefore
    sign(2p - k) when the anchor is negative, else 1 if p > 0 and 0 if p = 0."""
    k = len(scores)
    p = _positives(scores)
    return (
        F.when(anchor < 0, F.signum(p * 2 - k))
        .when(p > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def majority_vote(scores) -> Column:
    """Each lexicon votes by the sign of its own score; zeros abstain; a tie is 0."""
    total = F.lit(0)
    for s in scores:
        total = total + F.when(s > 0, 1).when(s < 0, -1).otherwise(0)
    return F.signum(total).cast("double")
