"""Number parsing and sign classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lexicon scores are exact decimals with six places, so sums are exact and a
# net of zero is really zero, whatever the order of addition.
SCORE_TYPE = "decimal(18,6)"


def parse_decimal(c: Column) -> Column:
    """Parse a finite decimal (blanks around it and exponent form allowed),
    rounded half up to six places; null when the text is not a finite number
    or does not fit."""
    return F.round(F.trim(c).try_cast("decimal(38,18)"), 6).try_cast(SCORE_TYPE)


def sign_class(c: Column) -> Column:
    """'positive', 'negative' or 'neutral' by the sign of a number."""
    return F.when(c > 0, "positive").when(c < 0, "negative").otherwise("neutral")
