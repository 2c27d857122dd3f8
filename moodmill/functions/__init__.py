"""Column expressions shared by the operators."""

from moodmill.functions.text import (
    NOISE_PREFIXES,
    lower_text,
    place_label,
    split_spaces,
    starts_with_any,
    words,
)
from moodmill.functions.numbers import parse_decimal, sign_class
from moodmill.functions.time import utc_day, utc_hour, epoch_window_start
from moodmill.functions.votes import anchored_vote, majority_vote

__all__ = [
    "NOISE_PREFIXES",
    "lower_text",
    "place_label",
    "split_spaces",
    "starts_with_any",
    "words",
    "parse_decimal",
    "sign_class",
    "utc_day",
    "utc_hour",
    "epoch_window_start",
    "anchored_vote",
    "majority_vote",
]
