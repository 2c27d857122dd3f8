"""Text expressions: case folding, splitting, word runs and place labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token prefixes that mark links, mentions and hashtags; such tokens never score.
NOISE_PREFIXES = ("t.", "http", "@", "#")

# A word is a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def lower_text(c: Column | str) -> Column:
    """Lower-case with the default (locale-free) Unicode full case mapping."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def split_spaces(c: Column) -> Column:
    """Split on the space character only, keeping empty pieces so positions are stable."""
    return F.split(c, " ", -1)


def starts_with_any(c: Column, prefixes) -> Column:
    """True when the string starts with any of the prefixes."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def counted(items: Column) -> Column:
    """The different strings of an array, each as ``term`` with its number ``n``.

    Equal strings stand side by side once sorted, so this is linear after the sort."""

    def runs(s: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(s) - 1)
        first = F.filter(at, lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        each = lambda f: F.transform(
            f, lambda i, k: F.struct(F.get(s, i).alias("term"), (F.coalesce(F.get(f, k + 1), F.size(s)) - i).cast("bigint").alias("n"))
        )
        return F.transform(F.array(first), each)[0]

    # Arrays of one element give the sorted strings and the places a name, so that they are built once.
    return F.flatten(F.transform(F.filter(F.array(F.sort_array(items)), lambda s: F.size(s) > 0), runs))


def words(c: Column) -> Column:
    """The word runs of a string, in order (repeats kept)."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def place_label(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """'lat lon' with each coordinate printed as the shortest round-tripping
    decimal (E-notation below 1e-3), or 'NONE' when a coordinate is missing."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.coalesce(
        F.concat(lat.cast("string"), F.lit(" "), lon.cast("string")), F.lit("NONE")
    )
