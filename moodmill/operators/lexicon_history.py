"""Lexicons as they were at any time: each score with the time it was in force.

A post is rated with the scores at its own time by one join on the term and the
time, however many versions there are.  So ratings given before an update can be
reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.numbers import SCORE_TYPE
from moodmill.operators.lexicons import LEXICONS, parse_lines, signed_rows, usable
from moodmill.operators.scoring import SCORE_COLUMNS, lexicon_side, rate_posts

SUMMED = ("emotion", "hashtag")  # the others take a term's last line
_LINE_BITS = 40


def _rows(lines: DataFrame, lexicon: str) -> DataFrame:
    """Usable lines as ``line_no, term, value``."""
    if lexicon in SUMMED:
        return signed_rows(lines, lexicon).select("line_no", "term", "value")
    parsed = parse_lines(lines, lexicon)
    return parsed.where(usable(parsed, lexicon)).select("line_no", "term", "value")


def _union(parts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, part in parts.items():
        part = part.select(F.lit(name).alias("lexicon"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def history_of_lines(files: dict) -> DataFrame:
    """``lexicon, term, score, valid_from, valid_to`` from files whose lines have
    a ``valid_from`` each and stay in force.

    ``valid_to`` is the next change of the term's lines, and null for the scores
    in force now.  At any time the entries are those that the lexicon build makes
    of the lines in force by then."""
    parts = {}
    for name in LEXICONS:
        if name not in files:
            continue
        rows = _rows(files[name], name).join(files[name].select("line_no", "valid_from"), "line_no")
        so_far = Window.partitionBy("term").orderBy("valid_from")
        if name in SUMMED:
            changes = rows.groupBy("term", "valid_from").agg(F.sum("value").alias("new"))
            score = F.sum("new").over(so_far)
        else:
            changes = rows.groupBy("term", "valid_from").agg(F.max(F.struct("line_no", "value")).alias("new"))
            score = F.max("new").over(so_far)["value"]
        parts[name] = changes.select(
            "term", score.cast(SCORE_TYPE).alias("score"), "valid_from", F.lead("valid_from").over(so_far).alias("valid_to")
        )
    return _union(parts)


def history_of_versions(versions: DataFrame) -> DataFrame:
    """The same from whole versions of the files: ``version, valid_from, lexicon,
    line_no, line``.  A version is in force until the next one is; the first also
    holds for the time before it."""
    # Versions share line numbers, so each line gets one of its own.
    line_no = F.shiftleft("version", _LINE_BITS) + F.col("line_no")
    version = F.shiftright("line_no", _LINE_BITS).alias("version")
    parts = {}
    for name in LEXICONS:
        lines = versions.where(F.col("lexicon") == name).select(line_no.alias("line_no"), "line")
        score = F.sum("value") if name in SUMMED else F.max_by("value", "line_no")
        parts[name] = _rows(lines, name).groupBy(version, "term").agg(score.cast(SCORE_TYPE).alias("score"))
    order = Window.orderBy(F.asc_nulls_first("valid_from"), "version")  # one row for each version
    times = versions.select("version", "valid_from").distinct()
    times = times.select(
        "version",
        F.when(F.row_number().over(order) > 1, F.col("valid_from")).alias("valid_from"),
        F.lead("valid_from").over(order).alias("valid_to"),
    )
    return _union(parts).join(F.broadcast(times), "version").drop("version")


def rate_at_arrival(posts: DataFrame, files: dict, current: DataFrame, stopwords: DataFrame, track_list: list) -> DataFrame:
    """Each post's scores and rating with the lexicons in force when it arrived,
    beside its rating with the ``current`` ones.

    ``files`` are those of :func:`history_of_lines`.  Posts that came before any
    line was in force have scores and ratings of 0."""
    lexicons = lexicon_side(history_of_lines(files))
    then = rate_posts(posts, lexicons, stopwords, track_list, at=F.col("received_ts"))
    now = rate_posts(posts, current, stopwords, track_list).select("post_id", F.col("ratings").alias("current_ratings"))
    return then.join(now, "post_id").select("post_id", *SCORE_COLUMNS, "ratings", "current_ratings")
