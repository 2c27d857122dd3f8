"""Lexicon building: parse the four raw file layouts into term scores.

Each raw file arrives as a ``line_no, line`` table.  Lines are split into
fields by position; a line missing a needed field, or whose number field is not
a finite decimal, is unusable and set aside (see :func:`lexicon_line_audit`).

=========  ===========================  ======================  ===========
lexicon    layout                       repeated terms          vote slot
=========  ===========================  ======================  ===========
emotion    TSV term, label, flag        signed values summed    1
hashtag    TSV label, term, score       signed values summed    2 (anchor)
polarity   TSV term, score, ...         highest line_no wins    3
affect     CSV term, _, _, score        highest line_no wins    4
=========  ===========================  ======================  ===========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodmill.functions.numbers import SCORE_TYPE, parse_decimal

# Lexicon names in vote order; the second one anchors the default vote.
LEXICONS = ("emotion", "hashtag", "polarity", "affect")
ANCHOR = "hashtag"

# Emotion labels whose values count against a term.
NEGATIVE_EMOTIONS = ("anger", "disgust", "fear", "negative", "sadness")

# Per layout: field separator, fields needed, and the positions (0-based) of
# term, label and number.  A missing label position means the layout has none.
LAYOUTS = {
    "emotion": {"sep": "\t", "needed": 3, "term": 0, "label": 1, "value": 2},
    "hashtag": {"sep": "\t", "needed": 3, "term": 1, "label": 0, "value": 2},
    "polarity": {"sep": "\t", "needed": 2, "term": 0, "label": None, "value": 1},
    "affect": {"sep": ",", "needed": 4, "term": 0, "label": None, "value": 3},
}

FILE_TABLES = {
    "emotion": "emotion_lines",
    "hashtag": "hashtag_lines",
    "polarity": "polarity_lines",
    "affect": "affect_lines",
}


def parse_lines(lines: DataFrame, lexicon: str) -> DataFrame:
    """Split raw lines by the lexicon's layout.

    Returns ``line_no, line, n_fields, term, label, value`` where ``value`` is
    null when the number field is missing or not a finite decimal."""
    lay = LAYOUTS[lexicon]
    fields = F.split(F.col("line"), lay["sep"], -1)
    term = F.get(fields, lay["term"])
    if lexicon == "polarity":
        term = F.translate(term, "#", "")
    label = F.get(fields, lay["label"]) if lay["label"] is not None else F.lit(None).cast("string")
    return lines.select(
        "line_no",
        "line",
        F.size(fields).alias("n_fields"),
        term.alias("term"),
        label.alias("label"),
        parse_decimal(F.get(fields, lay["value"])).alias("value"),
    )


def usable(parsed: DataFrame, lexicon: str) -> Column:
    return (F.col("n_fields") >= LAYOUTS[lexicon]["needed"]) & F.col("value").isNotNull()


def sign_emotions(rows: DataFrame, negative=NEGATIVE_EMOTIONS) -> DataFrame:
    """Relabel negative emotions ``negative`` and make their values -|value|."""
    neg = F.col("label").isin(list(negative))
    return rows.withColumn("value", F.when(neg, -F.abs("value")).otherwise(F.col("value"))).withColumn(
        "label", F.when(neg, F.lit("negative")).otherwise(F.col("label"))
    )


def signed_rows(lines: DataFrame, lexicon: str, negative=NEGATIVE_EMOTIONS) -> DataFrame:
    """Usable rows of an emotion or hashtag file, signed: ``term, label, value``.

    Emotion rows whose flag is 0 carry no association and are left out."""
    parsed = parse_lines(lines, lexicon)
    rows = parsed.where(usable(parsed, lexicon))
    if lexicon == "emotion":
        rows = rows.where(F.col("value") != 0)
    return sign_emotions(rows.select("line_no", "term", "label", "value"), negative)


def net_term_scores(rows: DataFrame) -> DataFrame:
    """Sum signed values per term; a net of zero stays in the lexicon."""
    return rows.groupBy("term").agg(F.sum("value").cast(SCORE_TYPE).alias("score"))


def last_score_wins(rows: DataFrame, order: str = "line_no") -> DataFrame:
    """One score per term: the one on the term's latest line."""
    return rows.groupBy("term").agg(F.max_by("value", order).cast(SCORE_TYPE).alias("score"))


def build_lexicon(lines: DataFrame, lexicon: str, negative=NEGATIVE_EMOTIONS) -> DataFrame:
    """Build one lexicon's ``term, score`` from its raw lines."""
    if lexicon in ("emotion", "hashtag"):
        return net_term_scores(signed_rows(lines, lexicon, negative))
    parsed = parse_lines(lines, lexicon)
    return last_score_wins(parsed.where(usable(parsed, lexicon)))


def build_lexicon_table(files: dict, negative=NEGATIVE_EMOTIONS) -> DataFrame:
    """Build all lexicons into one ``lexicon, term, score`` table.

    ``files`` maps each lexicon name to its raw ``line_no, line`` table.  The
    result is unique on ``(lexicon, term)``; terms are kept exactly as written."""
    out = None
    for name in LEXICONS:
        if name not in files:
            continue
        part = build_lexicon(files[name], name, negative).select(
            F.lit(name).alias("lexicon"), "term", "score"
        )
        out = part if out is None else out.unionByName(part)
    return out


def lexicon_line_audit(files: dict) -> DataFrame:
    """Every raw line the build drops, with ``missing_field`` or ``bad_number``."""
    out = None
    for name in LEXICONS:
        if name not in files:
            continue
        parsed = parse_lines(files[name], name)
        needed = LAYOUTS[name]["needed"]
        part = parsed.where(~usable(parsed, name)).select(
            F.lit(FILE_TABLES[name]).alias("file"),
            F.col("line_no").cast("bigint").alias("line_no"),
            "line",
            F.when(F.col("n_fields") < needed, "missing_field").otherwise("bad_number").alias("reason"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def first_fault(files: dict) -> Row | None:
    """The first unusable line, if any.  The affect file starts with a header,
    which is no fault."""
    faults = lexicon_line_audit(files).where("not (file = 'affect_lines' and line_no = 1)")
    return faults.orderBy("file", "line_no").first()


def term_polarity(files: dict, negative=NEGATIVE_EMOTIONS) -> DataFrame:
    """Label each emotion and hashtag term from its signed rows.

    A term with one row keeps that row's (relabelled) emotion; otherwise it is
    ``negative`` when its net is below zero and ``positive`` otherwise."""
    out = None
    for name in ("emotion", "hashtag"):
        if name not in files:
            continue
        rows = signed_rows(files[name], name, negative)
        part = rows.groupBy("term").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("value").cast(SCORE_TYPE).alias("score"),
            F.min("label").alias("one_label"),
        )
        part = part.select(
            F.lit(name).alias("lexicon"),
            "term",
            "n",
            "score",
            F.when(F.col("n") == 1, F.col("one_label"))
            .when(F.col("score") < 0, "negative")
            .otherwise("positive")
            .alias("sentiment"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def find_terms(lexicons: DataFrame, s: str) -> DataFrame:
    """Entries whose term contains ``s`` exactly (case-sensitive)."""
    if not s:
        raise ValueError("the substring to look up must not be empty")
    return lexicons.where(F.col("term").contains(F.lit(s)))


def lexicon_overlap(lexicons: DataFrame) -> DataFrame:
    """Terms held by two or more lexicons, with how their signs agree."""
    g = lexicons.groupBy("term").agg(
        F.count(F.lit(1)).cast("int").alias("n_lexicons"),
        F.count_if(F.col("score") > 0).cast("int").alias("positive"),
        F.count_if(F.col("score") < 0).cast("int").alias("negative"),
        F.count_if(F.col("score") == 0).cast("int").alias("zero"),
    )
    return g.where(F.col("n_lexicons") >= 2).withColumn(
        "conflict", (F.col("positive") > 0) & (F.col("negative") > 0)
    )


def lexicon_summary(lexicons: DataFrame, spark=None) -> DataFrame:
    """Per lexicon: entries, split by sign, phrase count and score range.

    All four lexicons appear, with zero counts when one is empty."""
    spark = spark or lexicons.sparkSession
    names = spark.createDataFrame([(n,) for n in LEXICONS], "lexicon string")
    g = lexicons.groupBy("lexicon").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") < 0).alias("negative"),
        F.count_if(F.col("score") == 0).alias("zero"),
        F.count_if(F.col("term").contains(" ")).alias("phrases"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    out = names.join(g, "lexicon", "left")
    return out.select(
        "lexicon",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("entries", "positive", "negative", "zero", "phrases")],
        F.col("min_score").cast(SCORE_TYPE).alias("min_score"),
        F.col("max_score").cast(SCORE_TYPE).alias("max_score"),
    )


def overridden_lines(files: dict) -> DataFrame:
    """Usable lines of the last-line-wins lexicons (polarity, affect) that a
    later line for the same term overrides, with the line that wins.

    For polarity this includes ``#term`` lines colliding with ``term`` once
    every ``#`` is removed."""
    out = None
    for name in ("polarity", "affect"):
        if name not in files:
            continue
        parsed = parse_lines(files[name], name)
        rows = parsed.where(usable(parsed, name)).select("line_no", "line", "term", "value")
        win = rows.groupBy("term").agg(
            F.max("line_no").alias("winner_line_no"), F.max_by("value", "line_no").alias("winner_score")
        )
        part = rows.join(win, "term").where(F.col("line_no") < F.col("winner_line_no")).select(
            F.lit(name).alias("lexicon"),
            "term",
            F.col("line_no").cast("bigint").alias("line_no"),
            "line",
            F.col("value").cast(SCORE_TYPE).alias("score"),
            F.col("winner_line_no").cast("bigint").alias("winner_line_no"),
            F.col("winner_score").cast(SCORE_TYPE).alias("winner_score"),
        )
        out = part if out is None else out.unionByName(part)
    return out
