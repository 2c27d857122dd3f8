"""Jobs over the raw lexicon and stopword files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import lexicons as lx
from moodmill.operators.tokens import read_stopwords as _read_stopwords
from moodmill.plans.inputs import Inputs

# Substring looked up by the term search when the caller gives none.
DEFAULT_TERM_SEARCH = "end"


def build_lexicon_table(spark: SparkSession, root: str) -> DataFrame:
    """All four lexicons as one ``lexicon, term, score`` table."""
    return Inputs(spark, root).lexicons


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stopwords, exactly as written."""
    return _read_stopwords(Inputs(spark, root).table("stopword_lines"))


def term_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment label per emotion and hashtag term from its signed rows."""
    return lx.term_polarity(Inputs(spark, root).lexicon_files)


def find_terms(spark: SparkSession, root: str, s: str = DEFAULT_TERM_SEARCH) -> DataFrame:
    """Lexicon entries whose term contains ``s``."""
    return lx.find_terms(Inputs(spark, root).lexicons, s)


def lexicon_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every dropped lexicon line with its reason."""
    return lx.lexicon_line_audit(Inputs(spark, root).lexicon_files)


def lexicon_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Terms shared by several lexicons and whether their signs agree."""
    return lx.lexicon_overlap(Inputs(spark, root).lexicons)


def lexicon_summary(spark: SparkSession, root: str) -> DataFrame:
    """Entry counts, sign split, phrases and score range per lexicon."""
    return lx.lexicon_summary(Inputs(spark, root).lexicons, spark)


# Reference SQL (DuckDB dialect) over the raw line tables, stating the build
# rules independently of the Spark code; tests compare the jobs with it.
_SIGNED_ROWS_SQL = """
{name}_rows AS (
    SELECT {term} AS term, {label} AS label,
           CAST(round(try_cast(trim(f[3]) AS DECIMAL(38,18)), 6) AS DECIMAL(18,6)) AS v
    FROM (SELECT string_split(line, chr(9)) AS f FROM {name}_lines)
    WHERE len(f) >= 3
),
{name}_signed AS (
    SELECT term,
           CASE WHEN label IN ('anger', 'disgust', 'fear', 'negative', 'sadness') THEN 'negative' ELSE label END AS label,
           CASE WHEN label IN ('anger', 'disgust', 'fear', 'negative', 'sadness') THEN -abs(v) ELSE v END AS v
    FROM {name}_rows
    WHERE v IS NOT NULL {extra}
)"""

LEXICON_CTES_SQL = "WITH " + ",".join(
    [
        _SIGNED_ROWS_SQL.format(name="emotion", term="f[1]", label="f[2]", extra="AND v <> 0"),
        _SIGNED_ROWS_SQL.format(name="hashtag", term="f[2]", label="f[1]", extra=""),
    ]
) + """,
polarity_rows AS (
    SELECT line_no, replace(f[1], '#', '') AS term,
           CAST(round(try_cast(trim(f[2]) AS DECIMAL(38,18)), 6) AS DECIMAL(18,6)) AS v
    FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM polarity_lines)
    WHERE len(f) >= 2
),
affect_rows AS (
    SELECT line_no, f[1] AS term,
           CAST(round(try_cast(trim(f[4]) AS DECIMAL(38,18)), 6) AS DECIMAL(18,6)) AS v
    FROM (SELECT line_no, string_split(line, ',') AS f FROM affect_lines)
    WHERE len(f) >= 4
),
lexicon AS (
    SELECT 'emotion' AS lexicon, term, CAST(sum(v) AS DECIMAL(18,6)) AS score FROM emotion_signed GROUP BY term
    UNION ALL
    SELECT 'hashtag', term, CAST(sum(v) AS DECIMAL(18,6)) FROM hashtag_signed GROUP BY term
    UNION ALL
    SELECT 'polarity', term, CAST(arg_max(v, line_no) AS DECIMAL(18,6)) FROM polarity_rows WHERE v IS NOT NULL GROUP BY term
    UNION ALL
    SELECT 'affect', term, CAST(arg_max(v, line_no) AS DECIMAL(18,6)) FROM affect_rows WHERE v IS NOT NULL GROUP BY term
)
"""

BUILD_LEXICON_TABLE_SQL = LEXICON_CTES_SQL + "SELECT lexicon, term, score FROM lexicon"

LEXICON_SUMMARY_SQL = LEXICON_CTES_SQL + """
SELECT n.lexicon,
       CAST(count(l.term) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE l.score > 0) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE l.score < 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE l.score = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE contains(l.term, ' ')) AS BIGINT) AS phrases,
       min(l.score) AS min_score, max(l.score) AS max_score
FROM (VALUES ('emotion'), ('hashtag'), ('polarity'), ('affect')) n(lexicon)
LEFT JOIN lexicon l ON l.lexicon = n.lexicon
GROUP BY n.lexicon
"""

LEXICON_OVERLAP_SQL = LEXICON_CTES_SQL + """
SELECT term,
       CAST(count(*) AS INTEGER) AS n_lexicons,
       CAST(count(*) FILTER (WHERE score > 0) AS INTEGER) AS positive,
       CAST(count(*) FILTER (WHERE score < 0) AS INTEGER) AS negative,
       CAST(count(*) FILTER (WHERE score = 0) AS INTEGER) AS zero,
       count(*) FILTER (WHERE score > 0) > 0 AND count(*) FILTER (WHERE score < 0) > 0 AS conflict
FROM lexicon GROUP BY term HAVING count(*) >= 2
"""

TERM_POLARITY_SQL = LEXICON_CTES_SQL + """
SELECT lexicon, term, CAST(n AS BIGINT) AS n, CAST(score AS DECIMAL(18,6)) AS score,
       CASE WHEN n = 1 THEN one_label WHEN score < 0 THEN 'negative' ELSE 'positive' END AS sentiment
FROM (
    SELECT 'emotion' AS lexicon, term, count(*) AS n, sum(v) AS score, min(label) AS one_label FROM emotion_signed GROUP BY term
    UNION ALL
    SELECT 'hashtag', term, count(*), sum(v), min(label) FROM hashtag_signed GROUP BY term
)
"""

LEXICON_LINE_AUDIT_SQL = """
WITH parsed AS (
    SELECT 'emotion_lines' AS file, line_no, line, string_split(line, chr(9)) AS f, 3 AS need, 3 AS vi FROM emotion_lines
    UNION ALL SELECT 'hashtag_lines', line_no, line, string_split(line, chr(9)), 3, 3 FROM hashtag_lines
    UNION ALL SELECT 'polarity_lines', line_no, line, string_split(line, chr(9)), 2, 2 FROM polarity_lines
    UNION ALL SELECT 'affect_lines', line_no, line, string_split(line, ','), 4, 4 FROM affect_lines
)
SELECT file, CAST(line_no AS BIGINT) AS line_no, line,
       CASE WHEN len(f) < need THEN 'missing_field' ELSE 'bad_number' END AS reason
FROM parsed
WHERE len(f) < need OR try_cast(trim(f[vi]) AS DECIMAL(38,18)) IS NULL
"""

READ_STOPWORDS_SQL = """
SELECT DISTINCT term FROM (SELECT unnest(string_split(line, ',')) AS term FROM stopword_lines) WHERE term <> ''
"""


def overridden_lexicon_lines(spark: SparkSession, root: str) -> DataFrame:
    """Polarity and affect lines that a later line for the same term overrides."""
    return lx.overridden_lines(Inputs(spark, root).lexicon_files)
