"""The whole batch job from raw files to stored results, with every row accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.lexicons import FILE_TABLES, build_lexicon_table, first_fault, lexicon_line_audit
from moodmill.operators.posts import unusable
from moodmill.operators.scoring import RATED_COLUMNS, lexicon_side, rate_posts
from moodmill.operators.tokens import read_stopwords
from moodmill.operators.tracks import active_tracks
from moodmill.sources.lines import read_line_file
from moodmill.sources.tables import read_posts


def rate_files(
    spark: SparkSession, text_files: dict[str, str], posts: str, tracks: DataFrame, out: str, strict: bool = False
) -> DataFrame:
    """Build the lexicons from raw text files, rate the delivered posts and
    store everything under ``out``, replacing what an earlier run left there.

    ``text_files`` maps ``emotion_lines``, ``hashtag_lines``,
    ``polarity_lines``, ``affect_lines`` and ``stopword_lines`` to paths.
    Written are ``lexicons``, ``stopwords``, ``rated``, and what was set aside:
    ``unusable_lines`` (with file and line number) and ``unusable_posts``
    (without text or language).  With ``strict``, an unusable line other than
    the affect file's header stops the run before anything is written.

    Returns ``source, rows_in, set_aside, rows_out`` for the six inputs.  The
    counts are those of the stored tables, read from their file footers, so
    they hold even if Spark had to run a part of the job twice."""
    lines = {name: read_line_file(spark, path).select("line_no", "line") for name, path in text_files.items()}
    files = {lexicon: lines[name] for lexicon, name in FILE_TABLES.items()}
    if strict and (fault := first_fault(files)):
        raise ValueError(f"{fault.file}, line {fault.line_no}: {fault.reason}: {fault.line!r}")
    delivered = read_posts(spark, posts)

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    lines_aside = store(lexicon_line_audit(files), "unusable_lines")
    posts_aside = store(delivered.where(unusable()), "unusable_posts")
    lexicons = store(build_lexicon_table(files), "lexicons")
    stopwords = store(read_stopwords(lines["stopword_lines"]), "stopwords")
    side = lexicon_side(lexicons, bound=lexicons.count())
    rated = store(rate_posts(delivered, side, stopwords, active_tracks(tracks)).select(*RATED_COLUMNS), "rated")

    aside = dict(lines_aside.groupBy("file").count().collect())
    entries = dict(lexicons.groupBy("lexicon").count().collect())
    counts = [
        (name, lines[name].count(), aside.get(name, 0), entries.get(lexicon, 0)) for lexicon, name in FILE_TABLES.items()
    ]
    counts += [
        ("stopword_lines", lines["stopword_lines"].count(), 0, stopwords.count()),
        ("posts", delivered.count(), posts_aside.count(), rated.count()),
    ]
    return spark.createDataFrame(counts, "source string, rows_in bigint, set_aside bigint, rows_out bigint")
