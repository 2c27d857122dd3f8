"""Loading a data set folder and building the shared inputs once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.lexicons import FILE_TABLES, build_lexicon_table
from moodmill.operators.scoring import lexicon_side, rate_posts
from moodmill.operators.tokens import read_stopwords
from moodmill.operators.tracks import active_tracks
from moodmill.sources.lines import read_line_file
from moodmill.sources.tables import read_table


class Inputs:
    """The tables of one data set folder and what every job derives from them.

    Lexicons, stopwords and tracks are built once and reused by every step of
    a job, as the job builds them before it rates anything.  ``text_files``
    maps the names of line tables to raw text files that take their place."""

    def __init__(self, spark: SparkSession, root: str, text_files: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.text_files = text_files or {}

    def table(self, name: str) -> DataFrame:
        if name in self.text_files:
            return read_line_file(self.spark, self.text_files[name])
        return read_table(self.spark, self.root, name)

    @cached_property
    def lexicon_files(self) -> dict:
        return {lex: self.table(t) for lex, t in FILE_TABLES.items()}

    @cached_property
    def lexicons(self) -> DataFrame:
        return build_lexicon_table(self.lexicon_files)

    @cached_property
    def lexicon_lines(self) -> int:
        """Lines of the lexicon files; each yields at most one entry, so this bounds the table."""
        files = list(self.lexicon_files.values())
        union = files[0].select("line_no")
        for df in files[1:]:
            union = union.unionByName(df.select("line_no"))
        return union.count()

    @cached_property
    def lexicon_lookup(self) -> DataFrame:
        return lexicon_side(self.lexicons, bound=self.lexicon_lines)

    @cached_property
    def stopwords(self) -> DataFrame:
        return read_stopwords(self.table("stopword_lines"))

    @cached_property
    def tracks(self) -> list:
        return active_tracks(self.table("tracks"))

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("posts")

    def rated(self, rule: str = "anchored", only: DataFrame | None = None) -> DataFrame:
        return rate_posts(self.posts, self.lexicon_lookup, self.stopwords, self.tracks, rule=rule, only=only)
