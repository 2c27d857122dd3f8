"""Pick up new lexicon versions while the stream keeps running.

Lexicon files are published as versions into one table
``version, valid_from, lexicon, line_no, line``: a new version is an append,
so the running stream never restarts.  Before each micro-batch the job looks for
new versions and, if there are any, builds the scores of all versions anew, each
with its time.  Each arrival batch is rated with the version in force at its
start, and with the first one if it came before any.  So replaying the same
input gives the same ratings whatever the timing of the publication, and the
number of versions does not change the plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.time import epoch_window_start
from moodmill.operators.lexicon_history import history_of_versions
from moodmill.operators.scoring import lexicon_side, rate_posts

log = logging.getLogger("moodmill.stream")


class LexiconVersions:
    """Lexicon versions read from a versions table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.built: tuple = ()
        self.lexicons: DataFrame | None = None

    def refresh(self) -> None:
        """Build the scores by time anew if a version was published."""
        table = self.spark.read.parquet(self.path)
        published = tuple(table.select("version", "valid_from").distinct().orderBy("version").collect())
        if not published:
            raise RuntimeError("no lexicon version published yet")
        if published != self.built:
            log.info("building lexicon versions up to %s", published[-1].version)
            self.built, self.lexicons = published, lexicon_side(history_of_versions(table))

    def rate(self, kept: DataFrame, stopwords: DataFrame, track_list: list, width_seconds: int = 10) -> DataFrame:
        self.refresh()
        at = epoch_window_start("received_ts", width_seconds)
        return rate_posts(kept, self.lexicons, stopwords, track_list, at=at)
