"""Lexicon updates: merge a new build into the stored lexicon table and
re-rate only the posts a change can affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.numbers import SCORE_TYPE
from moodmill.operators import versions as vt
from moodmill.operators.scoring import chosen_posts

KEY = ["lexicon", "term"]


def lexicon_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entries that differ: ``added``, ``removed`` or ``changed`` with both scores."""
    o = old.select(*KEY, F.col("score").alias("old_score"))
    n = new.select(*KEY, F.col("score").alias("new_score"))
    j = o.join(n, KEY, "full_outer")
    change = (
        F.when(F.col("old_score").isNull(), "added")
        .when(F.col("new_score").isNull(), "removed")
        .when(F.col("old_score") != F.col("new_score"), "changed")
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEY,
        "change",
        F.col("old_score").cast(SCORE_TYPE).alias("old_score"),
        F.col("new_score").cast(SCORE_TYPE).alias("new_score"),
    )


def store_lexicons(lexicons: DataFrame, path: str) -> int:
    """Store a lexicon table as the next committed version; returns it."""
    spark = lexicons.sparkSession
    v = (vt.latest_version(spark, path) or 0) + 1
    vt.write_version(lexicons, path, v)
    return v


def refresh_lexicon_table(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Merge a new lexicon build into the table stored at ``path``.

    Added and changed entries are upserted and removed ones deleted by
    ``(lexicon, term)``, so the stored table ends equal to ``new``.  The
    changes are logged under ``_changes`` with the version they produced and
    returned.  With nothing changed no version is written, so a rerun
    changes nothing."""
    current = vt.latest_version(spark, path)
    stored = vt.read_version(spark, path, current) if current is not None else new.limit(0)
    changes = lexicon_changes(stored, new).persist()
    if changes.isEmpty():
        return changes
    touched = changes.select(*KEY)
    kept = stored.join(touched, KEY, "left_anti")
    upserts = new.join(changes.where(F.col("change") != "removed").select(*KEY), KEY, "left_semi")
    merged = kept.unionByName(upserts.select(*kept.columns))
    version = (current or 0) + 1
    changes.write.mode("overwrite").parquet(f"{path}/_changes/version={version}")
    vt.write_version(merged, path, version)
    return changes


def changed_terms(changes: DataFrame) -> DataFrame:
    return changes.select("term").distinct()


def rescore_changed(
    rated_old: DataFrame, tokens: DataFrame, changes: DataFrame, rate_new
) -> DataFrame:
    """Old and new anchored ratings of the rated posts touching a changed term.

    ``tokens`` are the scoring tokens of the rated posts; ``rate_new`` maps a
    DataFrame of post ids to their ratings under the new lexicons (only those
    posts are re-rated).  The ids are stored, so that the tokens are read once."""
    affected = tokens.join(F.broadcast(changed_terms(changes)), "term", "left_semi")
    affected = chosen_posts(affected)
    old = rated_old.join(affected, "post_id", "left_semi").select("post_id", F.col("ratings").alias("old_ratings"))
    new = rate_new(affected).select("post_id", F.col("ratings").alias("new_ratings"))
    j = old.join(new, "post_id")
    return j.withColumn("changed", F.col("old_ratings") != F.col("new_ratings"))


def apply_rescore(spark: SparkSession, path: str, rerated: DataFrame, key: str = "post_id") -> int:
    """Write only the re-rated rows as a new update version of the rated
    table at ``path``; :func:`read_rated` lays updates over the base."""
    v = (vt.latest_version(spark, path) or 0) + 1
    vt.write_version(rerated.withColumn("_version", F.lit(v)), path, v)
    return v


def read_rated(spark: SparkSession, path: str, key: str = "post_id") -> DataFrame:
    """The rated table: for each post the row of its latest version."""
    versions = vt.committed_versions(spark, path)
    parts = [vt.read_version(spark, path, v).withColumn("_version", F.lit(v)) for v in versions]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p, allowMissingColumns=True)
    cols = [c for c in allv.columns if c not in (key, "_version")]
    latest = allv.groupBy(key).agg(F.max_by(F.struct(*cols), "_version").alias("r"))
    return latest.select(key, "r.*")
