"""Land delivered post files into a clean posts table keyed by ``post_id``.

Layout under the table folder (all written by Spark):

* ``version=<n>``: the usable rows of the files committed in run ``n``;
* ``_commits/version=<n>``: marks run ``n`` complete, listing its files;
* ``_quarantine/version=<n>``: rows without text or language;
* ``_rejected/version=<n>``: files whose schema does not match.

A run lists the landed files, skips those already committed (so rerunning
the same files changes nothing) and takes the rest in arrival order.  Each
file's schema is checked against the declared one from its footer; matching
files are read with the declared schema.  Writes only add new version
folders, so a run stopped before its commit is simply redone by the next run.

The table is merge-on-read: each run writes only its new rows, and readers
keep, per ``post_id``, the delivery with the latest ``received_ts``.  This is
an aggregation with map-side combining, so a post delivered many times never
gathers its copies in one task.  :func:`compact` folds all runs into one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmill.operators import versions as vt
from moodmill.sources.tables import POSTS_SCHEMA, read_if_stored

log = logging.getLogger("moodmill.ingest")

FOOTERS_AT_ONCE = 32
MARKER = "version bigint, files array<string>, compacted boolean"


def same_schema(found: T.StructType, declared: T.StructType = POSTS_SCHEMA) -> bool:
    """Field names and types equal, in order (nullability aside)."""
    a = [(f.name, f.dataType) for f in found.fields]
    b = [(f.name, f.dataType) for f in declared.fields]
    return a == b


def new_files(spark: SparkSession, landing: str, table: str, glob: str = "*.parquet") -> list:
    """Landed files that no run has committed, in arrival order (modification
    time, then path)."""
    landed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select("path", "modificationTime")
    )
    commits = read_if_stored(spark, f"{table}/_commits")
    if commits is not None:
        landed = landed.join(commits.select(F.explode("files").alias("path")), "path", "left_anti")
    return [r.path for r in landed.orderBy("modificationTime", "path").collect()]


def latest_delivery(rows: DataFrame) -> DataFrame:
    """One row per ``post_id``: the delivery with the latest ``received_ts``."""
    cols = [c for c in rows.columns if c != "post_id"]
    g = rows.groupBy("post_id").agg(F.max_by(F.struct(*cols), "received_ts").alias("r"))
    return g.select("post_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def ingest(
    spark: SparkSession, landing: str, table: str, glob: str = "*.parquet", withdrawn: DataFrame | None = None
) -> dict:
    """Ingest the landed files not yet committed.  Returns counts of the run.

    Posts of ``withdrawn`` accounts (``author_id``) are left out."""
    todo = new_files(spark, landing, table, glob)
    if not todo:
        return {"files": 0}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        matches = list(pool.map(lambda f: same_schema(spark.read.parquet(f).schema), todo))
    good = [f for f, same in zip(todo, matches, strict=True) if same]
    bad = [f for f, same in zip(todo, matches, strict=True) if not same]
    version = (vt.latest_version(spark, table) or 0) + 1
    if bad:
        log.warning("rejected %d files with a foreign schema", len(bad))
        spark.createDataFrame([(f,) for f in bad], "path string").write.mode("overwrite").parquet(
            f"{table}/_rejected/version={version}"
        )
    if good:
        rows = spark.read.schema(POSTS_SCHEMA).parquet(*good)
        if withdrawn is not None:
            rows = rows.join(withdrawn, "author_id", "left_anti").select(*POSTS_SCHEMA.names)
        usable = F.col("text").isNotNull() & F.col("lang").isNotNull()
        rows.where(~usable).write.mode("overwrite").parquet(f"{table}/_quarantine/version={version}")
        latest_delivery(rows.where(usable)).write.mode("overwrite").parquet(f"{table}/version={version}")
    else:
        spark.createDataFrame([], POSTS_SCHEMA).write.mode("overwrite").parquet(f"{table}/version={version}")
    marker = spark.createDataFrame([(version, todo, False)], MARKER)
    marker.write.mode("overwrite").parquet(f"{table}/_commits/version={version}")
    return {"files": len(todo), "rejected": len(bad), "version": version}


def _current(spark: SparkSession, table: str) -> list:
    """Runs that make up the table: all since the last one that folded the others."""
    versions = vt.committed_versions(spark, table)
    if versions:
        folded = spark.read.parquet(f"{table}/_commits").where("compacted").agg(F.max("version")).first()[0]
        versions = [v for v in versions if v >= (folded or 0)]
    return versions


def read_posts_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean posts table: latest delivery per ``post_id`` over all runs.  One
    run's rows need no merge, as it wrote one for each post."""
    paths = [f"{table}/version={v}" for v in _current(spark, table)]
    if not paths:
        return spark.createDataFrame([], POSTS_SCHEMA)
    rows = spark.read.schema(POSTS_SCHEMA).parquet(*paths)
    return (latest_delivery(rows) if len(paths) > 1 else rows).select(*POSTS_SCHEMA.names)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows set aside because they lack a text or a language."""
    rows = read_if_stored(spark, f"{table}/_quarantine")
    if rows is None:
        return spark.createDataFrame([], POSTS_SCHEMA)
    return rows.where(F.col("version").isin(_current(spark, table))).select(*POSTS_SCHEMA.names)


def _fold(posts: DataFrame, aside: DataFrame, table: str) -> int:
    """Commit these rows as all that the table holds."""
    spark = posts.sparkSession
    version = (vt.latest_version(spark, table) or 0) + 1
    aside.write.mode("overwrite").parquet(f"{table}/_quarantine/version={version}")
    posts.write.mode("overwrite").parquet(f"{table}/version={version}")
    marker = spark.createDataFrame([(version, [], True)], MARKER)
    marker.write.mode("overwrite").parquet(f"{table}/_commits/version={version}")
    return version


def compact(spark: SparkSession, table: str) -> int:
    """Fold every committed run into one new version holding one row per
    post; later reads then merge a single version."""
    return _fold(read_posts_table(spark, table), read_quarantine(spark, table), table)


def erase(spark: SparkSession, table: str, accounts: DataFrame) -> int:
    """Fold the table without the posts of ``accounts`` (``author_id``), rows set
    aside included.  Returns how many rows it lost; without any, nothing is
    written."""
    tables = [read_posts_table(spark, table), read_quarantine(spark, table)]
    lost = sum(rows.join(accounts, "author_id", "left_semi").count() for rows in tables)
    if lost:
        left = (rows.join(accounts, "author_id", "left_anti").select(*POSTS_SCHEMA.names) for rows in tables)
        _fold(*left, table)
    return lost


def unused(spark: SparkSession, table: str) -> list[str]:
    """Folders of committed runs that no reader needs any more."""
    old = set(vt.committed_versions(spark, table)) - set(_current(spark, table))
    return [f"{table}/{part}version={v}" for v in sorted(old) for part in ("", "_quarantine/")]
