"""Versioned tables without a table format: write a version, then commit it.

A table lives in a folder: ``version=<n>`` sub-folders hold the data and
``_commits/version=<n>`` marks a version as complete.  Readers take the
latest committed version, so a half-written version is never read, and
rewriting an uncommitted version after a crash is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.tables import read_if_stored


def committed_versions(spark: SparkSession, path: str) -> list:
    commits = read_if_stored(spark, f"{path}/_commits")
    return [] if commits is None else sorted(r.version for r in commits.select("version").distinct().collect())


def latest_version(spark: SparkSession, path: str):
    vs = committed_versions(spark, path)
    return vs[-1] if vs else None


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    v = latest_version(spark, path)
    return None if v is None else read_version(spark, path, v)


def write_version(df: DataFrame, path: str, version: int, note: dict | None = None) -> None:
    """Write ``df`` as ``version`` and commit it."""
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    spark = df.sparkSession
    fields = {"version": version, **(note or {})}
    marker = spark.createDataFrame([tuple(fields.values())], list(fields.keys()))
    marker.write.mode("overwrite").parquet(f"{path}/_commits/version={version}")
