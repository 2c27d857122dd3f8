"""Tables kept by day, where a day is replaced as a whole.

Under the table's folder, ``version=<n>/day=<date>`` holds the rows that run
``n`` wrote for a day, and ``_commits/version=<n>`` names the days it replaced.
A day's rows are those of the last committed run that replaced it.  So readers
see all of a run or nothing, and a run that was stopped is simply done again.
Commits also carry a mark of how far the source was taken in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.tables import read_if_stored

MARKER = "version bigint, days array<struct<day: date, rows: bigint>>, taken bigint"


def _commits(spark: SparkSession, table: str) -> DataFrame:
    stored = read_if_stored(spark, f"{table}/_commits")
    return spark.createDataFrame([], MARKER) if stored is None else stored.select("version", "days", "taken")


def _current(spark: SparkSession, table: str) -> dict[date, tuple[int, int]]:
    """For each day, the run that holds it and its number of rows."""
    days = _commits(spark, table).select("version", F.inline("days"))
    last = days.groupBy("day").agg(F.max_by(F.struct("version", "rows"), "version").alias("last"))
    return {row.day: tuple(row.last) for row in last.collect()}


def taken(spark: SparkSession, table: str) -> int:
    """The last commit's mark; -1 before any."""
    mark = _commits(spark, table).agg(F.max("taken")).first()[0]
    return -1 if mark is None else mark


def read(spark: SparkSession, table: str) -> DataFrame | None:
    """The table with its ``day`` column; None before the first row."""
    paths = [f"{table}/version={version}/day={day}" for day, (version, rows) in _current(spark, table).items() if rows]
    return spark.read.option("basePath", table).parquet(*paths).drop("version") if paths else None


def replace(rows: DataFrame, table: str, days: list[date], mark: int | None = None, in_place: bool = False) -> int:
    """Replace ``days`` by ``rows`` (which have a ``day`` among them) and commit.

    Rows are moved to have few files a day.  Those that were read from the table
    and are still ``in_place`` come day by day already.  Returns how many rows the table has lost."""
    spark = rows.sparkSession
    before = _current(spark, table)
    version = (_commits(spark, table).agg(F.max("version")).first()[0] or 0) + 1
    path = f"{table}/version={version}"
    # One file a day, or several where a day is large.
    (rows if in_place else rows.hint("rebalance", "day")).write.mode("overwrite").partitionBy("day").parquet(path)
    stored = read_if_stored(spark, path)
    counts = {} if stored is None else dict(map(tuple, stored.groupBy("day").count().collect()))
    mark = taken(spark, table) if mark is None else mark
    marker = spark.createDataFrame([(version, [(day, counts.get(day, 0)) for day in days], mark)], MARKER)
    marker.coalesce(1).drop("version").write.mode("overwrite").parquet(f"{table}/_commits/version={version}")
    return sum(before[day][1] for day in days if day in before) - sum(counts.values())


def unused(spark: SparkSession, table: str) -> list[str]:
    """Folders of committed runs that no reader needs any more."""
    current = _current(spark, table)
    rows = _commits(spark, table).select("version", F.inline("days")).where("rows > 0").collect()
    return sorted(f"{table}/version={r.version}/day={r.day}" for r in rows if current[r.day][0] != r.version)
