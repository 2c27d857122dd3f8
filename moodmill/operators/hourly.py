"""An hourly sentiment report kept up to date from each day's deliveries.

The posts received on one UTC day are a delivery.  Only new deliveries are rated;
their posts are stored by day of arrival, so that other reports need not rate them
either.  The report is stored as well: each delivery adds one row for every hour
that its posts were written in, late ones included, with the hour's totals so far.
Both tables are kept by day (see :mod:`moodmill.operators.daily`)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.time import utc_day, utc_hour
from moodmill.operators import daily
from moodmill.operators.reports import SENTIMENTS, sentiment_counts
from moodmill.operators.scoring import RATED_COLUMNS

_DAY = 86_400_000_000


def take_in_deliveries(posts: DataFrame, rate: Callable[[DataFrame], DataFrame], rated_table: str, report_table: str) -> int:
    """Rate and report the deliveries that the report lacks.  Returns how many.

    ``posts`` holds whole deliveries; copies of a post have one arrival time.
    The report is committed last, so a run that was stopped is done again, and
    deliveries taken in before change nothing."""
    spark = posts.sparkSession
    since = (daily.taken(spark, report_table) + 1) * _DAY
    new = posts.where(F.col("received_ts") >= F.timestamp_micros(F.lit(since)))
    days = [day for (day,) in new.select(utc_day("received_ts")).distinct().collect()]
    if not days:
        return 0
    mark = new.agg(F.max(F.unix_date(utc_day("received_ts")))).first()[0]
    rated = rate(new).select("author_id", *RATED_COLUMNS).withColumn("day", utc_day("received_ts"))
    daily.replace(rated, rated_table, days, mark)
    if (stored := daily.read(spark, rated_table)) is not None:
        stored = stored.where(F.col("day").isin(days))
        daily.replace(hours_after(stored, daily.read(spark, report_table)), report_table, days, mark)
    return len(days)


def hours_after(rated: DataFrame, report: DataFrame | None) -> DataFrame:
    """The report's new rows: for each ``day`` of arrival and hour of writing, the
    posts added and the hour's totals after them."""
    counts = rated.groupBy("day", utc_hour("ts").alias("hour")).agg(*sentiment_counts())
    so_far = Window.partitionBy("hour").orderBy("day")
    rows = counts.withColumn("added", sum(F.col(c) for c in SENTIMENTS))
    rows = rows.withColumns({c: F.sum(c).over(so_far) for c in SENTIMENTS})
    if report is not None:
        last = report.groupBy("hour").agg(F.max_by(F.struct(*SENTIMENTS), "day").alias("last"))
        rows = rows.join(last, "hour", "left")
        rows = rows.withColumns({c: F.col(c) + F.coalesce(F.col("last")[c], F.lit(0)) for c in SENTIMENTS})
    return rows.select("day", "hour", "added", *SENTIMENTS, sum(F.col(c) for c in SENTIMENTS).alias("total"))


def read_report(spark: SparkSession, report_table: str) -> DataFrame | None:
    """All rows of the report; None before the first.  An hour's newest row has
    its totals."""
    report = daily.read(spark, report_table)
    columns = ["hour", "added", *SENTIMENTS, "total"]
    return None if report is None else report.select(F.col("day").alias("delivery_day"), *columns)
