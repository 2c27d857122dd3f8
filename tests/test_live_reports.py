"""Reports kept up to date while posts arrive.  All posts, words and phases are made up."""

import os
from datetime import datetime, timedelta
from moodmill.plans import report_jobs
from moodmill.streaming import phases

START = datetime(2026, 9, 1, 12)


def post(number, written, arrived, text):
    """Times in hours after the start."""
    ts, received = (START + timedelta(hours=h) for h in (written, arrived))
    return (number, ts, received, 7, f"club {text}", "en", None, None)


def test_hourly_report_ends_with_the_counts_of_the_table(spark, odd):
    rows = report_jobs.update_hourly_report(spark, odd).collect()
    last = {r.hour: tuple(r[3:]) for r in sorted(rows, key=lambda r: r.delivery_day)}
    assert last == {r.hour: tuple(r[1:]) for r in report_jobs.sentiment_by_hour(spark, odd).collect()}
    assert sum(r.added for r in rows) == sum(totals[-1] for totals in last.values()) > 0
