"""Jobs agree with the reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from moodmill.plans import label_jobs, lexicon_jobs, report_jobs

TABLES = ["posts", "post_labels", "emotion_lines", "hashtag_lines", "polarity_lines", "affect_lines", "stopword_lines"]

CASES = [
    (lexicon_jobs.build_lexicon_table, lexicon_jobs.BUILD_LEXICON_TABLE_SQL),
    (lexicon_jobs.lexicon_summary, lexicon_jobs.LEXICON_SUMMARY_SQL),
    (lexicon_jobs.lexicon_overlap, lexicon_jobs.LEXICON_OVERLAP_SQL),
    (lexicon_jobs.term_polarity, lexicon_jobs.TERM_POLARITY_SQL),
    (lexicon_jobs.lexicon_line_audit, lexicon_jobs.LEXICON_LINE_AUDIT_SQL),
    (lexicon_jobs.read_stopwords, lexicon_jobs.READ_STOPWORDS_SQL),
    (report_jobs.redelivery_report, report_jobs.REDELIVERY_REPORT_SQL),
    (report_jobs.late_post_report, report_jobs.LATE_POST_REPORT_SQL),
    (report_jobs.repost_share_by_hour, report_jobs.REPOST_SHARE_BY_HOUR_SQL),
    (report_jobs.repeated_texts, report_jobs.REPEATED_TEXTS_SQL),
    (label_jobs.label_consensus, label_jobs.LABEL_CONSENSUS_SQL),
    (label_jobs.annotator_agreement, label_jobs.ANNOTATOR_AGREEMENT_SQL),
]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    rel = duck(root).execute(sql)
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
    assert cols == df.columns
    assert got == want
