"""The rating plan keeps its intended physical shape."""

from moodmill.plans import rating_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_plan_shape(spark, sf001):
    df = rating_jobs.rate_post_table(spark, sf001)
    df.collect()
    plan = plan_text(df)
    # Lexicon lookup and stopword removal are broadcast hash joins.
    assert plan.count("BroadcastHashJoin") >= 2
    # No row-at-a-time or Arrow Python evaluation anywhere in the plan.
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan
    # The cheap filters reach the Parquet scan.
    assert "PushedFilters: [IsNotNull(text), IsNotNull(lang), EqualTo(lang,en), Not(StringStartsWith(text,RT))" in plan
    # The scan reads only the columns the job needs: the account id is not output, so it is pruned.
    assert "ReadSchema: struct<post_id:bigint,ts:timestamp,received_ts:timestamp,text:string,lang:string" in plan
    assert "author_id" not in plan


def test_token_scan_prunes_columns(spark, sf001):
    df = rating_jobs.tokenize_posts(spark, sf001)
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan


def test_no_cross_joins(spark, sf001):
    from moodmill.plans import report_jobs

    for job in (report_jobs.sentiment_spikes, report_jobs.sentiment_by_phase, report_jobs.lexicon_coverage,
                report_jobs.approx_top_terms, report_jobs.phase_sentiment_by_lexicon):
        df = job(spark, sf001)
        df.collect()
        plan = plan_text(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan
