"""The rating jobs agree with the plain-Python statement of the rules."""

import pytest

from tests import brute
from tests.helpers import line_files, rows, track_rows

from moodmill.plans import lexicon_jobs, rating_jobs

ROOTS = ["sf001", "odd"]


@pytest.mark.parametrize("which", ROOTS)
def test_lexicon_table_matches_rules(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute.lexicons(line_files(root))
    got = {(r.lexicon, r.term): r.score for r in lexicon_jobs.build_lexicon_table(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ROOTS)
def test_stopwords_and_tokens(spark, request, which):
    root = request.getfixturevalue(which)
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    got_stops = {r.term for r in lexicon_jobs.read_stopwords(spark, root).collect()}
    assert got_stops == stops
    want = set()
    for p in rows(root, "posts"):
        if p["text"] is not None:
            for pos, t in brute.tokens(p["text"], stops):
                want.add((p["post_id"], pos, t))
    got = rating_jobs.tokenize_posts(spark, root).collect()
    assert len(got) == len(want)
    assert {(r.post_id, r.pos, r.term) for r in got} == want


@pytest.mark.parametrize("which", ROOTS)
def test_tracked_posts(spark, request, which):
    root = request.getfixturevalue(which)
    tracks = track_rows(root)
    want = {(p["post_id"], t) for p in rows(root, "posts") for t in brute.track_ids(p["text"], tracks)}
    got = rating_jobs.match_tracked_posts(spark, root).collect()
    assert len(got) == len(want)
    assert {(r.post_id, r.track_id) for r in got} == want


@pytest.mark.parametrize("which", ROOTS)
def test_rate_post_table(spark, request, which):
    root = request.getfixturevalue(which)
    lex = brute.lexicons(line_files(root))
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    want = brute.rate(rows(root, "posts"), lex, stops, track_rows(root))
    got = rating_jobs.rate_post_table(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.post_id]
        assert r.Tweet == w["text"]
        assert r.place == w["place"]
        assert r.ratings == w["ratings"]
        for n in ("emotion", "hashtag", "polarity", "affect"):
            assert getattr(r, f"{n}_score") == w["scores"][n]


@pytest.mark.parametrize("which", ROOTS)
def test_majority_rule(spark, request, which):
    root = request.getfixturevalue(which)
    lex = brute.lexicons(line_files(root))
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    anchored = brute.rate(rows(root, "posts"), lex, stops, track_rows(root))
    majority = brute.rate(rows(root, "posts"), lex, stops, track_rows(root), rule="majority")
    got = rating_jobs.rate_posts_majority(spark, root).collect()
    assert {r.post_id: (r.ratings, r.anchored) for r in got} == {
        k: (majority[k]["ratings"], anchored[k]["ratings"]) for k in anchored
    }
