"""Lexicon override review, track overlap and monthly lexicon coverage agree
with plain-Python versions."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import brute
from tests.helpers import line_files, rows, track_rows
from tests.test_reports import ROOTS, distinct_posts, rated_of, utc

from moodmill.plans import lexicon_jobs, rating_jobs


@pytest.mark.parametrize("which", ROOTS)
def test_overridden_lines(spark, request, which):
    root = request.getfixturevalue(which)
    files = line_files(root)
    want = set()
    for name, sep, need, vi in (("polarity", "\t", 2, 1), ("affect", ",", 4, 3)):
        usable = []
        for no, line in files[name]:
            f = line.split(sep)
            if len(f) >= need and brute.parse_number(f[vi]) is not None:
                term = f[0].replace("#", "") if name == "polarity" else f[0]
                usable.append((term, no, brute.parse_number(f[vi])))
        last = {}
        for term, no, v in sorted(usable, key=lambda x: x[1]):
            last[term] = (no, v)
        for term, no, v in usable:
            if no < last[term][0]:
                want.add((name, term, no, v, last[term][0], last[term][1]))
    got = {(r.lexicon, r.term, r.line_no, r.score, r.winner_line_no, r.winner_score)
           for r in lexicon_jobs.overridden_lexicon_lines(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ROOTS)
def test_track_overlap(spark, request, which):
    root = request.getfixturevalue(which)
    tracks = track_rows(root)
    per = {p["post_id"]: set(brute.track_ids(p["text"], tracks)) for p in distinct_posts(root)}
    tot = Counter(t for s in per.values() for t in s)
    both = Counter(pair for s in per.values() for pair in combinations(sorted(s), 2))
    got = {(r.track_a, r.track_b): (r.posts_both, r.posts_a, r.posts_b) for r in rating_jobs.track_overlap(spark, root).collect()}
    assert got == {(a, b): (n, tot[a], tot[b]) for (a, b), n in both.items()}


@pytest.mark.parametrize("which", ROOTS)
def test_lexicon_match_by_month(spark, request, which):
    root = request.getfixturevalue(which)
    rated = rated_of(root)
    lex = brute.lexicons(line_files(root))
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    posts, hit = Counter(), defaultdict(Counter)
    for pid, r in rated.items():
        m = utc(r["ts"]).date().replace(day=1)
        posts[m] += 1
        toks = {t for _, t in brute.tokens(r["text"], stops)}
        for n in ("emotion", "hashtag", "polarity", "affect"):
            if any((n, t) in lex for t in toks):
                hit[m][n] += 1
    got = {(r.month, r.lexicon): (r.posts, r.matched_posts) for r in rating_jobs.lexicon_match_by_month(spark, root).collect()}
    assert got == {(m, n): (posts[m], hit[m][n]) for m in posts for n in ("emotion", "hashtag", "polarity", "affect")}
