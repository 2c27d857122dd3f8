"""Phase, session, token and sketch reports agree with plain-Python versions."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute
from tests.helpers import line_files, rows
from tests.test_reports import ROOTS, distinct_posts, naive, rated_of, sign3, utc

from moodmill.plans import report_jobs


@pytest.fixture(scope="module", params=ROOTS)
def case(request):
    root = request.getfixturevalue(request.param)
    return root, rated_of(root)


def inside(ts, start, end):
    return utc(start) <= utc(ts) and (end is None or utc(ts) < utc(end))


def test_sentiment_by_phase(spark, case):
    root, rated = case
    phases = rows(root, "match_phases")
    got = {r.phase_id: (r.positive, r.negative, r.neutral) for r in report_jobs.sentiment_by_phase(spark, root).collect()}
    assert set(got) == {p["phase_id"] for p in phases}
    for p in phases:
        c = Counter(sign3(r["ratings"]) for r in rated.values() if inside(r["ts"], p["start_ts"], p["end_ts"]))
        assert got[p["phase_id"]] == (c["positive"], c["negative"], c["neutral"])


def test_phase_views(spark, case):
    root, rated = case
    phases = rows(root, "match_phases")
    by_label = defaultdict(set)
    for p in phases:
        for pid, r in rated.items():
            if inside(r["ts"], p["start_ts"], p["end_ts"]):
                by_label[p["phase"]].add(pid)
    got = {(r.phase, r.lexicon): (r.positive, r.negative, r.neutral) for r in report_jobs.phase_sentiment_by_lexicon(spark, root).collect()}
    assert len(got) == 4 * len({p["phase"] for p in phases})
    for label in {p["phase"] for p in phases}:
        for n in ("emotion", "hashtag", "polarity", "affect"):
            c = Counter(sign3(rated[pid]["scores"][n]) for pid in by_label[label])
            assert got[(label, n)] == (c["positive"], c["negative"], c["neutral"])
    matches = defaultdict(list)
    for p in phases:
        matches[p["match_id"]].append(p)
    got = {r.match_id: r for r in report_jobs.match_sentiment_summary(spark, root).collect()}
    assert set(got) == set(matches)
    for m, ps in matches.items():
        pre = [p for p in ps if p["phase"] == "pre_match"]
        post = [p for p in ps if p["phase"] == "post_match"]
        if not pre:
            assert got[m].posts == 0
            continue
        start = min(utc(p["start_ts"]) for p in pre)
        end = None if (not post or any(p["end_ts"] is None for p in post)) else max(utc(p["end_ts"]) for p in post)
        c = Counter(sign3(r["ratings"]) for r in rated.values() if inside(r["ts"], start, end))
        assert (got[m].posts, got[m].positive, got[m].negative, got[m].neutral) == (
            sum(c.values()), c["positive"], c["negative"], c["neutral"])
    got = {r.phase_id: r for r in report_jobs.goal_reaction(spark, root).collect()}
    goals = [p for p in phases if p["phase"] in ("goal_for", "goal_against")]
    assert set(got) == {p["phase_id"] for p in goals}
    q = timedelta(minutes=15)
    for p in goals:
        g = utc(p["start_ts"])
        before = [r for r in rated.values() if g - q <= utc(r["ts"]) < g]
        after = [r for r in rated.values() if g <= utc(r["ts"]) < g + q]
        assert (got[p["phase_id"]].before, got[p["phase_id"]].after) == (len(before), len(after))
        nb = None if not before else sum(r["ratings"] < 0 for r in before) / len(before)
        assert got[p["phase_id"]].neg_before == (None if nb is None else pytest.approx(nb))
    regular = ("pre_match", "first_half", "half_time", "second_half", "post_match")
    got = {r.phase_id: r for r in report_jobs.phase_shift(spark, root).collect()}
    for m, ps in matches.items():
        prev = "first"
        for p in sorted((p for p in ps if p["phase"] in regular), key=lambda p: (utc(p["start_ts"]), p["phase_id"])):
            inn = [r for r in rated.values() if inside(r["ts"], p["start_ts"], p["end_ts"])]
            share = None if not inn else sum(r["ratings"] > 0 for r in inn) / len(inn)
            row = got[p["phase_id"]]
            assert row.posts == len(inn)
            assert row.pos_share == (None if share is None else pytest.approx(share))
            want = None if prev == "first" or prev is None or share is None else share - prev
            assert row.delta == (None if want is None else pytest.approx(want))
            prev = share


def token_rows(root, rated):
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    return [(pid, pos, t) for pid, r in rated.items() for pos, t in brute.tokens(r["text"], stops)]


def test_token_reports(spark, case):
    root, rated = case
    lex = brute.lexicons(line_files(root))
    toks = token_rows(root, rated)
    got = {r.lexicon: r for r in report_jobs.lexicon_coverage(spark, root).collect()}
    for n in ("emotion", "hashtag", "polarity", "affect"):
        m = [(pid, t) for pid, _, t in toks if (n, t) in lex]
        assert got[n].tokens == len(toks)
        assert got[n].matched_tokens == len(m)
        assert got[n].posts == len(rated)
        assert got[n].matched_posts == len({pid for pid, _ in m})
    terms = {t for (_, t) in lex}
    occ, posts = Counter(), defaultdict(set)
    for pid, _, t in toks:
        if t not in terms:
            occ[t] += 1
            posts[t].add(pid)
    want = sorted(occ.items(), key=lambda x: (-x[1], x[0]))[:100]
    got = report_jobs.unmatched_frequent_tokens(spark, root).orderBy("rank").collect()
    assert [(r.term, r.occurrences, r.posts) for r in got] == [(t, c, len(posts[t])) for t, c in want]
    for n in ("emotion", "hashtag", "polarity", "affect"):
        occ, posts, total = Counter(), defaultdict(set), defaultdict(lambda: 0)
        for pid, _, t in toks:
            if (n, t) in lex:
                occ[t] += 1
                posts[t].add(pid)
                total[t] += lex[(n, t)]
        want = sorted(occ.items(), key=lambda x: (-x[1], x[0]))[:20]
        got = report_jobs.top_terms_by_lexicon(spark, root).where(f"lexicon = '{n}'").orderBy("rank").collect()
        assert [(r.term, r.occurrences, r.posts, r.score) for r in got] == [(t, c, len(posts[t]), lex[(n, t)]) for t, c in want]
        tc = report_jobs.term_contributions(spark, root).where(f"lexicon = '{n}'").collect()
        pos = sorted(((t, v) for t, v in total.items() if v > 0), key=lambda x: (-x[1], x[0]))[:20]
        neg = sorted(((t, v) for t, v in total.items() if v < 0), key=lambda x: (x[1], x[0]))[:20]
        assert sorted((r.rank, r.term, r.total) for r in tc if r.side == "positive") == [(i + 1, t, v) for i, (t, v) in enumerate(pos)]
        assert sorted((r.rank, r.term, r.total) for r in tc if r.side == "negative") == [(i + 1, t, v) for i, (t, v) in enumerate(neg)]


def test_sketches_within_bounds(spark, case):
    root, rated = case
    # Heavy hitters over all tokens of all distinct posts.
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    c = Counter()
    for p in distinct_posts(root):
        if p["text"] is not None:
            c.update(t for _, t in brute.tokens(p["text"], stops))
    T = sum(c.values())
    got = {r.term: r.est_count for r in report_jobs.approx_top_terms(spark, root).collect()}
    for t, n in c.items():
        if n >= 0.001 * T:
            assert t in got
        if n < 0.0005 * T:
            assert t not in got
    for t, e in got.items():
        assert c[t] <= e <= c[t] + 0.0005 * T
    # Quantiles: a value whose rank is within 0.01 n of q n.
    got = {r.lexicon: r for r in report_jobs.approx_score_quantiles(spark, root).collect()}
    for lx in ("emotion", "hashtag", "polarity", "affect"):
        vals = sorted(float(r["scores"][lx]) for r in rated.values())
        n = len(vals)
        assert got[lx].n == n
        for q, v in ((0.5, got[lx].q50), (0.9, got[lx].q90), (0.99, got[lx].q99)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    # Distinct authors per hour.
    per = defaultdict(lambda: (set(), set()))
    for p in rows(root, "posts"):
        h = naive(utc(p["ts"]).replace(minute=0, second=0, microsecond=0))
        per[h][0].add(p["post_id"])
        per[h][1].add(p["author_id"])
    got = {r.hour: r for r in report_jobs.approx_distinct_authors_by_hour(spark, root).collect()}
    assert set(got) == set(per)
    for h, (ps, au) in per.items():
        assert got[h].posts == len(ps)
        assert abs(got[h].authors_est - len(au)) <= 0.05 * len(au)
