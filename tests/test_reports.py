"""Reports agree with plain-Python counts over the same rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests import brute
from tests.helpers import line_files, rows, track_rows

from moodmill.plans import label_jobs, report_jobs

ROOTS = ["sf001", "odd"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(ts):
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def floor_to(ts, seconds):
    us = int((utc(ts) - EPOCH) / timedelta(microseconds=1))
    w = seconds * 1_000_000
    return EPOCH + timedelta(microseconds=(us // w) * w)


def naive(ts):
    return utc(ts).replace(tzinfo=None)


def rated_of(root):
    lex = brute.lexicons(line_files(root))
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    return brute.rate(rows(root, "posts"), lex, stops, track_rows(root))


def sign3(x):
    return "positive" if x > 0 else "negative" if x < 0 else "neutral"


@pytest.fixture(scope="module", params=ROOTS)
def case(request):
    root = request.getfixturevalue(request.param)
    return root, rated_of(root)


def test_sentiment_share_and_running_share(spark, case):
    root, rated = case
    results = {(floor_to(r["received_ts"], 10), r["text"], r["ratings"], r["place"]) for r in rated.values()}
    c = Counter(sign3(r[2]) for r in results)
    total = sum(c.values())
    got = {r.sentiment: (r.n, r.pct) for r in report_jobs.sentiment_share(spark, root).collect()}
    for s in ("positive", "negative", "neutral"):
        n = c.get(s, 0)
        pct = None if total == 0 else math.floor(1000 * n / total + 0.5) / 10
        assert got[s][0] == n
        assert got[s][1] == pytest.approx(pct)
    per = defaultdict(Counter)
    for b, _, r, _ in results:
        per[b][sign3(r)] += 1
    run, acc = {}, Counter()
    for b in sorted(per):
        acc.update(per[b])
        run[naive(b)] = (acc["positive"], acc["negative"], acc["neutral"])
    got = {r.batch_start: (r.positive, r.negative, r.neutral) for r in report_jobs.running_share(spark, root).collect()}
    assert got == run


def test_compare_lexicons(spark, case):
    root, rated = case
    want = {}
    for n in ("emotion", "hashtag", "polarity", "affect"):
        c = Counter(sign3(r["scores"][n]) for r in rated.values())
        want[n] = (c["positive"], c["negative"], c["neutral"])
    got = {r.lexicon: (r.positive, r.negative, r.neutral) for r in report_jobs.compare_lexicons(spark, root).collect()}
    assert got == want


def test_distinct_results(spark, case):
    root, rated = case
    overall = Counter((r["text"], r["ratings"], r["place"]) for r in rated.values())
    got = {(r.Tweet, r.ratings, r.place): r.n for r in report_jobs.distinct_results_overall(spark, root).collect()}
    assert got == dict(overall)
    daily = {(utc(r["received_ts"]).date(), r["text"], r["ratings"], r["place"]) for r in rated.values()}
    got = {(r.day, r.Tweet, r.ratings, r.place) for r in report_jobs.distinct_results_daily(spark, root).collect()}
    assert got == daily


def test_batch_counts(spark, case):
    root, _ = case
    tracks = track_rows(root)
    c = Counter()
    for p in rows(root, "posts"):
        t = p["text"]
        if t is not None and p["lang"] == "en" and not t.startswith("RT") and brute.track_ids(t, tracks):
            c[naive(floor_to(p["received_ts"], 10))] += 1
    got = {r.batch_start: r.n for r in report_jobs.batch_counts(spark, root).collect()}
    assert got == dict(c)


def test_time_reports(spark, case):
    root, rated = case
    hours = defaultdict(Counter)
    for r in rated.values():
        hours[naive(floor_to(r["ts"], 3600))][sign3(r["ratings"])] += 1
    got = {r.hour: (r.positive, r.negative, r.neutral, r.total) for r in report_jobs.sentiment_by_hour(spark, root).collect()}
    assert got == {h: (c["positive"], c["negative"], c["neutral"], sum(c.values())) for h, c in hours.items()}
    days = defaultdict(Counter)
    for r in rated.values():
        days[utc(r["ts"]).date()][sign3(r["ratings"])] += 1
    got = {r.day: r for r in report_jobs.daily_sentiment_change(spark, root).collect()}
    if days:
        d, prev = min(days), None
        while d <= max(days):
            c = days.get(d, Counter())
            tot = sum(c.values())
            net = None if tot == 0 else (c["positive"] - c["negative"]) / tot
            assert got[d].total == tot
            assert got[d].net == pytest.approx(net)
            ch = None if net is None or prev is None else net - prev
            assert got[d].change == pytest.approx(ch)
            prev, d = net, d + timedelta(days=1)
        assert len(got) == (max(days) - min(days)).days + 1


def test_rolling_share(spark, case):
    root, rated = case
    win = defaultdict(Counter)
    for r in rated.values():
        start = floor_to(r["ts"], 600)
        for k in range(6):
            s = start - timedelta(minutes=10 * k)
            win[naive(s)][sign3(r["ratings"])] += 1
    got = {r.window_start: r for r in report_jobs.rolling_sentiment_share(spark, root).collect()}
    assert set(got) == set(win)
    for s, c in win.items():
        n = sum(c.values())
        assert got[s].posts == n
        assert got[s].window_end == s + timedelta(hours=1)
        assert got[s].pos_share == pytest.approx(c["positive"] / n)
        assert got[s].neg_share == pytest.approx(c["negative"] / n)


def test_places(spark, case):
    root, rated = case
    c = defaultdict(Counter)
    for r in rated.values():
        c[r["place"]][sign3(r["ratings"])] += 1
    got = {r.place: (r.posts, r.positive, r.negative, r.neutral) for r in report_jobs.sentiment_by_place(spark, root).collect()}
    assert got == {p: (sum(v.values()), v["positive"], v["negative"], v["neutral"]) for p, v in c.items()}
    cells = defaultdict(list)
    for r in rated.values():
        if r["lat"] is not None and r["lon"] is not None:
            cells[(math.floor(r["lat"]), math.floor(r["lon"]))].append(r["ratings"])
    got = {(r.cell_lat, r.cell_lon): r for r in report_jobs.geo_grid_sentiment(spark, root).collect()}
    assert set(got) == set(cells)
    for k, v in cells.items():
        assert got[k].posts == len(v)
        assert got[k].mean_rating == pytest.approx(sum(v) / len(v))


def distinct_posts(root):
    seen = {}
    for p in rows(root, "posts"):
        seen.setdefault(p["post_id"], p)
    return list(seen.values())


def test_hygiene_reports(spark, case):
    root, _ = case
    posts = distinct_posts(root)
    lm = defaultdict(lambda: [0, 0, 0])
    for p in posts:
        t = p["text"]
        e = lm[p["lang"]]
        e[0] += 1
        e[1] += t is not None and t.startswith("RT")
        e[2] += t is None or t.strip() == ""
    got = {r.lang: [r.posts, r.reposts, r.no_text] for r in report_jobs.language_mix(spark, root).collect()}
    assert got == dict(lm)
    late = defaultdict(lambda: [0, 0, 0, 0, None])
    for p in posts:
        lag = (utc(p["received_ts"]) - utc(p["ts"])) / timedelta(seconds=1)
        e = late[utc(p["ts"]).date()]
        e[0] += 1
        e[1] += lag > 60
        e[2] += lag > 3600
        e[3] += lag > 86400
        e[4] = lag if e[4] is None else max(e[4], lag)
    got = {r.day: [r.posts, r.late_1m, r.late_1h, r.late_1d, r.max_lag_s] for r in report_jobs.late_post_report(spark, root).collect()}
    assert set(got) == set(late)
    for d, e in late.items():
        assert got[d][:4] == e[:4]
        assert got[d][4] == pytest.approx(e[4])
    red = defaultdict(lambda: [0, set()])
    for p in rows(root, "posts"):
        e = red[utc(p["received_ts"]).date()]
        e[0] += 1
        e[1].add(p["post_id"])
    got = {r.day: (r.rows, r.distinct_posts, r.extra_copies) for r in report_jobs.redelivery_report(spark, root).collect()}
    assert got == {d: (e[0], len(e[1]), e[0] - len(e[1])) for d, e in red.items()}
    rs = defaultdict(lambda: [0, 0, 0])
    for p in posts:
        e = rs[naive(floor_to(p["ts"], 3600))]
        e[0] += 1
        e[1] += p["text"] is not None and p["text"].startswith("RT")
        e[2] += p["lang"] != "en"
    got = {r.hour: (r.posts, r.reposts, r.non_english) for r in report_jobs.repost_share_by_hour(spark, root).collect()}
    assert got == {h: tuple(e) for h, e in rs.items()}


def test_ranked_text_reports(spark, case):
    root, _ = case
    posts = distinct_posts(root)
    g = defaultdict(list)
    for p in posts:
        if p["text"] is not None:
            g[p["text"]].append(p)
    cand = sorted(((len(v), t) for t, v in g.items() if len(v) >= 2), key=lambda x: (-x[0], x[1]))[:50]
    got = report_jobs.repeated_texts(spark, root).orderBy("rank").collect()
    assert [(r.posts, r.text) for r in got] == cand
    for r in got:
        assert r.authors == len({p["author_id"] for p in g[r.text]})
    mentions = Counter()
    for p in posts:
        if p["text"] is None:
            continue
        hs = set()
        for piece in p["text"].lower().split(" "):
            if piece.startswith("@") and len(piece) > 1:
                hs.add(piece[:-1] if piece.endswith(":") else piece)
        mentions.update(hs)
    want = sorted(mentions.items(), key=lambda x: (-x[1], x[0]))[:50]
    got = report_jobs.top_mentions(spark, root).orderBy("rank").collect()
    assert [(r.handle, r.posts) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    tags = defaultdict(Counter)
    for p in posts:
        if p["text"] is None:
            continue
        ts = {x for x in p["text"].lower().split(" ") if x.startswith("#") and len(x) > 1}
        tags[utc(p["ts"]).date()].update(ts)
    got = defaultdict(list)
    for r in report_jobs.trending_hashtags(spark, root).orderBy("day", "rank").collect():
        got[r.day].append((r.tag, r.posts))
    want = {d: sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10] for d, c in tags.items() if c}
    assert dict(got) == want


def test_label_reports(spark, case):
    root, _ = case
    kept = {}
    for r in rows(root, "post_labels"):
        lab = r["label"].strip().lower() if r["label"] is not None else None
        if lab not in ("positive", "negative", "neutral"):
            continue
        k = (r["post_id"], r["annotator_id"])
        key = (r["labelled_ts"], r["label_id"])
        if k not in kept or key > kept[k][0]:
            kept[k] = (key, lab)
    per_post = defaultdict(list)
    for (pid, aid), (_, lab) in kept.items():
        per_post[pid].append((aid, lab))
    got = {r.post_id: r for r in label_jobs.label_consensus(spark, root).collect()}
    assert set(got) == set(per_post)
    for pid, v in per_post.items():
        lab, top = brute.majority_label([x[1] for x in v])
        assert got[pid].votes == len(v)
        assert got[pid].label == lab
        assert got[pid].agreement == (None if lab is None else pytest.approx(top / len(v)))
    ann = defaultdict(lambda: [0, 0])
    for pid, v in per_post.items():
        for aid, lab in v:
            for aid2, lab2 in v:
                if aid2 != aid:
                    ann[aid][0] += 1
                    ann[aid][1] += lab == lab2
    got = {r.annotator_id: (r.pairs, r.agree, r.rate) for r in label_jobs.annotator_agreement(spark, root).collect()}
    assert set(got) == set(ann) | {a for (_, a) in kept}
    for a, (p, g) in ann.items():
        assert got[a][:2] == (p, g)
        assert got[a][2] == (None if p == 0 else pytest.approx(g / p))
