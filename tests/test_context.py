"""Phrases, negation, reposts and venues against plain statements of their rules."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests import brute
from tests.helpers import line_files, rows, track_rows

from moodmill.operators import phrases, spread_reports
from moodmill.plans import context_jobs

LEXICONS = ("emotion", "hashtag", "polarity", "affect")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def inputs(request):
    root = request.getfixturevalue(request.param)
    lex = brute.lexicons(line_files(root))
    stops = brute.stopwords([(r["line_no"], r["line"]) for r in rows(root, "stopword_lines")])
    return root, lex, stops, brute.rate(rows(root, "posts"), lex, stops, track_rows(root))


def sign(x):
    return (x > 0) - (x < 0)


def test_rate_with_phrases(spark, inputs):
    root, lex, stops, rated = inputs
    known = {tuple(t.split(" ")): s for (name, t), s in lex.items() if name == "polarity" and " " in t and "" not in t.split(" ")}
    longest = max(map(len, known), default=0)
    want = {}
    for post_id, p in rated.items():
        words = [(i, w) for i, w in enumerate(p["text"].lower().split(" ")) if w]
        at, n, total, covered = 0, 0, 0, set()
        while at < len(words):
            size = next((k for k in range(longest, 1, -1) if tuple(w for _, w in words[at : at + k]) in known), 0)
            if size:
                total += known[tuple(w for _, w in words[at : at + size])]
                covered |= {i for i, _ in words[at : at + size]}
                n += 1
            at += size or 1
        total += sum(lex.get(("polarity", t), 0) for i, t in brute.tokens(p["text"], stops) if i not in covered)
        want[post_id] = (n, total, p["ratings"])
    got = context_jobs.rate_with_phrases(spark, root).collect()
    assert len(got) == len(want)
    assert {r.post_id: (r.phrases, r.polarity_score, r.word_ratings) for r in got} == want
    assert all(r.ratings == r.word_ratings for r in got if not r.phrases)


def test_phrases_from_left_to_right(spark):
    scores = {"not": -1, "bad": -2, "not bad": 1, "not bad at": 3, "at all": 5, "the end": 7, "end": 1}
    lexicons = spark.createDataFrame([("polarity", t, float(s)) for t, s in scores.items()], "lexicon string, term string, score double")
    changes = phrases.phrase_changes(lexicons, spark.createDataFrame([("the",)], "term string"))
    assert {r.term: int(r.change) for r in changes.collect()} == {"not bad": 4, "not bad at": 6, "at all": 5, "the end": 6}
    texts = [(1, "Not  bad at all"), (1, "Not  bad at all"), (2, "not bad not bad"), (3, "the end"), (4, "bad"), (5, "")]
    taken = phrases.taken_phrases(spark.createDataFrame(texts, "post_id long, text string"), changes, [2, 3])
    assert {(r.post_id, r.phrases, int(r.change)) for r in taken.collect()} == {(1, 1, 6), (2, 2, 8), (3, 1, 6)}


def test_negation_flip_rate(spark, inputs):
    root, lex, stops, rated = inputs
    negated, flipped = Counter(), Counter()
    for p in rated.values():
        tokens = [t for _, t in brute.tokens(p["text"], stops)]
        turned = [a in ("no", "not", "never") or a.endswith(("n't", "n’t")) for a in ["", *tokens[:-1]]]
        for name in LEXICONS:
            scores = [(lex[name, t], n) for t, n in zip(tokens, turned) if (name, t) in lex]
            negated[name] += any(n for _, n in scores)
            flipped[name] += sign(sum(s for s, _ in scores)) != sign(sum(-s if n else s for s, n in scores))
    got = context_jobs.negation_flip_rate(spark, root).collect()
    assert {r.lexicon: (r.posts, r.negated_posts, r.flipped_posts) for r in got} == {
        name: (len(rated), negated[name], flipped[name]) for name in LEXICONS
    }
    assert all(r.negated_share == pytest.approx(r.negated_posts / r.posts) for r in got if r.posts)


def test_negation_turns_a_score(spark):
    lexicons = spark.createDataFrame([("affect", "good", 1.0), ("affect", "fun", 0.5)], "lexicon string, term string, score double")
    texts = {1: "not good", 2: "isn’t fun good", 3: "good not", 4: "never mind good"}
    tokens = spark.createDataFrame([(i, at, t) for i, text in texts.items() for at, t in enumerate(text.split())], "post_id long, pos int, term string")
    posts = spark.createDataFrame([(i,) for i in texts], "post_id long")
    got = {r.lexicon: r[1:4] for r in spread_reports.negation_flip_rate(posts, tokens, lexicons).collect()}
    assert got == {"affect": (4, 2, 1), "emotion": (4, 0, 0), "hashtag": (4, 0, 0), "polarity": (4, 0, 0)}


def test_repost_amplification(spark, inputs):
    root, _, _, rated = inputs
    copies = defaultdict(dict)
    for p in rows(root, "posts"):
        text, is_repost = p["text"] or "", False
        while text.startswith("RT @") and text[4:].split(" ")[0].endswith(":") and " " in text[4:]:
            text, is_repost = text[4:].split(" ", 1)[1], True
        if is_repost:
            copies[text][p["post_id"]] = p["author_id"]
    posts = Counter(p["text"] for p in rated.values())
    ratings = {p["text"]: p["ratings"] for p in rated.values()}
    want = {(t, ratings[t], n, len(copies[t]), len(set(copies[t].values()))) for t, n in posts.items() if t in copies}
    got = context_jobs.repost_amplification(spark, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_place_venue_sentiment(spark, inputs):
    root, _, _, rated = inputs
    starts, ends = {}, {}
    for r in rows(root, "match_phases"):
        if r["phase"] == "pre_match":
            starts[r["match_id"]] = min(r["start_ts"], starts.get(r["match_id"], r["start_ts"]))
        if r["phase"] == "post_match":
            ends.setdefault(r["match_id"], []).append(r["end_ts"])
    places, want = Counter(p["place"] for p in rated.values()), defaultdict(list)
    for match, start in starts.items():
        end = ends.get(match, [None])
        end = datetime.max.replace(tzinfo=start.tzinfo) if None in end else max(end)
        for p in rated.values():
            if start <= p["ts"] < end:
                place = p["place"] if p["place"] == "NONE" or places[p["place"]] > 1 else "ELSEWHERE"
                want[match, place].append(sign(p["ratings"]))
    got = context_jobs.place_venue_sentiment(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        signs = want[r.match_id, r.place]
        assert (r.posts, r.positive, r.negative, r.neutral) == (len(signs), *(signs.count(s) for s in (1, -1, 0)))
        assert r.net == pytest.approx(sum(signs) / len(signs))


def test_every_prefix_of_a_repost_goes(spark):
    rows_ = [(1, 7, "RT @a: RT @b: hi"), (2, 7, "RT @c: hi"), (3, 8, "RT @c hi"), (4, 8, "hi RT @c: hi"), (5, 9, None)]
    posts = spark.createDataFrame(rows_, "post_id long, author_id long, text string")
    rated = spark.createDataFrame([("hi", 1.0), ("hi", 1.0), ("ho", 0.0)], "Tweet string, ratings double")
    assert [tuple(r) for r in spread_reports.repost_amplification(rated, posts).collect()] == [("hi", 1.0, 2, 2, 1)]
