"""A long list of tracked phrases gives the matches of testing each one."""

import random

import pytest

from moodmill.operators import tracks
from moodmill.plans.inputs import Inputs
from moodmill.operators.posts import spread


@pytest.fixture(scope="module")
def many(spark, odd):
    """Made-up phrases: words and pieces that real texts hold, and odd ones."""
    pick = random.Random(3)
    texts = [r.text for r in Inputs(spark, odd).posts.select("text").where("text <> ''").limit(2000).collect()]
    rows = [(1000, "phrase", "go"), (1001, "words", "!!"), (1002, "phrase", "a"), (1003, "phrase", "no such phrase"), (1004, "phrase", "")]
    for i in range(300):
        text = pick.choice(texts)
        at = pick.randint(0, max(len(text) - 12, 0))
        rows.append((i, "phrase", text[at : at + pick.randint(3, 12)]) if i % 2 else (i, "words", " ".join(pick.choices(text.split() or ["x"], k=2))))
    table = spark.createDataFrame([(*r, True) for r in rows], "track_id long, mode string, phrase string, active boolean")
    return tracks.active_tracks(table)


def test_index_equals_testing_every_track(spark, odd, many, monkeypatch):
    posts = Inputs(spark, odd).posts
    found = {tuple(r) for r in tracks.match_tracked_posts(posts, many).collect()}
    kept = tracks.filter_keywords(posts, many).count()
    monkeypatch.setattr(tracks, "TRACK_CHUNK", 10_000)
    assert found == {tuple(r) for r in tracks.match_tracked_posts(spread(posts), many).collect()} and len(found) > 1000
    assert kept == tracks.filter_keywords(spread(posts), many).count()


def test_rarest_keys():
    listed = [(i, "words", "", ["tarnwick", f"player{i}"]) for i in range(50)] + [(99, "phrase", "abc", ["abc"])]
    assert tracks.track_keys(listed) == {i: f"wplayer{i}" for i in range(50)}
