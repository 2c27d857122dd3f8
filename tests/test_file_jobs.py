"""The batch job from raw files, on made-up files and posts."""

from datetime import datetime

import pytest

from moodmill.cli import main
from moodmill.plans.file_jobs import rate_files
from moodmill.sources.tables import POSTS_SCHEMA

FILES = {
    "emotion_lines": ["# a comment", "good\tjoy\t1", "bad\tfear\t1", "so\tjoy\t0", ""],
    "hashtag_lines": ["joy\tgood\t0.5", "fear\tbad\tNaN"],
    "polarity_lines": ["good\t0.5\tx\t1", "good\t0.75\tx\t1"],
    "affect_lines": ["term,category,source,weight", "good,a,b,1"],
    "stopword_lines": ["the,a,,the", "an"],
}
WANTED = {
    "emotion_lines": (5, 2, 2), "hashtag_lines": (2, 1, 1), "polarity_lines": (2, 0, 1), "affect_lines": (2, 1, 1),
    "stopword_lines": (2, 0, 3), "posts": (5, 2, 2),
}


@pytest.fixture()
def raw(spark, tmp_path):
    t = datetime(2026, 9, 1)
    rows = [(1, "club good", "en"), (1, "club good", "en"), (2, None, "en"), (3, "club", None), (4, "club a bad", "en")]
    posts = [(i, t, t, 5, text, lang, None, None) for i, text, lang in rows]
    spark.createDataFrame(posts, POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts")
    tracks = [(1, "club", "phrase", True, t)]
    tracks = spark.createDataFrame(tracks, "track_id long, phrase string, mode string, active boolean, created_ts timestamp")
    tracks.write.parquet(f"{tmp_path}/tracks")
    return {name: f"{tmp_path}/{name}.txt" for name in FILES}, tracks, tmp_path


def write(paths, line_end, files=FILES):
    for name, lines in files.items():
        with open(paths[name], "w", newline="") as file:
            file.write("".join(line + line_end for line in lines))


def test_every_row_is_accounted_for(spark, raw):
    paths, tracks, folder = raw
    for line_end in ("\n", "\r\n"):  # the second run replaces the first one's output
        write(paths, line_end)
        counts = rate_files(spark, paths, f"{folder}/posts", tracks, f"{folder}/out").collect()
        assert {r.source: (r.rows_in, r.set_aside, r.rows_out) for r in counts} == WANTED
        rated = spark.read.parquet(f"{folder}/out/rated")
        assert {(r.post_id, r.ratings) for r in rated.collect()} == {(1, 1.0), (4, 0.0)}
        aside = spark.read.parquet(f"{folder}/out/unusable_lines").where("file = 'emotion_lines'")
        assert {(r.line_no, r.line) for r in aside.collect()} == {(1, "# a comment"), (5, "")}
        assert {r.post_id for r in spark.read.parquet(f"{folder}/out/unusable_posts").collect()} == {2, 3}


def test_strict_run_names_the_line_and_writes_nothing(spark, raw):
    paths, tracks, folder = raw
    write(paths, "\n")
    with pytest.raises(ValueError, match="emotion_lines, line 1: missing_field: '# a comment'"):
        rate_files(spark, paths, f"{folder}/posts", tracks, f"{folder}/out", strict=True)
    assert not (folder / "out").exists()
    write(paths, "\n", FILES | {"emotion_lines": ["good\tjoy\t1"], "hashtag_lines": ["joy\tgood\t0.5"]})
    names = {"emotion": "emotion_lines", "hashtag": "hashtag_lines", "polarity": "polarity_lines", "affect": "affect_lines", "stopwords": "stopword_lines"}
    given = [part for name, table in names.items() for part in (f"--{name}", paths[table])]
    assert main(["run", *given, "--posts", f"{folder}/posts", "--tracks", f"{folder}/tracks", "--out", f"{folder}/out", "--strict"]) == 0
    assert spark.read.parquet(f"{folder}/out/rated").count() == 2
