"""Mixing sources, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodmill.llm import mixing

COLUMNS = "doc_id long, text string, source string, target string, key int"


def made_up(n=3000):
    """A hot source, small ones, one with a single long text, and odd rows."""
    pick = random.Random(5)
    rows = [(i, "word\t " * pick.randint(0, 40), pick.choice("aaaaaabé\U0001f642c") + "", "x", 1) for i in range(n)]
    rows += [(n, "long " * 5000, "only", "x", 1), (None, "no id", None, "x", 1), (n + 1, None, "empty", "x", 1)]
    return rows + [(n + 2, "same row " * 3, None, "x", 1)] * 50


def wanted_targets(sizes, share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full, budget = {}, share * sum(sizes.values())
    while True:
        left = budget - sum(full.values())
        level = left / (sum(w for name, w in weight.items() if name not in full) or 1)
        over = {name: most * sizes[name] for name in names if name not in full and weight[name] * level > most * sizes[name]}
        if not over:
            return {name: full.get(name, weight[name] * level) for name in names}
        full |= over


def test_sources_meet_their_targets(spark):
    rows = made_up()
    sizes, taken = Counter(), Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = wanted_targets(sizes)
    frame = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = mixing.mix(frame).collect()
    assert len(found) == len(rows) and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size and row.taken == row.copies * row["size"] + row.part
        taken[row.source] += row.taken
    for source, target in targets.items():
        assert target - 51 <= taken[source] <= target  # the fifty equal rows lose less than a word each
    assert Counter(mixing.mix(frame.repartition(3, "text")).collect()) == Counter(found)


def test_many_sources_need_no_broadcast(spark, monkeypatch):
    frame = spark.createDataFrame(made_up(200), COLUMNS)
    found = Counter(mixing.mix(frame).collect())
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert Counter(mixing.mix(frame).collect()) == found


def test_the_choice_is_spread_over_a_source(spark):
    # Half of a source is wanted: the taken half must not be the first or the last one.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("a").alias("source"))
    taken = defaultdict(int)
    for row in mixing.mix(docs, share=0.5).collect():
        taken[row.doc_id // 1000] += row.taken
    assert sum(taken.values()) == 4000 and all(850 < n < 1150 for n in taken.values())


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert {(r.target, r.taken) for r in mixing.mix(docs).collect()} == {(0.0, 0)}
    assert mixing.mix(docs.where("false")).count() == 0


def test_no_python_in_the_plan(spark):
    plan = mixing.mix(spark.createDataFrame(made_up(20), COLUMNS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
