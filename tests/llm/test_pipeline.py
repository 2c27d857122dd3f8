"""All stages of the corpus pipeline in sequence, on made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage keeps of invented texts; every third of the labelled ones is toxic."""
    pick, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(3000)]

    def text(n, extra=()):
        return " ".join(pick.choice(["the", "of", "and", *pick.choices(words, k=4), *extra]) for _ in range(n))

    passage = text(51)
    texts = {i: text(120, ["hateslur", "vileword"] * (i % 3 == 0)) for i in range(300)}
    texts |= {400 + i: f"{text(40)} {passage} {text(40)}" for i in range(5)}  # a shared passage
    texts |= {500 + i: texts[1] for i in range(3)} | {600: None, 601: "", 602: "too short", 603: "buy " * 500}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept.append(docs)
    return texts, passage, kept


def test_each_stage_takes_effect(stages):
    texts, passage, kept = stages
    assert all(docs.columns == [c.split()[0] for c in SCHEMA.split(", ")] for docs in kept[:-1])
    good, clean, single, cut = ({r.doc_id: r.text for r in docs.collect()} for docs in kept[:-1])
    assert good.keys() == texts.keys() - {600, 601, 602, 603}
    toxic = {i for i in range(300) if i % 3 == 0}
    assert len(toxic & clean.keys()) < 10 and len(clean) > 195
    assert single.keys() == clean.keys() - {500, 501, 502}
    for i, text in cut.items():
        assert text == single[i] if i < 400 else passage[5:-5] not in text and len(text) < len(single[i]) - len(passage) + 9
    assert {r.doc_id for r in kept[-1].collect()} == cut.keys()
