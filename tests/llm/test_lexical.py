"""Ranked search against a plain statement of its formula, on made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from moodmill.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "The cat SAT on a mat. a-b Über über ÜBER 中文 x_y 12 3.5 \xa0 the the, rare\n 🙂 ca at".split(" ")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 75 + 25 * c.total() * n_docs // n_terms
                    w = floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(2)
    docs = [(i, " ".join(pick.choices(WORDS, k=pick.randint(0, 30)))) for i in range(400)]
    docs += [(500 + i, "the same rare text") for i in range(40)]  # ties
    docs += [(600, None), (601, ""), (602, "cat " * 50_000), (602, "a rare cat"), (None, "rare über rare")]
    items = [(i, " ".join(pick.choices(WORDS, k=pick.randint(1, 12)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (None, "rare cat"), (23, "unseen"), (24, "rare"), (24, "cat")]
    frames = [spark.createDataFrame([(*r, 1) for r in rows], f"{name} long, text string, score int").repartition(4) for name, rows in (("doc_id", docs), ("item_id", items))]
    return docs, items, frames


def test_best_documents(tables):
    docs, items, frames = tables
    found = lexical.search(*frames, k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(ranked(docs, items, 5))


def test_blocks_do_not_change_results(tables, monkeypatch):
    whole = Counter(lexical.search(*tables[2]).collect())
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 200)
    monkeypatch.setattr(lexical, "MATCHES", 50)
    assert Counter(lexical.search(*tables[2]).collect()) == whole


def test_empty_tables(tables):
    docs, items = tables[2]
    assert lexical.search(docs.where("false"), items).count() == 0
    assert lexical.search(docs, items.where("false")).count() == 0
