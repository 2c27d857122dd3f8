"""Text jobs against plain statements of their rules, on made-up rows."""

import base64
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import log10

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmill.llm import byte_bpe, languages, neighbours, packing, quality, queries, repeats, simhash, suffix_tree, toxicity
from moodmill.llm.texts import in_fold, read
from moodmill.llm.token_counts import token_counter

WORDS = "the of and Über ça niño it's  \n \t x 12 3.5 <|endoftext|> 中文 🙂 !!! <b> a|b \xa0 \x1c ΑΣ thing thing".split(" ")


def made_up(n=60, seed=1):
    """Invented texts with odd blanks, a passage in many and repeated rows."""
    pick = random.Random(seed)
    passage = "".join(pick.choices("abcdefg hij\né", k=1500))
    rows = [(i, " ".join(pick.choices(WORDS, k=pick.randint(0, 60)))) for i in range(n)]
    rows += [(n + i, passage[pick.randint(0, 500) :][: pick.randint(300, 1000)] + "end" * i) for i in range(20)]
    odd = [(901, None), (902, ""), (903, "a" * 5000), (904, "ab " * 300), (905, passage), (905, passage), (None, passage[9:])]
    return rows + odd


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have the names of results.
    frame = spark.createDataFrame(made_up(), "doc_id long, text string").repartition(3)
    return frame.withColumns({"n_tokens": F.lit("x"), "key": F.lit(1), "spans": F.lit(2), "row": F.lit(3)})


def test_token_counts_and_ids(spark, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    ids = byte_bpe.encoder(spark, ranks)("text").alias("ids")
    rows = docs.select("text", token_counter(spark, queries.tokenizer_file("byte_bpe_50k.json"))(F.col("text")).alias("n"), ids)
    for row in rows.withColumn("back", byte_bpe.decoder(ranks)(F.col("ids"))).collect():
        text = row.text or ""
        assert row.n == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        assert row.ids == whole.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_best_fit_needs_no_more_than_one_by_one():
    pick = random.Random(3)
    for capacity in (10, 50, 100) * 20:
        lengths = [pick.choice([1, 2, 3, 7, pick.randint(1, capacity)]) for _ in range(pick.randint(0, 200))]
        room = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, left in enumerate(room) if left >= length]
            if fitting:
                room[min(fitting, key=room.__getitem__)] -= length
            else:
                room.append(capacity - length)
        plan, used = packing.best_fit(dict(Counter(lengths)), capacity), set()
        for place, after in zip(plan, [*plan[1:], None], strict=True):
            end = after.first_rank if after and after.length == place.length else lengths.count(place.length)
            used.update(place.sequence + k // place.each for k in range(end - place.first_rank))
        assert len(used) == len(room)


def test_packed_pieces(spark, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    rows = queries.packed_pieces(spark, docs).collect()
    found, places = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, r.piece, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    wanted = defaultdict(list)
    for doc_id, text in made_up():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            wanted[doc_id].append((start, start // 4096, len(piece), zlib.crc32(piece.tobytes())))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}
    for places_there in places.values():
        end = 0
        for offset, length in sorted(places_there):
            assert offset == end
            end += length
        assert end <= 4096


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(700)] + [(i, [0.5] * 4) for i in range(700, 1400)]
    odd = [(2000, None), (2050, [None, 1.0, 1.0, 1.0]), (2100, [float("nan")] * 4), (3, [9.0] * 4)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, 5).collect()
    usable = [*rows, odd[3]]
    ids, matrix = np.array([i for i, _ in usable]), np.floor(np.float32([v for _, v in usable]).astype(float) * 256)
    wanted = set()
    for at, (i, _) in enumerate(usable):
        if i % 50 == 0:
            best = sorted((-s, other) for k, (s, other) in enumerate(zip(matrix @ matrix[at], ids, strict=True)) if k != at)
            wanted |= {(i, rank, int(other), int(-s)) for rank, (s, other) in enumerate(best[:5], 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def without_repeated_strings(rows):
    """Each text's bytes outside 400-byte strings that start twice, by brute force."""
    starts = Counter(t[i : i + 400] for _, text in rows for t in [(text or "").encode()] for i in range(len(t) - 399))
    wanted = Counter()
    for doc_id, text in rows:
        whole = (text or "").encode()
        gone = np.zeros(len(whole), bool)
        for i in range(len(whole) - 399):
            if starts[whole[i : i + 400]] > 1:
                gone[i : i + 400] = True
        wanted[doc_id, bytes(np.frombuffer(whole, np.uint8)[~gone])] += 1
    return wanted


@pytest.mark.parametrize("crowd", [0, 1, repeats.CROWD])
def test_repeated_passages(spark, docs, crowd):
    rows = made_up()
    pick = random.Random(5)
    # A footer just under and one just over the length, each after different texts.
    for size in (390, 405):
        footer = "".join(pick.choices("klmnop qr", k=size))
        rows += [(1000 + size + i, "".join(pick.choices("st", k=300)) + footer) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = repeats.repeated_spans(docs, crowd=crowd)
    kept = spans.select("doc_id", repeats.remover()("text", "spans")["kept"].alias("kept")).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in kept) == without_repeated_strings(rows)


def test_repeated_passages_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_SUFFIXES", 10)
    pick = random.Random(6)
    # Invented passages that start alike but belong to different parts, each in two texts.
    passages = ["same start " * 9 + "".join(pick.choices("abcdefg hij", k=900)) for _ in range(40)]
    rows = [(i, "".join(pick.choices("st", k=300)) + passages[i % 40]) for i in range(80)]
    spans = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    kept = spans.select("doc_id", repeats.remover()("text", "spans")["kept"].alias("kept")).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in kept) == without_repeated_strings(rows)


def test_texts_hashed_together_keep_their_own_places():
    texts = [(text or "").encode() for _, text in made_up()]
    together = list(repeats.places(texts, 400))
    alone = [found for text in texts for found in repeats.places([text], 400)]
    assert len(together) == len(texts) and any(len(at) for at, *_ in together)
    for many, one in zip(together, alone, strict=True):
        assert all(np.array_equal(a, b) for a, b in zip(many, one, strict=True))


def test_texts_without_repeats_keep_their_columns(docs):
    rows = made_up()
    shortened = repeats.without_repeats(docs)
    assert shortened.columns == docs.columns and shortened.count() == len(rows)


def test_near_copies(spark, docs):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = [(doc_id, fingerprint(text)) for doc_id, text in made_up()]
    group = {f: f for _, f in marks}
    for a, b in combinations(list(group), 2):
        if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {f: new if g == old else g for f, g in group.items()}
    least = {g: min((d for d, f in marks if group[f] == g and d is not None), default=None) for g in group.values()}
    found = simhash.grouped(docs).collect()
    assert Counter((r.doc_id, r.f % 2**64, r.component_id) for r in found) == Counter((d, f, least[group[f]]) for d, f in marks)
    assert simhash.keep_one(docs).count() == len(set(group.values()))
    named = docs.withColumnRenamed("key", "_text").withColumn("__text", F.lit(1))
    assert simhash.keep_one(named).columns == named.columns


def test_quality_measures(spark, docs):
    def measured(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)

    found = quality.judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter((d, *measured(t)) for d, t in made_up())


def test_clean_texts_in_other_languages_are_kept(spark):
    # Invented sentences, one in a script and one in a language that the first list of stop words lacked.
    russian = "Вечером старый рыбак вернулся домой и рассказал соседям длинную историю о море "
    polish = "Stary rybak wrócił do domu i opowiedział sąsiadom długą historię o morzu "
    rows = []
    for i, text in enumerate((russian, polish, "zxqs vbnd mklf pqrg wxch ")):  # the longer words differ in each round
        rows.append((i, " ".join(w + str(k) * (len(w) > 3) for k in range(13) for w in text.split())))
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {0, 1}


def test_language_model(spark, docs):
    training = ~in_fold(F.col("doc_id"), 10)
    rows, counts = made_up(), Counter()
    for doc_id, text in rows:
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 10:
            counts.update(suffix_tree.tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    wanted = Counter()
    for doc_id, text in rows:
        words = suffix_tree.tokens(text)
        score = sum(log10((counts[w] + 0.1) / total) for w in words)
        wanted[doc_id, len(words), sum(w in counts for w in words), round(score, 3)] += 1
    found = suffix_tree.score(docs, training).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == wanted
    assert all(r.score < 0 for r in found)


def chances_after(words, contexts):
    """Chance of every byte after each context, learned from ``words`` and their numbers."""
    keys, lengths = suffix_tree.windows(words)
    counts = Counter()
    for key, n in zip(keys.tolist(), np.repeat([*words.values()], lengths).tolist(), strict=True):
        counts[key] += n
    after = {c: [int.from_bytes(c[-suffix_tree.DEPTH :] + bytes([s]), "big") for s in range(256)] for c in contexts}
    counts.update(dict.fromkeys((k for keys in after.values() for k in keys), 0))
    symbols, n = np.array([*counts]), np.array([*counts.values()])
    chance = dict(zip(counts, suffix_tree.symbol_chances(symbols, n, range(suffix_tree.DEPTH + 1), 1 / 256), strict=True))
    return {c: [chance[k] for k in keys] for c, keys in after.items()}


def test_tree_gives_probabilities():
    chances = chances_after({b"banana": 250, b"bandana": 150, b"\n": 100}, [b" ban", b" b", b"q", b"", b"anana"])
    for after in chances.values():
        assert sum(after) == pytest.approx(1, abs=1e-9)
    assert chances[b" b"][ord("a")] > 0.99 and chances[b"anana"][ord(" ")] > 0.99


def test_rare_symbols_count_in_large_collections():
    words = {b"aq" + s: n for s, n in ((b"x", 50_000), (b"y", 54_000))} | {b"the": 10**10}
    after = chances_after(words, [b"\0\0 aq"])[b"\0\0 aq"]
    assert after[ord("x")] == pytest.approx(50 / 104, abs=0.001)


def test_words_depend_on_the_word_before(spark):
    rows = [(i, "red car blue sky") for i in range(40)] + [(100, "red car blue sky"), (101, "blue red sky car")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in suffix_tree.score(frame, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 1


def test_chances_after_a_word_add_up():
    alone, together = np.log10([0.5, 0.3, 0.2]), np.array([7, 0, 3])
    assert (10 ** suffix_tree.after_word(together, np.full(3, 10), alone)).sum() == pytest.approx(1)
    assert suffix_tree.after_word(np.zeros(3), np.zeros(3), alone) == pytest.approx(alone)


def test_groups_do_not_change_scores(spark, docs, monkeypatch):
    def scores():
        found = suffix_tree.score(docs, ~in_fold(F.col("doc_id"), 10)).collect()
        return Counter((r.doc_id, r.n_tokens, r.n_known, round(r.score, 6)) for r in found)

    whole = scores()
    monkeypatch.setattr(suffix_tree, "GROUP_TEXTS", 7)
    monkeypatch.setattr(suffix_tree, "GROUP_WORDS", 5)
    assert scores() == whole


def test_learned_models_on_held_out_rows(spark, sf001):
    docs = read(spark, sf001, "documents")
    held_out = in_fold(F.col("doc_id"), 5)
    model = languages.train(docs.where(~held_out), queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    named = docs.where(held_out).select("lang", languages.identifier(spark, model)("text").alias("r"))
    assert named.agg(F.avg((F.col("lang") == F.col("r.lang")).cast("int"))).first()[0] > 0.97
    scored = queries.document_toxicity(spark, sf001).where("held_out").join(read(spark, sf001, "labels"), "doc_id")
    means = {r.toxic: r.score for r in scored.groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > 2 * means[0]


def test_words_sum_all_segmentations():
    pieces = languages.Pieces([b" th", b"the", b"e thing", b"ing that is long", b"in", b"g"])
    draw = np.random.default_rng(0)
    chances = np.vstack([draw.random((pieces.n, 2)) / 50, [[0, 0]]])
    number = {}
    for word in (b"e thing", b"ing that is long", b" th", b"the", b"in", *(bytes([b]) for b in range(256))):
        number[word] = pieces.lattice(np.frombuffer(word, np.uint8)[None])[-1][0, 0]

    def every_way(text):  # each way to cut the text, one by one
        return sum((chances[number[text[:n]]] * every_way(text[n:]) for n in range(1, len(text) + 1) if text[:n] in number), np.zeros(2)) if text else np.ones(2)

    for word in ("thing", "thething", "ing that is long", "g"):
        ((_, rows),) = languages.by_length([word])
        found = languages.log_chances(pieces.lattice(rows), chances)[0]
        assert found == pytest.approx(np.log(every_way(b" " + word.encode())))
    ((_, rows),) = languages.by_length(["q" * 3000])  # far below the least number that is not 0
    assert languages.log_chances(pieces.lattice(rows), chances)[0] == pytest.approx(np.log(chances[[number[b" "]] + [number[b"q"]] * 3000]).sum(axis=0))


def test_texts_without_letters_have_no_language(spark):
    chances = np.full((257, 2), 1 / 256)
    chances[256] = 0
    identify = languages.identifier(spark, (["de", "en"], [], chances))
    texts = [None, "", " 12 3.5", "½ ² ①", "x" * 3000, "中文"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").select("doc_id", identify("text").alias("r"))
    assert {r.doc_id: r.r.lang for r in rows.collect()} == dict(enumerate(["und"] * 4 + ["de"] * 2))


def test_rare_languages_are_learned(spark):
    # Made-up texts: one document in 2,000 is in the second language.
    texts = F.when(F.col("id") == 7, "der hund und die katze").otherwise("the dog and the cat")
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), texts.alias("text"))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == 7, "de").otherwise("en"))
    model = languages.train(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), rows=20)
    named = docs.where("doc_id in (7, 8)").orderBy("doc_id").select(languages.identifier(spark, model)("text")["lang"])
    assert [lang for (lang,) in named.collect()] == ["de", "en"]


def test_empty_tables(spark, docs):
    empty = docs.where("false")
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert languages.train(empty.withColumn("lang", F.lit("en")), ranks)[0] == []
    nobody = empty.select("doc_id", F.lit(1).alias("toxic"))
    assert len(toxicity.train(docs, nobody)[0]) == 0
    assert queries.packed_pieces(spark, empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert simhash.keep_one(empty).count() == 0
    assert suffix_tree.score(empty, F.lit(True)).count() == 0
    assert quality.keep_good(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.lit(True), 5).count() == 0
