"""Quality, toxicity and language-model scores: held-out accuracy, exact search and proper chances."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardscope.llm import lm_score, quality, toxicity
from cardscope.llm.byte_trie import END, LONGEST, START, SYMBOLS, TEXT_END, TEXT_END_KEY, GapModel, PrefixNodes, ShortContexts, WordSymbols, short_counts, word_log_chances
from cardscope.llm.bytetext import flatten
from tests.llm.frames import TaskFrame, documents, prose, task_memory

ODD = [(1000, None), (1001, ""), (1002, prose(3, 20_000))]


def test_quality_learns_from_good_and_unlabelled_texts(spark):
    good = {i: prose(i) for i in range(0, 200)}
    bad = {i: " ".join(x.upper() + "!!" for x in prose(i).split()) for i in range(200, 260)}
    docs = documents(spark, [*good.items(), *bad.items(), *ODD])
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(i, 0) for i in range(200, 230)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score_texts(docs, quality.fit(docs, labels)).collect()}
    assert len(found) == 263 and all(0 <= x <= 1 for x in found.values())
    assert min(found[i] for i in range(100, 200)) > 0.3 > max(found[i] for i in range(230, 260))
    all_bad = quality.fit(docs, labels.filter("quality = 0"))
    assert max(r["score"] for r in quality.score_texts(docs, all_bad).collect()) < 0.3
    nothing = quality.fit(docs.limit(0), labels.limit(0))
    assert quality.score_texts(docs.limit(0), nothing).count() == 0


def test_toxicity_finds_marked_texts_and_exact_neighbours(spark):
    insults = ["fooface", "barbrain", "quxhead"]  # made-up insults
    toxic = {i: f"{prose(i)} {insults[i % 3]} {prose(i + 500, 20)} {insults[(i + 1) % 3]}s" for i in range(60)}
    docs = documents(spark, [*toxic.items(), *((i, prose(i)) for i in range(60, 300)), *ODD])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(300) if i % 2], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    found = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, index).collect()}
    assert min(found[i] for i in range(60)) > 0.3 > max(found[i] for i in range(60, 300)) and len(found) == 303
    own = dict(toxic) | {i: prose(i) for i in range(60, 300)}
    examples = [(t, w) for _, t, w in index.vectors(flatten(pa.array([own[i] for i in index.ids.tolist()])))]
    for _, terms, weights in index.vectors(flatten(pa.array(list(toxic.values())))):
        best, likeness = index.nearest(terms, weights)
        query = dict(zip(terms.tolist(), weights.tolist(), strict=True))
        every = np.array([sum(w * query.get(t, 0) for t, w in zip(x.tolist(), y.tolist(), strict=True)) for x, y in examples])
        assert np.allclose(likeness, np.sort(every)[::-1][: len(likeness)], atol=1e-6) and np.allclose(every[best], likeness, atol=1e-6)
    nothing = toxicity.fit(docs.limit(0), labels.limit(0))
    assert {r["score"] for r in toxicity.score_texts(docs, nothing).collect()} == {0.0}


def test_toxicity_adds_up_words_that_are_harmless_alone(spark):
    mild = ["fooface", "barbrain", "quxhead", "zedmug", "wexnose", "vubear"]  # made-up insults
    texts = {i: f"{prose(i)} {' '.join(random.Random(i).sample(mild, 4 if i < 100 else 1))}" for i in range(500)}
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(500) if i % 2], "doc_id long, toxic int")
    docs = documents(spark, texts.items())
    found = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()}
    assert min(found[i] for i in range(0, 100, 2)) > 0.3 > max(found[i] for i in range(100, 500, 2))


def test_chances_of_all_symbols_add_up_to_one():
    words = pa.array(sorted({x for i in range(30) for x in prose(i).lower().split()}))
    counts = np.arange(len(words)) % 7 + 1
    short = ShortContexts({n: tuple(x.astype(t) for x, t in zip(short_counts(words, counts, n), (np.int64, float), strict=True)) for n in range(2, LONGEST + 1)})
    for context in np.unique(WordSymbols.of(words).context)[::50]:
        chance = short.log_chance(np.full(SYMBOLS, context), np.arange(SYMBOLS), np.zeros((LONGEST + 1, SYMBOLS)))
        assert math.isclose((10**chance).sum(), 1)


def test_new_words_are_scored_with_all_contexts(spark):
    room = random.Random(5)
    words = sorted({"".join(room.choices("abcdefghijklmnopqrst", k=8)) for _ in range(40_000)})  # more than 100,000 contexts
    known, new = words[200:], words[:200]
    docs = documents(spark, [(0, " ".join(known)), *enumerate(new, 1)]).withColumn("learn", F.col("doc_id") == 0)
    found = {r["doc_id"]: r["score"] for r in lm_score.score_texts(docs).collect()}
    every, counts = pa.array(known + new), np.array([1] * len(known) + [0] * len(new))
    kept = {n: short_counts(every, counts, n) for n in range(2, LONGEST + 1)}
    short = ShortContexts({n: (np.append(k, TEXT_END_KEY % 512 ** (n + 1)), np.append(c, 1.0)) for n, (k, c) in kept.items()})
    chance = word_log_chances(every, counts, short, PrefixNodes(every, counts).escapes())[len(known) :]

    def gap(before, word):
        first, second = word[:2].encode() if word else (TEXT_END, 0)
        return (before * 512 + first) * 512 + second

    learned = Counter(gap(a[-1:].encode()[0] if a else START, b) for a, b in zip([None, *known], [*known, None], strict=True))
    model = GapModel(np.array(list(learned)), np.array(list(learned.values()), float))
    chance += model.log_chance(np.array([gap(START, x) for x in new])) + model.log_chance(np.array([gap(ord(x[-1]), None) for x in new]))
    assert np.allclose([found[i + 1] - found[1] for i in range(len(new))], chance - chance[0])


def test_what_follows_a_gap_depends_on_the_word_before_and_adds_up_to_one():
    seen = Counter({(ord("a"), ord("x"), ord("y")): 9, (ord("a"), ord("x"), END): 2, (ord("b"), ord("z"), ord("y")): 5, (ord("b"), TEXT_END, 0): 4})
    model = GapModel(np.array([(a * 512 + b) * 512 + c for a, b, c in seen]), np.array(list(seen.values()), float))
    every = [(b, c) for b in range(256) for c in range(SYMBOLS)] + [(TEXT_END, 0), (END, 0)]
    for before in (ord("a"), ord("b"), ord("c"), START):
        chance = 10 ** model.log_chance(np.array([(before * 512 + b) * 512 + c for b, c in every]))
        assert 0.99 < chance[:-1].sum() <= 1 + 1e-9
    after = [model.log_chance(np.array([(ord(x) * 512 + ord("x")) * 512 + ord("y")]))[0] for x in "ab"]
    assert after[0] > after[1] + 0.5


def test_word_order_changes_the_score(spark):
    learned = [(i, " ".join(["stone river", "green apple"][(i + k) % 2] for k in range(20))) for i in range(30)]
    docs = documents(spark, [*learned, (100, "stone river green apple"), (101, "river stone apple green"), (102, "stone river green apple")])
    found = {r["doc_id"]: r["score"] for r in lm_score.score_texts(docs.withColumn("learn", F.col("doc_id") < 100)).collect()}
    assert found[100] > found[101] + 0.5 and found[100] == found[102]


def test_language_model_counts_equal_brute_force(spark):
    texts = dict([*((i, prose(i)) for i in range(40)), *ODD])
    docs = documents(spark, texts.items()).selectExpr("doc_id", "text", "doc_id % 4 != 0 AS learn", "word", "count")
    words = {i: [*(x or "").lower().split(), None] for i, x in texts.items()}
    counts = Counter(x for i, own in words.items() if i % 4 for x in own)
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in lm_score.score_texts(docs).collect()}
    assert len(found) == len(texts)
    for i, own in words.items():
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in own)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9) and found[i]["score"] < 0
    assert lm_score.score_texts(docs.limit(0)).count() == 0


def test_counting_words_holds_little_more_than_a_slice_of_the_texts():
    assert task_memory(lm_score.chunked(TaskFrame())) < 80e6
