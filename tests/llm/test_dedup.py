"""Exact and near duplicates against brute force, with NULL, empty, repeated and very long texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from cardscope.llm import exact_dedup, near_dedup
from cardscope.llm.bytetext import mix
from cardscope.llm.components import connected_components
from cardscope.llm.store import Workspace
from tests.llm.frames import TaskFrame, documents, prose, task_memory


def test_fuse_filter_holds_its_keys_and_few_others():
    for size in (0, 1, 2, 50, 20_000):
        keys = mix(np.arange(1, size + 1, dtype=np.uint64))
        built = exact_dedup.build_filter(keys)
        assert exact_dedup.may_contain(keys, *built).all()
    assert exact_dedup.may_contain(mix(np.arange(10**6, 10**6 + 50_000, dtype=np.uint64)), *built).mean() < 0.001


def test_exact_groups_equal_brute_force(spark):
    base = [prose(i) for i in range(12)]
    texts = [None, "", " ", "\n\t", *base, *(x.replace(" ", "  \n") for x in base[:6]), base[0], base[0], base[3] * 2000, base[3] * 2000, "a b", "a b"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(i)
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(spark, documents(spark, enumerate(texts))).collect()}
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (ids[0], len(ids), i == ids[0])
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_tables_give_empty_results(spark):
    assert exact_dedup.deduplicate(spark, documents(spark, [])).count() == 0
    assert near_dedup.near_duplicates(spark, documents(spark, [])).count() == 0


def _components(sets, percent):
    part = {i: i for i in sets}

    def top(i):
        while part[i] != i:
            i = part[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                part[y] = x
    return {i: top(i) for i in sets}


def test_near_groups_equal_brute_force_where_members_resemble_partly(spark):
    room, base = random.Random(5), prose(1, 150).split()
    texts = {0: None, 1: "", 2: "one two", 3: "One  two", 4: "\n", 5: prose(2, 30_000)}
    for i in range(6, 150):  # from close variants to texts that resemble the others too little
        words = base.copy()
        for _ in range(room.choice((0, 1, 2, 4, 6, 9))):
            words[room.randrange(len(words))] = f"new{room.randrange(10**6)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(spark, documents(spark, texts.items())).collect()}
    expected = _components(sets, 80)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(x) for i, x in sets.items()}


def test_block_links_connect_all_linked_documents():
    room = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([room.permutation(base)[: 100 - k], room.integers(1000, 10**6, k).astype(np.uint64)])) for k in room.integers(0, 16, 60)]
    links = near_dedup.block_links(np.arange(60), sets, np.ones(60, bool), 80)
    part = _components({i: set(x.tolist()) for i, x in enumerate(sets)}, 80)
    joined = _components({i: {min(i, 10**6)} for i in range(60)}, 101)
    for a, b in links:
        old, new = joined[a], joined[b]
        joined = {i: old if x == new else x for i, x in joined.items()}
    assert {frozenset(i for i in part if part[i] == x) for x in part.values()} == {frozenset(i for i in joined if joined[i] == x) for x in joined.values()}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(Workspace(spark, "chain"), edges).collect()
    assert {r["component"] for r in found} == {1} and len(found) == 40


def test_a_task_holds_little_more_than_a_slice_of_its_texts():
    assert task_memory(near_dedup.signatures(TaskFrame(), 5)) < 80e6
    assert task_memory(near_dedup.shingle_sets(TaskFrame(), 5)) < 80e6


def test_variants_of_one_text_are_compared_with_few_others(spark, monkeypatch):
    """The rows to compare follow the number of variants, not its square."""
    room, base = random.Random(8), prose(3, 150).split()
    texts = [" ".join(base)]
    for i in range(400):
        words = base.copy()
        for _ in range(4 + i % 4):
            words[room.randrange(len(words))] = f"new{room.randrange(10**6)}"
        texts.append(" ".join(words))
    rows, keep = {}, Workspace.keep

    def counted(work, df, name):
        kept = keep(work, df, name)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(Workspace, "keep", counted)
    assert near_dedup.near_duplicates(spark, documents(spark, enumerate(texts))).count() == len(texts)
    assert rows["members"] + rows["cells"] < 12 * len(texts)
