import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import near_duplicates
from hirelens.llm.components import connected_components
from hirelens.llm.near_duplicates import near_duplicate_groups
from hirelens.llm.shingles import Sampler, Shingles, shingle_weights


def groups_by_comparing_all(texts, weights, threshold=0.8):
    """Group index of each text by comparing every pair in plain Python."""
    bags = []
    for t in texts:
        s = Shingles.of(pa.array([t]), 5)
        bags.append(dict(zip(s.hashes.tolist(), (s.counts * weights[s.slots()]).tolist(), strict=True)))
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            both = sum(min(a[k], b[k]) for k in a.keys() & b.keys())
            if both and (both >= threshold * (sum(a.values()) + sum(b.values()) - both) - 1e-6
                         or len(a.keys() & b.keys()) >= threshold * len(a.keys() | b.keys())):
                group = [group[i] if g == group[j] else g for g in group]
    return group


def made_up_texts(rng):
    texts = [None, "", " \n", "two words", "two  words", "other", "x " * 3000]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 300))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 30)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(500)}"
            texts.append(" ".join(copy))
    return texts + texts[-3:] * 3


@pytest.mark.parametrize("block", [8 << 20, 3000])
def test_matches_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)  # clusters of several blocks
    texts = made_up_texts(random.Random(4))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'x' as key")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    expected = groups_by_comparing_all(texts, shingle_weights(docs, 5))
    members = defaultdict(list)
    for i, g in enumerate(expected):
        members[g].append(i)
    for ids in members.values():
        n_texts = len({texts[i] for i in ids}) if (texts[ids[0]] or "").split() else 0
        assert [(got[i].group_id, got[i].n_texts) for i in ids] == [(min(ids), n_texts)] * len(ids)


def test_edits_beside_a_very_common_passage(spark):
    # All texts share 130 words, so the words of an edit weigh far more than the rest.
    common = [f"c{i}" for i in range(130)]
    texts = [" ".join([*common, *(f"t{n}x{i}" for i in range(90))]) for n in range(20)]
    edited = texts[0].split()
    for at in (20, 60, 150, 200):
        edited[at] = "edit"
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(edited)])), "doc_id int, text string")
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert got == {i: i for i in range(20)} | {20: 0}


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "z"), (None, None)],
                                 "doc_id int, text string")
    got = Counter(map(tuple, near_duplicate_groups(docs).collect()))
    assert got == {(None, 7, 1): 1, (7, 7, 1): 2, (None, None, 1): 1, (None, None, 0): 1}
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 1 << 48, 300).astype(np.uint64)
    a, b = rng.random((2, 300)) + 0.2
    sampler = Sampler(3000)
    x, y = (sampler.samples(Shingles(np.array([0, 300]), hashes, w), w)[0] for w in (a, b))
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_components_of_a_graph_with_hubs(spark):
    # Two stars, each with more edges than MIN_HUB, that one edge joins, and a pair apart.
    edges = [(5, n) for n in range(10, 3010)] + [(n, 9000) for n in range(4000, 6500)] + [(3009, 6499), (1, 2)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 1 if n < 3 else 5 for edge in edges for n in edge}
