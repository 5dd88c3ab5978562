import random
import re

import numpy as np
import pytest

from hirelens.llm import contamination
from hirelens.llm.contamination import find_benchmark_passages
from hirelens.llm.fm_index import FMIndex


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, width):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        for i in range(max(len(item) - width + 1, len(item) > 0)):
            phrase = item[i:i + width]
            for j in range(len(words) - len(phrase) + 1):
                if words[j:j + len(phrase)] == phrase:
                    hit.update(range(j, j + len(phrase)))
                    names.update([] if name is None else [str(name)])
    return len(words), sorted(hit), sorted(names)


@pytest.mark.parametrize("width,block,shard", [(13, 1 << 20, 1 << 20), (4, 60, 50), (2, 100, 7)])
def test_matches_brute_force(spark, monkeypatch, width, block, shard):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)  # several passes over the texts
    monkeypatch.setattr(contamination, "SHARD_WORDS", shard)
    rng = random.Random(width)
    pick = lambda n: [rng.choice(["a", "B", "c1", "Ünï", "d-e", "f"]) for _ in range(n)]
    items = [(i, " ".join(pick(rng.randrange(2 * width)))) for i in range(12)]
    items += [(11, items[0][1]), (50, None), (51, "?!"), (52, "f"), (None, "a")]
    texts = [None, "", "...", "F", "x " * 5000]
    for _ in range(60):
        words = pick(rng.randrange(3 * width)) + ["zz"] * rng.randrange(2)
        at = rng.randrange(len(words) + 1)
        texts.append(", ".join(words[:at]) + " " + (rng.choice(items)[1] or "").upper() + " " + " ".join(words[at:]))
    texts += texts[5:8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as items")
    bench = spark.createDataFrame(items, "item_id int, text string")
    rows = {r.doc_id: r for r in find_benchmark_passages(docs, bench, width=width).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        hit = [k for s in r["spans"] for k in range(s.start, s.end)]
        assert (r.n_words, hit, r["items"]) == brute_force(text, items, width), text
        assert r.n_hit == len(hit)


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "x a b y c")], "doc_id int, text string")
    bench = spark.createDataFrame([(None, "a b"), (7, "c")], "item_id int, text string")
    (row,) = find_benchmark_passages(docs, bench).collect()
    assert (row.n_hit, [tuple(s) for s in row.spans], row["items"]) == (3, [(1, 3), (4, 5)], ["7"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert find_benchmark_passages(docs.limit(0), bench).collect() == []
    (row,) = find_benchmark_passages(docs, bench.limit(0)).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 3000)
    index = FMIndex(text, 3)
    phrases = np.array([[1, 2, 0], [3, 3, 3], [2, 0, 0]])
    for phrase, low, high in zip(phrases, *index.search(phrases, (phrases > 0).sum(axis=1)), strict=True):
        phrase = phrase[phrase > 0]
        expected = [i for i in range(len(text)) if list(text[i:i + len(phrase)]) == list(phrase)]
        assert sorted(index.locate(np.arange(low, high))) == expected
