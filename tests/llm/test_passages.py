import random
import re
from collections import Counter

import pytest

from hirelens.llm import passages
from hirelens.llm.passages import COVERS, remove_repeated_passages


def brute_force(texts, width):
    """The same rule, window by window in plain Python."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1
                for j in range(i, i + width)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def made_up_texts(rng, width):
    passage = [f"p{i}" for i in range(2 * width)]
    texts = [None, "", " \t\n", "one", "é" * 3000]
    for _ in range(60):
        words = [rng.choice("abcdefgh") + rng.choice("xyz") * rng.randrange(3)
                 for _ in range(rng.randrange(4 * width))]
        start = rng.randrange(width)
        at = rng.randrange(len(words) + 1)
        words[at:at] = passage[start:start + rng.randrange(2 * width)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    return texts + texts[5:9] + [" ".join(["same"] * (width + 1))]


@pytest.mark.parametrize("width", [1, 4, 12, 35])
def test_matches_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 2000)  # many chunks
    texts = made_up_texts(random.Random(width), width)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, chunk int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in remove_repeated_passages(docs, width=width).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, width)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, "5 6")], "doc_id int, text string")
    got = sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str)
    assert got == [(3, 2, 0, "5 6"), (None, 40, 40, ""), (None, 40, 40, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert remove_repeated_passages(docs).collect() == []


def test_covers_give_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
