import random

import pytest

from hirelens.llm.repetitions import collapse_repetitions


def plain_runs(words, min_words, min_repeats):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(min_words, min_repeats * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    texts = [None, "", " \t", "one", "x " * 24, "x " * 23, "a b " * 700, "\x0b" + "漢字 é\n" * 30]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(200):
            phrase = [rng.choice("abcd") for _ in range(rng.randrange(1, 14))]
            words += phrase * rng.choice([1, 1, 2, 3, 5, 9]) + phrase[:rng.randrange(len(phrase))]
        texts.append(rng.choice([" ", "\n "]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("min_words,min_repeats", [(24, 3), (6, 2), (1, 4)])
def test_matches_trying_every_period(spark, min_words, min_repeats):
    texts = made_up_texts(random.Random(min_words))
    docs = spark.createDataFrame([(i if i % 7 else None, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string").selectExpr("*", "'x' as id", "1 as runs")
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, min_words, min_repeats)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i if i % 7 else None, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.kept_text)
           for r in collapse_repetitions(docs, min_words=min_words, min_repeats=min_repeats).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(len(r[2]) for r in got) > 50


def test_empty_table(spark):
    assert collapse_repetitions(spark.createDataFrame([], "doc_id long, text string")).collect() == []
