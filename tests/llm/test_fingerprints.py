import random

from pyspark.sql import functions as F

from hirelens.llm.fingerprints import WIDTH, fingerprint, likeness, shared_passages, syncmers


def marks(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [[tuple(s) for s in r[0]] for r in df.orderBy("i").select(syncmers(F.col("text"))).collect()]


def test_syncmers_by_definition(spark):
    words = [f"w{i % 37}" for i in range(200)]
    hashes = [r[0] for r in spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
              .orderBy("i").select(F.xxhash64("w")).collect()]
    (found,) = marks(spark, " ".join(words))
    expected = [i for i in range(len(words) - WIDTH + 1)
                if min(hashes[i:i + WIDTH]) in (hashes[i], hashes[i + WIDTH - 1])]
    assert [place for place, _ in found] == expected


def test_a_passage_is_marked_alike_in_any_text(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    alone, inside = marks(spark, passage, "a b c d e f g " + passage + " h i j")
    assert {(place + 7, h) for place, h in alone} <= set(inside)


def test_fingerprints_and_likeness(spark):
    text = " ".join(f"t{i}" for i in range(400))
    texts = [text, text, text + " more", " ".join(f"u{i}" for i in range(400)), "", None, " \n", "one two", "x " * 50000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", fingerprint(F.col("text")).alias("f")).orderBy("i").collect()
    prints = [r.f for r in rows]
    assert prints[0] == prints[1] and prints[4:7] == [""] * 3 and len(prints[7]) == 8 and len(prints[0]) == 8 * 64
    pairs = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string")
    near = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[1] == 1 and near[2] > 0.9 and near[3] == near[4] == 0


def test_short_texts_without_a_syncmer_are_told_apart(spark):
    texts = [" ".join(f"s{n}x{i}x{j}" for j in range(n)) for n in (5, 6, 7, 8) for i in range(100)]
    prints = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string")
              .select(fingerprint(F.col("text"))).collect()]
    assert "" not in prints and len(set(prints)) == len(texts)


def common_stretches(a, b, least):
    """Maximal equal stretches of two lists of words, by trying every shift: {(start in a, start in b, length)}."""
    found = set()
    for shift in range(-len(a), len(b)):
        start = None
        for i in range(max(0, -shift), min(len(a), len(b) - shift) + 1):
            same = i < len(a) and i + shift < len(b) and a[i] == b[i + shift]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= least:
                    found.add((start, start + shift, i - start))
                start = None
    return found


def test_passages_shared_by_long_texts(spark):
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(1500)] for _ in range(4)]
    for n, (one, other) in enumerate([(0, 1), (0, 2), (1, 3), (2, 3)]):
        at, to, size = rng.randrange(1400), rng.randrange(1400), 30 + 20 * n
        texts[other][to:to + size] = texts[one][at:at + size]
    docs = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(texts)], "doc_id int, text string, hash int")
    got = {(r.query_id, r.doc_id): r for r in shared_passages(docs.where("doc_id < 2"), docs).collect()}
    expected = {(i, j): s for i in (0, 1) for j in range(4) if i != j for s in common_stretches(texts[i], texts[j], 20)}
    assert got.keys() == expected.keys() and len(got) >= 4
    for pair, (start, other, size) in expected.items():
        r = got[pair]
        assert r.doc_start - r.query_start == other - start
        assert 0 <= r.query_start - start <= 3 and 0 <= start + size - r.query_start - r.n_words <= 3


def test_passages_of_odd_rows(spark):
    text = " ".join(f"p{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, "x " * 20000),
                                  (6, "x " * 30000)], "doc_id int, text string")
    got = {(r.query_id, r.doc_id, r.query_start - r.doc_start) for r in shared_passages(docs, docs).collect()}
    assert got == {(1, 2, 0), (2, 1, 0), (5, 6, 0), (6, 5, 0)}
    assert shared_passages(docs.limit(0), docs).collect() == []
