import os
import random

from pyspark.sql import functions as F

from hirelens.llm.toxicity import score, train


def test_ranks_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(docs, labels.where(~held_out))
    rows = score(docs.where(held_out), model).join(labels, "doc_id").collect()
    toxic = [r.score for r in rows if r.toxic]
    clean = [r.score for r in rows if not r.toxic]
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / len(toxic) / len(clean)
    caught, wrong = sum(t >= 0.3 for t in toxic), sum(c >= 0.3 for c in clean)
    print(above, caught, len(toxic), wrong, len(clean))
    assert all(0 <= r.score <= 1 for r in rows) and above > 0.85
    assert caught > 0.7 * len(toxic) and wrong < 0.05 * len(clean)


def test_odd_rows(spark):
    rng = random.Random(1)
    # Sentences made up for the test; "blarg" stands for an insult.
    rows = [(i, " ".join(rng.choice(["good", "day", "you", "are", "here"]) for _ in range(20)) + " blarg" * (i % 4 == 0),
             int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train(labelled.drop("toxic"), labelled.drop("text").union(spark.createDataFrame(
        [(None, 1), (1, None), (999, 1)], "doc_id int, toxic int")))
    texts = [(1, None), (2, ""), (None, "you blarg"), (3, "good day"), (3, "good day"), (4, "a" * 100_000)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "'x' as score", "0 as values")
    got = {(r.doc_id): r.score for r in score(docs, model).collect()}
    assert score(docs, model).count() == len(texts)
    assert got[None] > 0.9 and got[3] < 0.1 and 0 <= got[1] == got[2] <= 1
    assert score(docs.limit(0), model).collect() == []


def test_few_labels_still_tell_texts_apart(spark):
    # Sentences made up for the test.
    rows = [(i, "what a nice day it is here " * 3 + ("you stupid idiot" if i % 12 == 0 else "my friend"), int(i % 12 == 0))
            for i in range(90)]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = {r.doc_id: r.score for r in score(labelled, train(labelled, labelled)).collect()}
    assert min(got[i] for i in range(0, 90, 12)) > 0.3 > max(got[i] for i in range(90) if i % 12)


def test_without_labels_insults_make_the_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "you idiot"), (3, None)], "doc_id int, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        got = {r.doc_id: r.score for r in score(docs, train(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))).collect()}
        assert got[1] == got[3] == 0 and got[2] > 0.9
