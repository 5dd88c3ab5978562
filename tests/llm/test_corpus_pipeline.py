import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, content string"
CLEAN = "The harbour was quiet that morning and the boats lay still beside the long grey wall."


def documents(spark, *rows):
    """Documents with extra columns that are named like the stages' own."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "r", "c") for i, t in rows], SCHEMA)


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_toxic_texts_go_whatever_their_id(spark, small_dir):
    # Made up for the test: one insult after another.
    toxic = "you are a stupid idiot, shut up you pathetic moron! " * 5
    docs = documents(spark, (1, CLEAN), (1, toxic), (None, toxic), (2, toxic), (3, None), (None, CLEAN), (4, ""))
    labelled = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.unionByName(labelled, allowMissingColumns=True)
    got = [x for x in kept(pipeline.drop_toxic, spark, docs, small_dir)]
    assert toxic not in {t for _, t in got}
    assert {(1, CLEAN), (None, CLEAN), (3, None), (4, "")} <= set(got)


def test_one_row_of_each_group_of_copies_stays(spark, small_dir):
    docs = documents(spark, (5, CLEAN), (5, CLEAN), (None, CLEAN), (3, CLEAN), (None, "two words"), (None, "two words"),
                     (8, None), (8, None), (9, "another text"))
    assert kept(pipeline.drop_near_duplicates, spark, docs, small_dir) == sorted(
        [(3, CLEAN), (None, "two words"), (8, None), (8, None), (9, "another text")], key=str)


def test_benchmark_texts_go_whatever_their_id(spark, small_dir):
    item = next(r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
                if len((r.text or "").split()) > 20)
    docs = documents(spark, (1, item), (None, item), (1, CLEAN), (None, None))
    assert kept(pipeline.drop_contaminated, spark, docs, small_dir) == [(1, CLEAN), (None, None)]


def test_secrets_are_hidden_and_nothing_is_dropped(spark, small_dir):
    # The password is made up for the test.
    docs = documents(spark, (1, "password=hunter2hunter2 ok"), (None, CLEAN), (1, None))
    assert kept(pipeline.hide_secrets, spark, docs, small_dir) == sorted(
        [(1, "[secret] ok"), (None, CLEAN), (1, None)], key=str)


@pytest.mark.parametrize("name, stage", pipeline.STAGES[1:])
def test_empty_table(spark, small_dir, name, stage):
    assert stage(spark, documents(spark, (1, "x")).limit(0), small_dir).collect() == []


def test_tokens_of_every_row(spark, small_dir):
    assert os.environ["TOKENIZER_DIR"]
    got = pipeline.encode(spark, documents(spark, (1, "one two"), (None, None)), small_dir).collect()
    assert {r.doc_id: r.n_tokens > 0 for r in got} == {1: True, None: False}
