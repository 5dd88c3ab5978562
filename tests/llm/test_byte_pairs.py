import os
import random
import tracemalloc
from array import array

import pytest
import tiktoken

from hirelens.llm import byte_pairs
from hirelens.llm.byte_pairs import PATTERN, BytePairs, decode_texts, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_matches_the_reference_library(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_STATES", 3000)  # forget on the way
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(0)
    signs = "abcdefgh '  \n\t\x1c\x85\xa0 ,.!?0129²½éèüß漢字かな😀👧́ſKstREve"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in [*texts, "a" * 5000, " " * 3000 + "x", "=" * 999, "<|endoftext|>"]:
        ids = array("I", vocabulary.encode(text))
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert "".join(vocabulary.decode(ids, step=1)) == text


def test_tables(spark, vocabulary):
    texts = [(1, "Ünï x"), (2, None), (None, ""), (1, "Ünï x")]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "1 as ids")
    rows = decode_texts(encode_texts(docs, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (1, "Ünï x"), (1, "Ünï x"), (2, "")]
    assert all(r.n_tokens * 4 == len(r["ids"]) for r in rows)
    assert encode_texts(docs.limit(0), vocabulary).collect() == []


def test_states_take_little_memory(vocabulary):
    rng, fresh = random.Random(1), BytePairs(vocabulary.ranks)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) for _ in range(3000)]
    tracemalloc.start()
    try:
        for word in words:
            fresh.transduce(word.encode())
        size = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert size / len(fresh.states) < 650
