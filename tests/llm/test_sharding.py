from collections import defaultdict

import numpy as np
import pytest

from hirelens.llm.sharding import permute, shard_rows


@pytest.mark.parametrize("n", [0, 1, 2, 5, 64, 1000, 4097])
def test_is_a_permutation(n):
    out = permute(np.arange(n), n, seed=7)
    assert sorted(out) == list(range(n))
    assert n < 64 or (out != permute(np.arange(n), n, seed=8)).any()
    # One row's place needs no other row.
    assert all(permute(np.array([i]), n, seed=7)[0] == out[i] for i in range(0, n, 97))


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i if i % 50 else None, "x", i) for i in range(1003)] + [(5, "x", 5)] * 3,
                                 "doc_id int, text string, slot int").selectExpr("*", "7 as _number", "8 as _row")
    got = shard_rows(rows, "doc_id", n_shards=10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {(r._number, r._row) for r in got} == {(7, 8)}
    assert len(got) == 1006 and sorted(slots) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_rows(rows.repartition(5).where("doc_id is not null and doc_id != 5"), "doc_id", n_shards=10)
    other = shard_rows(rows.where("doc_id is not null and doc_id != 5"), "doc_id", n_shards=10)
    assert sorted(again.collect()) == sorted(other.collect())


def test_empty_table(spark):
    assert shard_rows(spark.range(0), "id", n_shards=4).collect() == []
