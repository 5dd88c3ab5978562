import os
from datetime import datetime

import pandas as pd

from hirelens import queries as Q
from hirelens.operators import postings as P
from hirelens.operators.positions import slice_by_position, with_position


def test_positions_match_sorted_order(spark):
    keys = [5, 3, 99, 1, 42, 7, 8, 1000, 2, 64]
    df = spark.createDataFrame([(k,) for k in keys], "seq long").repartition(3)
    got = {r.seq: r.position for r in with_position(df, "seq").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}
    for start, end in [(0, 3), (2, 2), (4, 100), (9, 10)]:
        rows = sorted(r.seq for r in slice_by_position(df, "seq", start, end).collect())
        assert rows == sorted(keys)[start:end]


def test_positions_over_many_partitions(spark):
    df = spark.range(0, 300, 3).withColumnRenamed("id", "seq").repartition(4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = {r.seq: r.position for r in with_position(df, "seq").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {k: k // 3 for k in range(0, 300, 3)}


def _listings(spark):
    rows = [
        (1, "a", "u1", "t1"), (2, "b", "u1", "t2"), (3, "a", "u1", "t3"), (4, "a", "u2", "t4"),
        (5, "N/A", "u2", "t5"), (6, "c", "u2", "t6"), (7, "b", "u3", "t7"), (8, None, "u3", "t8"),
    ]
    return spark.createDataFrame(rows, "seq long, job_id string, source_url string, job_title string")


def test_keep_first_rules(spark):
    lst = _listings(spark)
    page = {(r.source_url, r.job_id): r.seq for r in P.dedup_within_page(lst).collect()}
    assert page == {("u1", "a"): 1, ("u1", "b"): 2, ("u2", "a"): 4, ("u2", "c"): 6, ("u3", "b"): 7}
    first = {r.job_id: r.seq for r in P.union_dedup(lst).collect()}
    assert first == {"a": 1, "b": 2, "c": 6}
    # Splitting into batches does not change the result.
    split = P.union_dedup(lst.where("seq > 4"), lst.where("seq <= 4"))
    assert {r.job_id: r.seq for r in split.collect()} == first


def test_new_postings_and_queue(spark):
    lst = _listings(spark)
    store = spark.createDataFrame([("a",), ("N/A",), ("B",)], "job_id string")
    assert sorted(r.job_id for r in P.known_job_ids(store).collect()) == ["B", "a"]
    new = sorted((r.seq, r.job_id) for r in P.new_postings(lst, store).collect())
    assert new == [(2, "b"), (6, "c"), (7, "b")]
    queue = {r.job_id: (r.seq, r.detail_url) for r in P.detail_fetch_queue(lst, store).collect()}
    assert queue == {"b": (2, "https://jobs.example/job/b"), "c": (6, "https://jobs.example/job/c")}


def test_merge_is_idempotent_and_order_free(spark):
    store = spark.createDataFrame([("a", "old"), ("N/A", "x")], "job_id string, job_title string")
    batch = spark.createDataFrame([(3, "b", "new b"), (1, "a", "new a"), (2, "b", "first b"),
                                   (4, "c", "c")], "seq long, job_id string, job_title string")
    merged = P.merge_into_store(store, batch)
    rows = {(r.job_id, r.origin): (r.seq, r.job_title) for r in merged.collect()}
    assert rows == {("a", "store"): (None, "old"), ("N/A", "store"): (None, "x"),
                    ("b", "batch"): (2, "first b"), ("c", "batch"): (4, "c")}
    again = P.merge_into_store(merged.drop("origin", "seq"), batch)
    assert again.count() == merged.count()
    parts = P.merge_into_store(P.merge_into_store(store, batch.where("seq <= 2")).drop("origin", "seq"),
                               batch.where("seq > 2"))
    assert sorted(r.job_id for r in parts.collect()) == sorted(r.job_id for r in merged.collect())


def test_enrich_matches_brute_force(spark, small_dir):
    got = {r.seq: r for r in Q.enrich_listings(spark, small_dir).collect()}
    lst = pd.read_parquet(os.path.join(small_dir, "listings.parquet"))
    det = pd.read_parquet(os.path.join(small_dir, "job_details.parquet"))
    det = det.assign(_d=det.job_description.fillna("\U0010ffff" * 3))
    det = det.sort_values(["job_id", "crawled_at", "_d"], ascending=[True, False, True])
    latest = det.drop_duplicates("job_id", keep="first").set_index("job_id")
    want = {}
    for _, r in lst.iterrows():
        if r.job_id in ("N/A",) or r.job_id is None or r.job_id not in latest.index:
            continue
        want[r.seq] = latest.loc[r.job_id]
    assert set(got) == set(want) and len(got) > 0
    for seq, d in want.items():
        assert got[seq].job_description == d.job_description
        assert got[seq].remote_work == d.remote_work


def test_repair_takes_the_latest_value_found_for_each_field(spark):
    fields = P.DETAIL_FIELDS
    lists = {"job_categories", "tools", "work_skills"}
    schema = ", ".join(f"{c} {'array<string>' if c in lists else 'string'}" for c in fields)

    def row(**values):
        return tuple(values.get(c) for c in fields)

    store = spark.createDataFrame([
        ("a", *row(job_description="kept", languages="未知", tools=["--"], work_skills=["--", "x"])), ("b", *row()),
        (None, *row())], "job_id string, " + schema)
    details = spark.createDataFrame([
        ("a", datetime(2026, 1, 1), *row(job_description="new", languages="早", tools=["b"], work_shift="日班")),
        ("a", datetime(2026, 1, 3), *row(languages="--", tools=["b", "a"], bt_exp="無")),
        ("a", datetime(2026, 1, 3), *row(languages="N/A", tools=["a", "z"], bt_exp="無")),
        ("N/A", datetime(2026, 1, 3), *row(languages="x"))], "job_id string, crawled_at timestamp, " + schema)
    repaired = P.repair_details(store, details.unionAll(details))
    got = {r.job_id: r for r in repaired.collect()}
    assert got["a"].filled == ["work_shift", "bt_exp", "languages", "tools"]
    assert (got["a"].job_description, got["a"].languages, got["a"].tools, got["a"].work_skills) == (
        "kept", "早", ["a", "z"], ["--", "x"])
    assert got["b"].filled == got[None].filled == [] and got[None].languages is None
    again = P.repair_details(repaired.drop("filled"), details)
    assert all(r.filled == [] for r in again.collect())
