from datetime import datetime, timedelta

from hirelens.operators.html_dom import parse
from hirelens.operators.postings import append_to_store
from hirelens.plans.history import (crawl_coverage, posting_change_history, posting_lifetimes, skill_pair_counts,
                                    stale_postings)
from hirelens.session import scratch_path

DAY = [datetime(2026, 9, d) for d in range(1, 30)]


def test_skill_pairs_count_each_posting_once(spark):
    rows = [("a", "Python SQL"), ("a", "python sql"), ("a", "etl"), ("b", "MySQL"), ("N/A", "python sql"), ("c", None)]
    got = {(r.skill_a, r.skill_b): r.n for r in
           skill_pair_counts(spark.createDataFrame(rows, "job_id string, job_title string")).collect()}
    assert got[("python", "sql")] == 1 and got[("etl", "python")] == 1
    assert all(a < b for a, b in got)


def test_stale_postings(spark):
    store = spark.createDataFrame([("a", DAY[0]), ("b", DAY[0]), ("c", DAY[9]), ("N/A", DAY[0])],
                                  "job_id string, stored_at timestamp")
    seen = spark.createDataFrame([("b", DAY[8]), ("b", DAY[1]), ("a", DAY[4])], "job_id string, seen_at timestamp")
    assert stale_postings(store, seen, "2026-09-05").collect() == [("a", DAY[0], DAY[4])]
    assert stale_postings(store, seen, "2026-09-09").count() == 2


def test_stale_postings_use_utc_days_in_any_time_zone(spark):
    late = datetime.fromisoformat("2026-09-05T20:00:00+00:00")
    store = spark.createDataFrame([("a", late)], "job_id string, stored_at timestamp")
    seen = store.limit(0).withColumnRenamed("stored_at", "seen_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        assert stale_postings(store, seen, "2026-09-05").count() == 1
        assert stale_postings(store, seen, "2026-09-04").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_value_that_returns_starts_a_new_version(spark):
    rows = [(4, "a", "x", "月薪40,000元", DAY[3]), (1, "a", "x", "月薪40,000元", DAY[0]), (2, "a", "x", "月薪40,000元", DAY[1]),
            (3, "a", "x", "月薪50,000元", DAY[2]), (5, "b", "y", None, DAY[0]), (6, "N/A", "z", None, DAY[0])]
    df = spark.createDataFrame(rows, "seq long, job_id string, job_title string, salary string, crawled_at timestamp")
    for c in ("company", "industry", "location", "experience", "education", "tags"):
        df = df.selectExpr("*", f"'N/A' as {c}")
    got = [(r.job_id, r.version, r.valid_from, r.valid_to, r.n_seen, r.pay_change)
           for r in posting_change_history(df).orderBy("job_id", "version").collect()]
    assert got == [("a", 1, DAY[0], DAY[2], 2, None), ("a", 2, DAY[2], DAY[3], 1, 10000.0),
                   ("a", 3, DAY[3], None, 1, -10000.0), ("b", 1, DAY[0], None, 1, None)]


def test_coverage_of_result_pages(spark):
    searches = spark.createDataFrame([(1, "u", "q", 1, 4), (2, "u", "q", 3, 1), (3, "u", "q", 1, None)],
                                     "search_id long, base_url string, query_params string, start_page int, end_page int")
    tries = spark.createDataFrame([("u?q&page=1", DAY[0], True), ("u?q&page=1", DAY[1], False), ("u?q&page=2", DAY[2], True),
                                   ("u?q&page=9", DAY[2], True)], "url string, fetched_at timestamp, failed boolean")
    got = [(r.page, r.status, r.attempts, r.last_fetched) for r in crawl_coverage(searches, tries).orderBy("page").collect()]
    assert got == [(1, "saved", 2, DAY[1]), (2, "failed", 1, DAY[2]), (3, "missing", 0, None), (4, "missing", 0, None)]


def test_lifetimes_count_open_postings_as_at_risk(spark):
    # Closed after 0, 3 and 3 days; open after 2 and 20.
    days = {"a": (0, 0), "b": (0, 3), "c": (1, 4), "d": (60, 62), "e": (45, 65), "z": (0, 5)}
    start = datetime(2026, 6, 1, 12)
    listings = [(i, j, "X" if j != "z" else "N/A", start + timedelta(days=first)) for i, (j, (first, _)) in enumerate(days.items())]
    listings += [(99, "a", "Y", start), (98, "N/A", "X", start + timedelta(days=65))]
    seen = [(j, start + timedelta(days=last)) for j, (_, last) in days.items()] + [("unknown", start)] * 2
    got = posting_lifetimes(
        spark.createDataFrame(listings, "seq long, job_id string, industry string, crawled_at timestamp"),
        spark.createDataFrame(seen, "job_id string, seen_at timestamp")).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [("X", 0, 5, 1), ("X", 3, 3, 2)]
    assert abs(got[0].survival - 0.8) < 1e-12 and abs(got[1].survival - 0.8 / 3) < 1e-12


def test_appending_twice_adds_nothing(spark):
    path = scratch_path(spark, "store")
    spark.createDataFrame([("a", None, "old"), (None, None, "no id")], "job_id string, seq long, job_title string") \
        .write.parquet(path)
    batch = spark.createDataFrame([("a", 1, "new"), ("b", 3, "later"), ("b", 2, "first"), (None, 4, "x")],
                                  "job_id string, seq long, job_title string").selectExpr("*", "1 as extra")
    expected = {("a", None, "old"), (None, None, "no id"), ("b", 2, "first")}
    for _ in range(2):
        rows = append_to_store(batch, path).collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == 3


def test_unclosed_tags():
    deep = parse("<div>" * 5000 + "x")
    assert deep.text() == "x"
    first = lambda html, tag: parse(html).find(lambda e: e.tag == tag).text()
    assert first("<a>台北<a>2年</a>", "a") == "台北"
    assert first("<p>one<p>two", "p") == "one"
    assert first("<ul><li>one<li>two</ul>", "li") == "one"
    assert first("<ul><li>one<ul><li>in</ul></ul>", "li") == "onein"
