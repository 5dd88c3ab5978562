"""Search, alerts and skill discovery on small invented postings."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timezone

from hirelens.operators.search import build_index, search
from hirelens.plans.alerts import Profile, new_job_alerts
from hirelens.plans.skill_terms import discover_skill_terms
from tests.test_pay import listings


def plain_terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[a-z0-9]+", text) + re.findall("(?=([一-鿿]{2}))", text)


def test_ranking_equals_scoring_every_posting(spark, tmp_path):
    rng = random.Random(4)
    words = ["資料", "工程師", "Python", "SQL", "b2b", "料工", "é", "K", "。"]
    rows = [(f"j{i}", *(" ".join(rng.choices(words, k=rng.randrange(9))) or None for _ in range(2))) for i in range(80)]
    rows += [("z1", "資料", "SQL"), ("a1", "資料", "SQL"), (None, "資料", "SQL")]
    build_index(spark.createDataFrame(rows, "job_id string, job_title string, job_description string"), str(tmp_path / "i"))
    queries = ["資料工程師 sql", "PYTHON python", "nothing", ""]
    docs = {j: (t, Counter(plain_terms(t) + plain_terms(d))) for j, t, d in rows if j}
    mean = sum(sum(c.values()) for _, c in docs.values()) / len(docs)
    expected = []
    for q in queries:
        scores = []
        for j, (title, counts) in docs.items():
            score = 0
            for t in set(plain_terms(q)) & set(counts):
                d = sum(t in c for _, c in docs.values())
                score += math.log(1 + (len(docs) - d + 0.5) / (d + 0.5)) * 2.2 * counts[t] / (
                    counts[t] + 0.3 + 0.9 * sum(counts.values()) / mean)
            scores += [(-round(score, 6), j, title)] if score else []
        expected += [(q, i + 1, j, title, -s) for i, (s, j, title) in enumerate(sorted(scores)[:7])]
    got = [tuple(r) for r in search(spark, str(tmp_path / "i"), [*queries, queries[0]], k=7).collect()]
    assert sorted(got) == sorted(expected) and len(got) > 10


def test_alerts_rank_new_postings_for_each_day(spark):
    late = datetime(2026, 6, 1, 23, 30, tzinfo=timezone.utc)
    base = {"location": "台北市大安區", "job_title": "python", "salary": "月薪50000元", "crawled_at": late}
    rows = [base | {"job_id": "a"}, base | {"job_id": "b", "job_title": "Python SQL", "salary": "待遇面議"},
            base | {"job_id": "low", "salary": "月薪100元"}, base | {"job_id": "far", "location": "N/A"},
            base | {"job_id": "stored"}, base | {"job_id": "c", "salary": "月薪60000元"}, base | {"job_id": "a", "salary": "月薪90000元"},
            base | {"job_id": "other", "job_title": "clerk"}]
    store = spark.createDataFrame([("stored",)], "job_id string")
    profiles = [Profile("p", ("python", "sql"), ("台北市",), 40000), Profile("any", ("sql",), (), 0)]
    got = sorted((r.profile, r.day, r.rank, r.job_id, r.n_skills, r.salary_avg)
                 for r in new_job_alerts(listings(spark, rows), store, profiles, k=2).collect())
    day = date(2026, 6, 1)
    assert got == [("any", day, 1, "b", 1, None), ("p", day, 1, "b", 2, None), ("p", day, 2, "c", 1, 60000.0)]


def test_words_in_the_place_of_skills_are_found(spark):
    rows = [(f"j{i}", text) for i in range(3) for text in ("熟悉 Python、會 Go、", "熟悉 Dbt、會 Go。")]
    rows += [("j0", "熟悉 Dbt、會 Go。"), ("j9", "熟悉 Rust、"), ("j8", None), ("j7", "C++/C#, 123 a.")]
    got = {r.term: (r.n, r.score) for r in
           discover_skill_terms(spark.createDataFrame(rows, "job_id string, job_description string")).collect()}
    # 'dbt' stands only between the same neighbours as 'python'; 'go' never does.
    assert got == {"dbt": (3, 1.0), "go": (3, 0.0)}
