"""Pay reports against plain computations on small made-up listings."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.plans import pay
from hirelens.plans.features import build_features
from hirelens.sources.tables import LISTINGS

MONDAY = datetime(2026, 6, 1, 12, tzinfo=timezone.utc)


def listings(spark, rows):
    """Listings with the given fields; the others are absent."""
    rows = [dict.fromkeys(LISTINGS.fieldNames(), "N/A") | {"seq": i, "page": 1, "card_pos": 0, "crawled_at": MONDAY} | r
            for i, r in enumerate(rows)]
    return spark.createDataFrame([[r[c] for c in LISTINGS.fieldNames()] for r in rows], LISTINGS)


def test_cube_tells_subtotals_from_missing_values(spark):
    rows = [{"job_id": "a", "industry": "X", "location": "L", "experience": "1年以上", "salary": "月薪30,000元"},
            {"job_id": "a", "industry": "Y", "location": "L", "experience": "1年以上", "salary": "月薪50,000元"},
            {"job_id": "b", "industry": "N/A", "location": "L", "experience": "9年以上", "salary": "月薪70,001元"},
            {"job_id": "N/A", "industry": "X", "location": "M", "experience": "1年以上", "salary": "月薪40,000元"}]
    got = {tuple(r)[:6]: tuple(r)[6:] for r in pay.pay_cube(build_features(listings(spark, rows))).collect()}
    assert got[False, False, False, None, None, None] == (4, 2, 190001 / 4, 45000.0)
    assert got[True, False, False, None, None, None] == (1, 1, 70001.0, 70001.0)
    assert got[True, False, False, "X", None, None] == (2, 1, 35000.0, 35000.0)
    assert got[False, True, True, None, "L", None] == (1, 1, 70001.0, 70001.0)
    for subset in {k[:3] for k in got}:
        assert sum(v[0] for k, v in got.items() if k[:3] == subset) == 4
    assert len({k[:3] for k in got}) == 8


def plain_starts(y):
    """The best levels by trying all of them."""
    n, tried = len(y), []
    v = sum((b - a) ** 2 for a, b in zip(y, y[1:], strict=False)) / (2 * (n - 1))
    for k in range(n // 4):
        for cuts in combinations(range(4, n - 3), k):
            starts = [0, *cuts]
            parts = [y[a:b] for a, b in zip(starts, [*cuts, n], strict=True)]
            if min(map(len, parts)) >= 4:
                tried.append((sum(sum((x - np.mean(p)) ** 2 for x in p) for p in parts) + k * 3 * math.log(n) * v, starts))
    least = min(t[0] for t in tried)
    return min((s for c, s in tried if c <= least + 1e-9), key=lambda s: (len(s), s))


@pytest.mark.parametrize("n", [8, 13, 22])
def test_levels_are_the_best_of_all(n):
    rng = random.Random(n)
    for _ in range(25):
        levels = [rng.choice([0, 0.3, 1]) for _ in range(4)]
        y = np.array([levels[i * 4 // n] + rng.choice([0, 0.05, 0.4]) * rng.gauss(0, 1) for i in range(n)])
        assert pay.level_starts(y) == plain_starts(y.tolist())
    assert pay.level_starts(np.ones(n)) == [0] and pay.level_starts(np.arange(7.0)) == [0]


def test_shift_points_find_a_planted_shift_and_none_in_a_flat_series(spark):
    rows = [{"industry": name, "crawled_at": MONDAY + timedelta(weeks=w, days=w % 7),
             "salary": f"月薪{40000 + 100 * (w % 3) + (20000 if name == 'up' and w >= 9 else 0)}元"}
            for name in ("up", "flat") for w in range(20) if w != 5]
    got = pay.pay_shift_points(listings(spark, rows)).orderBy("industry", "run").collect()
    assert [(r.industry, r.run, r.start_week, r.n_weeks) for r in got] == [
        ("flat", 1, date(2026, 6, 1), 19), ("up", 1, date(2026, 6, 1), 8), ("up", 2, date(2026, 8, 3), 11)]
    assert got[1].pay_ratio is None and abs(got[2].pay_ratio - 1.5) < 0.01


def test_skill_premium_matches_a_ridge_regression(spark):
    rng = random.Random(1)
    rows = [{"job_id": f"j{i}", "job_title": rng.choice(["python", "python etl", "sql x", "clerk"]), "industry": rng.choice("AB"),
             "location": rng.choice(["台北市中", "新竹市東", "N/A"]), "salary": f"月薪{rng.randrange(30, 90)}000元"} for i in range(60)]
    rows += [{"job_id": "j1", "job_title": "python", "salary": "月薪99999999元"}, {"job_title": "python", "salary": "月薪1元"}]
    used = rows[:60]
    y = np.log([int(r["salary"][2:-1]) for r in used])
    y = np.clip(y, *np.percentile(y, [1, 99]))
    sets = [{s for s in ("python", "etl", "sql") if s in r["job_title"]} | {"i" + r["industry"], "c" + r["location"][:3], "e", "d"}
            for r in used]
    names = sorted(set().union(*sets))
    x = np.array([[n in s for n in names] + [True] for s in sets], float)
    b = np.linalg.solve(x.T @ x + np.diag([1.0] * len(names) + [0.0]), x.T @ y)
    got = {r.skill: (r.n, r.pay_ratio) for r in pay.skill_pay_premium(listings(spark, rows)).collect()}
    assert got == {n: (sum(n in s for s in sets), pytest.approx(math.exp(b[i]))) for i, n in enumerate(names)
                   if n in ("python", "etl", "sql")}
    assert pay.skill_pay_premium(listings(spark, rows).limit(0)).collect() == []


def test_estimates_follow_comparable_listings_despite_absurd_amounts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        senior = i % 2
        amount = (90000 if senior else 40000) + rng.randrange(-3000, 3000) if i % 100 else 10 ** 12
        rows.append({"job_id": f"j{i // 2 * 2 + senior if i % 10 else i // 3}", "company": f"c{i % 50}", "tags": "遠端工作",
                     "job_title": "資深工程師" if senior else "助理",
                     "salary": "待遇面議" if i % 4 == 3 else f"月薪{amount}元"})
    got = pay.estimate_undisclosed_pay(listings(spark, rows)).collect()
    assert len(got) == 1500 and {r.role for r in got} == {"train", "test", "undisclosed"}
    assert all((r.salary_avg is None) == (r.role == "undisclosed") and 0 < r.predicted_pay < 200000 for r in got)
    roles = {}
    for r in got:
        if r.role != "undisclosed":
            assert roles.setdefault(rows[r.seq]["job_id"], r.role) == r.role
    test = [r for r in got if r.role == "test"]
    assert 0.15 < len(test) / sum(r.role != "undisclosed" for r in got) < 0.25
    assert np.median([abs(r.predicted_pay - r.salary_avg) for r in test]) < 6000


def test_estimates_without_any_stated_pay_are_the_defaults(spark):
    df = listings(spark, [{"experience": "6年以上"}, {"salary": "待遇面議"}])
    assert [tuple(r) for r in pay.estimate_undisclosed_pay(df).orderBy("seq").collect()] == [
        (0, "undisclosed", None, 65000.0), (1, "undisclosed", None, 50000.0)]
    assert pay.estimate_undisclosed_pay(df.where(F.lit(False))).collect() == []
