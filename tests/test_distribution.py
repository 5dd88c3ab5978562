import math

import numpy as np
import pytest

from hirelens.operators.distribution import box_stats, density_curve, histogram


def _df(spark, values, groups=None):
    groups = groups or ["g"] * len(values)
    return spark.createDataFrame(list(zip(groups, values)), "g string, v double")


def _box(vals):
    a = np.sort(np.array(vals, dtype=float))
    q1, med, q3 = np.quantile(a, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    low = [x for x in a if q1 - 1.5 * iqr <= x <= q1]
    high = [x for x in a if q3 <= x <= q3 + 1.5 * iqr]
    wl = min(low) if low else q1
    wh = max(high) if high else q3
    return len(a), q1, med, q3, wl, wh, int(((a < wl) | (a > wh)).sum())


@pytest.mark.parametrize("vals", [[1.0], [5.0, 5.0, 5.0], [1, 2, 3, 4, 100], [10, 20, 30, 31, 32, 33, -50, 90],
                                  list(range(37)) + [1000.0]])
def test_box_stats_brute_force(spark, vals):
    r = box_stats(_df(spark, [float(v) for v in vals]), "v", ["g"]).first()
    want = _box(vals)
    got = (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers)
    assert got[0] == want[0] and got[-1] == want[-1]
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) for a, b in zip(got[1:6], want[1:6]))


@pytest.mark.parametrize("vals", [[3.0], [2.0, 2.0], [0.0, 1.0, 2.0, 3.0, 10.0], [float(x) for x in np.linspace(-5, 7, 101)]])
def test_histogram_brute_force(spark, vals):
    rows = histogram(_df(spark, vals), "v", 20).collect()
    lo, hi = min(vals), max(vals)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 20
    counts = [0] * 20
    for v in vals:
        b = next(i for i in range(20) if lo + i * w <= v < lo + (i + 1) * w) if v < lo + 20 * w else 19
        counts[min(b, 19)] += 1
    assert len(rows) == 20 and [r.n for r in rows] == counts and sum(counts) == len(vals)


def test_histogram_empty(spark):
    assert histogram(_df(spark, [1.0]).where("v > 5"), "v").count() == 0


def test_density_brute_force(spark):
    vals = [30000.0, 45000.0, 45000.0, 52000.0, 61000.0, 90000.0]
    rows = density_curve(_df(spark, vals), "v", 200, 20).collect()
    a = np.array(vals)
    n = len(a)
    h = a.std(ddof=1) * n ** -0.2
    w = (a.max() - a.min()) / 20
    xs = a.min() + np.arange(200) * (a.max() - a.min()) / 199
    want = w * np.exp(-0.5 * ((xs[:, None] - a[None, :]) / h) ** 2).sum(axis=1) / (h * math.sqrt(2 * math.pi))
    assert len(rows) == 200
    assert np.allclose([r.density for r in rows], want, rtol=1e-9)
    assert np.allclose([r.x for r in rows], xs)


def test_density_degenerate(spark):
    assert density_curve(_df(spark, [4.0]), "v").count() == 0
    assert density_curve(_df(spark, [4.0, 4.0, 4.0]), "v").count() == 0
