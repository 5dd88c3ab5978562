"""Each report against results worked out by hand from eight invented listings."""

import pytest

from hirelens.operators.positions import slice_by_position
from hirelens.plans import features as FE
from hirelens.plans import reports as R
from tests.test_pay import listings

#: title, company, industry, location, experience, education, tags, salary
ROWS = [
    ("Python SQL", "甲集團", "X", "台北", "1年以上", "大學", "遠端工作", "月薪40,000元"),
    ("python", "甲集團", "X", "台北", "1年以上", "大學", "N/A", "月薪60,000元"),
    ("sql etl", "乙行", "X", "新竹", "經歷不拘", "碩士", "遠端工作, 上市上櫃", "待遇面議"),
    ("etl", "乙行", "Y", "新竹", "10年以上", "N/A", "N/A", "月薪90,000元"),
    ("aws", "丙行", "Y", "N/A", "9年以上", "大學", "遠端工作", "年薪1,200,000元"),
    ("clerk", "丙行", "N/A", "台北", "N/A", "高中", "N/A", "N/A"),
    ("N/A", "N/A", "Z", "台北", "1年以上", "大學", "遠端工作", "月薪50,000元"),
    ("azure", "丁行", "W", "台中", "2年以上", "大學", "N/A", "月薪30,000元"),
]
NAMES = ("job_title", "company", "industry", "location", "experience", "education", "tags", "salary")


@pytest.fixture(scope="module")
def features(spark):
    rows = [dict(zip(NAMES, r, strict=True)) | {"job_id": f"j{i}" if i != 4 else "N/A"} for i, r in enumerate(ROWS)]
    return FE.prepare_features(listings(spark, rows)).coalesce(1).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_nulls(features):
    assert rows(R.posting_counts(features)) == [(8, 8, 6)]
    nulls = dict(rows(R.null_profile(features)))
    assert {k: v for k, v in nulls.items() if v} == {
        "job_id": 1, "job_title": 1, "company": 1, "industry": 1, "location": 1, "experience_level": 2, "experience_rank": 2,
        "education": 1, "tags": 4}


def test_levels_and_industries(features):
    levels = rows(R.experience_distribution(features))
    assert levels[:3] == [("1年以上", 2, 3), ("經歷不拘", 1, 1), ("2年以上", 3, 1)] and len(levels) == 10 and levels[-1][2] == 0
    assert rows(R.top_industries(features, 3)) == [("X", 3), ("Y", 2), ("W", 1)]
    # The undisclosed pay of the third listing counts as the default of 50,000.
    assert rows(R.industry_salary(features, 2)) == [("X", 50000.0, 50000.0, 3), ("Y", 95000.0, 95000.0, 2)]
    assert rows(R.location_salary(features)) == [("台中", 30000.0, 1), ("台北", 50000.0, 4), ("新竹", 70000.0, 2)]


def test_skills(features):
    assert rows(R.top_skills(features, 4)) == [("etl", 2), ("python", 2), ("sql", 2), ("aws", 1)]
    assert rows(R.skill_salary(features, 3)) == [("aws", 100000.0, 1), ("etl", 70000.0, 2), ("python", 50000.0, 2)]
    assert rows(R.remote_top_skills(features, 2)) == [("sql", 2), ("aws", 1)]
    assert rows(R.skills_by_experience(features, 2)) == [("1年以上", "python", 2), ("經歷不拘", "etl", 1)]
    assert rows(R.skills_by_education(features, 2)) == [("大學", "python", 2), ("大學", "sql", 1)]


def test_remote_work(features):
    # The posting without an id is not counted by industry and education.
    assert rows(R.remote_by_industry(features, 3)) == [("X", 2), ("Z", 1), ("Y", 0)]
    assert rows(R.remote_by_education(features)) == [("大學", 2), ("碩士", 1)]
    assert rows(R.remote_distribution(features)) == [(False, 4), (True, 4)]
    assert rows(R.experience_remote_pivot(features)) == [
        ("經歷不拘", 0, 1), ("1年以上", 1, 2), ("2年以上", 1, 0), ("10年以上", 1, 0)]
    assert [r[:4] for r in rows(R.industry_experience_pivot(features, 2))] == [("W", 0, 0, 1), ("X", 1, 2, 0)]


def test_companies_and_months(features):
    assert rows(R.top_hiring_companies(features, 2)) == [("丙行", 2, 1, 75000.0), ("乙行", 2, 2, 70000.0)]
    assert sum(r[2] for r in rows(R.company_size_pay(features))) == 8
    assert rows(R.pay_by_crawl_month(features))[1] == ("X", "2026-06", 3, 3, 50000.0)


def test_prepared_rows(features):
    assert FE.salaried_postings(features).columns == list(FE.SALARIED_COLUMNS) and FE.salaried_postings(features).count() == 8
    assert sorted(r.seq for r in FE.remote_postings(features).collect()) == [0, 2, 4, 6]
    assert rows(FE.preview_titles(features.select("seq", "job_title"), 2)) == [(0, "Python SQL"), (1, "python")]
    assert slice_by_position(features, "seq").count() == 8
