import pytest
from pyspark.sql import functions as F

from hirelens.functions import experience as EXP
from hirelens.functions.flags import classify_company_size, flag_tags
from hirelens.functions.nulls import NA_TOKENS, null_sentinels
from hirelens.functions.titles import TITLE_SKILLS, clean_titles, match_title_skills

DESC = [
    ("Python, SQL, python", ["Python", "SQL", "python"], ["Python", "SQL", "python"]),
    ("熟悉Python語言", [], ["Python"]),
    ("R and SQL", ["R", "SQL"], ["R", "SQL"]),
    ("R and Spark", ["Spark"], ["R", "Spark"]),
    ("MySQL, MS SQL, JavaScript", ["JavaScript", "MS SQL", "MySQL"],
     ["JavaScript", "MS SQL", "MySQL"]),
    ("scalable server", [], ["r", "scala"]),
    ("ASPxNET C#", ["C#"], ["ASPxNET", "C#"]),
    ("ASP.NET MVC", ["ASP.NET", "MVC"], ["ASP.NET", "MVC"]),
    ("CI/CD 與 S/4 HANA", ["CI/CD", "S/4 HANA"], ["CI/CD", "S/4 HANA"]),
    ("C#x, r", ["r"], ["C#", "r"]),
    ("javascript java", ["java", "javascript"], ["java", "javascript"]),
    (None, [], []),
    ("", [], []),
]


TITLES = [
    ("Python 資料工程師", ["python"], ["python"]),
    ("資深 SQL/ETL Engineer", ["etl", "sql"], ["etl", "sql"]),
    ("MySQL 管理師", ["mysql", "sql"], ["mysql", "sql"]),
    ("Big Data Engineer (Hadoop, Spark)", ["big data", "hadoop", "spark"],
     ["big data", "hadoop", "spark"]),
    ("AWS Cloud 維運工程師", ["aws", "cloud"], ["aws", "cloud"]),
    ("MLLM 研發", [], ["llm"]),
    ("Machine Learning Scientist (PyTorch)", ["machine learning", "pytorch"],
     ["machine learning", "pytorch"]),
    ("Power BI / Tableau Analyst", ["power bi", "tableau"], ["power bi", "tableau"]),
    ("GCP Docker Kubernetes", ["docker", "gcp", "kubernetes"], ["docker", "gcp", "kubernetes"]),
    ("big 資料data 專案", ["big data"], []),
    ("數據工程師", [], []),
    ("PySpark LLM Developer", ["llm", "spark"], ["llm", "spark"]),
    ("AI　Engineer", [], []),
]


@pytest.mark.parametrize("title,clean_hits,raw_hits", TITLES)
def test_title_skills(spark, title, clean_hits, raw_hits):
    df = clean_titles(spark.createDataFrame([(1, title)], "seq long, job_title string"))
    got_clean = sorted(r.skill for r in match_title_skills(df, "title_clean").collect())
    got_raw = sorted(r.skill for r in match_title_skills(df, "title_lower").collect())
    assert got_clean == sorted(clean_hits)
    assert got_raw == sorted(raw_hits)


def test_title_cleaning_joins_text(spark):
    df = clean_titles(spark.createDataFrame([(1, "big 資料data"), (2, "MLLM"), (3, "ai　x ai")],
                                            "seq long, job_title string"))
    got = {r.seq: r.title_clean for r in df.collect()}
    assert got == {1: "big data", 2: "lm", 3: "x ai"}


def test_skill_index_follows_term_order(spark):
    df = clean_titles(spark.createDataFrame([(1, "pytorch python")], "seq long, job_title string"))
    got = {r.skill: r.skill_index for r in match_title_skills(df).collect()}
    assert got == {"python": 0, "pytorch": TITLE_SKILLS.index("pytorch")}


def test_null_sentinels_exact_and_idempotent(spark):
    values = list(NA_TOKENS) + [" N/A", "未知", "n/a ", None, "ok"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v string")
    once = null_sentinels(df)
    twice = null_sentinels(once)
    got = {r.k: r.v for r in once.collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v in NA_TOKENS else v)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_experience_rank_and_impute(spark):
    rows = [(i, lvl) for i, lvl in enumerate(EXP.EXPERIENCE_LEVELS)]
    rows += [(20, "9年以上"), (21, None), (22, " 1年以上"), (23, "N/A")]
    df = spark.createDataFrame(rows, "seq int, experience string") \
        .withColumn("salary_avg", F.lit(None).cast("double"))
    out = {r.seq: r for r in EXP.impute_salaries(EXP.rank_experience(df)).collect()}
    for i, lvl in enumerate(EXP.EXPERIENCE_LEVELS):
        assert out[i].experience_rank == i + 1 and out[i].experience_level == lvl
    expected = [50000, 57000, 57000, 57000, 60000, 60000, 65000, 65000, 65000, 65000]
    assert [out[i].salary_avg for i in range(10)] == expected
    for k in (20, 21, 22, 23):
        assert out[k].experience_rank is None and out[k].salary_avg == 50000
        assert out[k].imputed


def test_flags_and_company_size(spark):
    df = spark.createDataFrame([
        (1, "部分遠端工作", "大同股份有限公司"), (2, "上市上櫃, 遠端工作", "小店"),
        (3, None, None), (4, "遠端", "台灣電子"),
    ], "seq int, tags string, company string")
    out = {r.seq: r for r in classify_company_size(flag_tags(df)).collect()}
    assert (out[1].is_remote, out[1].is_listed, out[1].company_size) == (True, False, "大型")
    assert (out[2].is_remote, out[2].is_listed, out[2].company_size) == (True, True, "中小型")
    assert (out[3].is_remote, out[3].is_listed, out[3].company_size) == (False, False, "中小型")
    assert (out[4].is_remote, out[4].company_size) == (False, "大型")
