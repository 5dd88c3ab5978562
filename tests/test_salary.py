import pytest

from hirelens.functions.salary import normalize_salaries

NO_INFO, MINIMUM, ANNUAL = "無薪資資訊", "最低保證薪資", "年薪轉換為月薪"
HOURLY, DAILY, UNPARSED = "推估（時薪 × 8小時 × 22天）", "推估（日薪 × 22天）", "無法解析薪資格式"

CASES = [
    ("月薪40,000~60,000元", 40000, 60000, 50000.0, ""),
    ("月薪40,000元以上", 40000, None, 40000.0, MINIMUM),
    ("月薪30,000~0元", 30000, 0, 30000.0, MINIMUM),
    ("月薪４００００元", 40000, None, 40000.0, MINIMUM),
    ("年薪500,000~700,000元", 41666, 58333, 49999.5, ANNUAL),
    ("年薪600,000元以上", 50000, None, 50000.0, ANNUAL),
    ("時薪180元", 31680, None, 31680.0, HOURLY),
    ("日薪1,500元", 33000, None, 33000.0, DAILY),
    ("時薪180~200元", None, None, None, UNPARSED),
    ("月薪40,000～60,000元", None, None, None, UNPARSED),
    ("N/A", None, None, None, UNPARSED),
    ("待遇面議", None, None, None, NO_INFO),
    ("", None, None, None, NO_INFO),
    (None, None, None, None, NO_INFO),
    # Odd rows: spaced text, trailing words, negotiable with a figure, piece rate.
    (" 月薪40,000元", None, None, None, UNPARSED),
    ("月薪 40,000元", None, None, None, UNPARSED),
    ("待遇面議（經常性薪資達55,000元）", None, None, None, UNPARSED),
    ("論件計酬", None, None, None, UNPARSED),
    ("月薪40,000~60,000元，另有獎金", 40000, 60000, 50000.0, ""),
    ("年薪1,000,000~0元", 83333, 0, 83333.0, ANNUAL),
    ("日薪1,500~2,000元", None, None, None, UNPARSED),
    ("月薪𝟒𝟎,𝟎𝟎𝟎元", 40000, None, 40000.0, MINIMUM),
    ("年薪99999999999999999999元", None, None, None, ANNUAL),
]


@pytest.mark.parametrize("text,lo,hi,avg,note", CASES)
def test_normalize_salary_cases(spark, text, lo, hi, avg, note):
    df = spark.createDataFrame([(text,)], "salary string")
    r = normalize_salaries(df).first()
    assert (r.salary_min, r.salary_max, r.salary_note) == (lo, hi, note)
    if avg is None:
        assert r.salary_avg is None
    else:
        assert r.salary_avg == pytest.approx(avg)


def test_huge_hourly_amount_does_not_fail(spark):
    df = spark.createDataFrame([("時薪99999999999999999元",)], "salary string")
    r = normalize_salaries(df).first()
    assert r.salary_min is None and r.salary_note == HOURLY
