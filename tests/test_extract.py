"""Extraction from hand-written saved pages (markup invented for the tests)."""

import gc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators import extract as X
from hirelens.operators import html_dom, page_fields
from hirelens.operators.page_fields import detail_page_fields, list_page_fields
from hirelens.plans import crawl as C

LIST_PAGE = """<html><head><title>職缺搜尋結果</title>
<script>var t='<div class="info-container"><h2><a data-gtm-joblist="職缺-職缺名稱" href="/job/zzz">x</a></h2></div>';</script>
</head><body>
<div class="date-container">10/19</div>
<div class="info-container">
  <h2><a data-gtm-joblist="職缺-職缺名稱" href="//jobs.example/job/7abc1?s=1">Python   資料工程師</a></h2>
  <a data-gtm-joblist="職缺-公司名稱">　A&amp;B科技 </a>
  <span data-gtm-joblist="職缺-產業-軟體"><a>軟體業</a></span>
  <div class="info-tags">
    <a data-gtm-joblist="職缺-地區-1">台北市</a> <a data-gtm-joblist="職缺-經歷-2">2年以上</a>
    <a data-gtm-joblist="職缺-薪資-3">月薪40,000~60,000元</a>
  </div>
  <div class="info-othertags"><a>上市上櫃</a><a>遠端工作</a></div>
</div>
<div class="date-container">10/18</div>
<div class="info-container">
  <h2><a data-gtm-joblist="職缺-職缺名稱">No link here</a></h2>
  <div class="info-othertags"></div>
</div>
<div class="info-container">
  <h2><a data-gtm-joblist="職缺-職缺名稱" href="/job/7abc1">Repeat</a></h2>
  <span data-gtm-joblist="職缺-產業-9"><a>製造業</a></span>
  <div class="info-tags"><a data-gtm-joblist="職缺-學歷-1">大學<br>以上</a>
"""

DETAIL_PAGE = """<html><head><title>職缺內容</title></head><body>
<h2>工作內容</h2><p class="job-description__content">R and SQL</p>
<div class="job-description-table">
  <div class="category-item"><div class="v-popper"><u>資料工程師</u></div></div>
  <div class="list-row"><h3 class="h3">上班時段</h3><div class="t3 mb-0">日班</div></div>
  <div class="list-row"><h3 class="h3">遠端工作</h3></div>
</div>
<div class="job-requirement-table">
  <div class="list-row"><h3 class="h3">語文條件</h3></div>
  <div class="list-row"><h3 class="h3">語文條件</h3><u>英文</u><u>日文</u></div>
  <a class="tools"><u>Git</u></a><a class="tools">no underline</a>
  <div class="list-row">
    <div class="list-row__head"><h3 class="h3">其他條件</h3></div>
    <div class="list-row__data"><div class="job-requirement-table__data"><p class="m-0 r3 w-100">Spark</p></div></div>
  </div>
</div></body></html>"""


def test_list_page_rules():
    page = list_page_fields(LIST_PAGE)
    assert page["dates"] == ["10/19", "10/18"]
    c0, c1, c2 = page["cards"]
    assert c0["job_id"] == "7abc1" and c0["job_title"] == "Python 資料工程師"
    assert c0["company"] == "A&B科技" and c0["industry"] == "軟體業"
    assert c0["education"] is None and c0["salary"] == "月薪40,000~60,000元"
    assert c0["tags"] == ["上市上櫃", "遠端工作"]
    assert c1["job_id"] is None and c1["tags"] == [] and c1["industry"] is None
    assert c2["job_id"] == "7abc1" and c2["education"] == "大學\n以上"


def test_cards_with_defaults(spark):
    pages = spark.createDataFrame(
        [(1, "https://jobs.example/jobs/search?jobcat=2007001022&page=3", "list", 3, None, LIST_PAGE)],
        "snapshot_id long, url string, kind string, page int, fetched_at timestamp, html string")
    parsed = X.parse_list_pages(pages)
    cards = {r.card_pos: r for r in X.with_detail_url(X.cards_from_pages(parsed)).collect()}
    assert cards[0].tags == "上市上櫃, 遠端工作" and cards[0].update_date == "10/19"
    assert cards[0].detail_url == "https://jobs.example/job/7abc1"
    assert cards[1].job_id == "N/A" and cards[1].detail_url is None and cards[1].tags == "N/A"
    assert cards[2].update_date == "N/A" and cards[2].company == "N/A"
    audit = X.page_audit(parsed).first()
    assert (audit.n_cards, audit.n_dates, audit.few_cards, audit.dates_short,
            audit.missing_industry, audit.challenge) == (3, 2, True, True, True, False)


def test_detail_page_rules(spark):
    pages = spark.createDataFrame(
        [(5, "https://jobs.example/job/7abc1", "detail", 3, None, DETAIL_PAGE, "7abc1")],
        "snapshot_id long, url string, kind string, page int, fetched_at timestamp, html string, "
        "job_id string")
    rec = X.detail_records(X.parse_detail_pages(pages)).first()
    assert rec.job_description == "R and SQL"
    assert rec.work_shift == "日班" and rec.remote_work == "未知"
    assert rec.management_responsibility == "未知" and rec.bt_exp == "未知"
    assert rec.languages == "英文" and rec.tools == ["Git"] and rec.work_skills == ["不拘"]
    assert rec.job_categories == ["資料工程師"] and rec.other_conditions == "Spark"


def test_description_fallbacks():
    second = '<h2>工作內容</h2><p class="x job-description__contentx">two</p>'
    third = '<div class="job-description__content"><p>three</p></div>'
    empty_first = '<p class="job-description__content"></p><div class="job-description__content"><p>x</p></div>'
    assert detail_page_fields(second)["job_description"] == "two"
    assert detail_page_fields(third)["job_description"] == "three"
    d = detail_page_fields(empty_first)
    assert d["has_description"] and d["job_description"] == ""
    none = detail_page_fields("<html><body><p>nothing</p></body></html>")
    assert not none["has_description"] and not none["has_tables"]


def test_failures_and_owner_pages(spark):
    challenge = "<html><head><title>Just a moment...</title></head><body></body></html>"
    rows = [
        (1, "https://jobs.example/jobs/search?jobcat=1&page=1", "list", 1, LIST_PAGE),
        (2, "https://jobs.example/job/7abc1", "detail", 1, challenge),
        (3, "https://jobs.example/job/7abc1", "detail", 1, DETAIL_PAGE),
        (4, "https://jobs.example/jobs/search?jobcat=1&page=2", "list", 2, "<html><body></body></html>"),
        (5, "https://jobs.example/job/zz", "detail", 2, "<html><body><p>cut off <div"),
        (5, "https://jobs.example/job/zz", "detail", 2, "<html><body><p>cut off <div"),
    ]
    snaps = spark.createDataFrame(
        rows, "snapshot_id long, url string, kind string, page int, html string") \
        .selectExpr("*", "cast(null as timestamp) as fetched_at")
    q = {r.snapshot_id: r.reason for r in C.quarantine_pages(snaps).collect()}
    assert q == {2: "challenge", 4: "no_cards", 5: "no_content"}
    owners = {r.snapshot_id: r.owner_id for r in C.with_owner_page(snaps.dropDuplicates(["snapshot_id"])).collect()}
    assert owners == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    parsed = C.parse_pages(snaps)
    store = spark.createDataFrame([("other",)], "job_id string")
    added = C.plan_integrated_crawl(parsed, store).added.collect()
    assert [r.job_id for r in added] == ["7abc1"]
    assert added[0].skills == ["R", "SQL", "Spark"] and added[0].salary_avg == 50000.0
    store2 = spark.createDataFrame([("7abc1",)], "job_id string")
    assert C.plan_integrated_crawl(parsed, store2).added.count() == 0


def test_parts_of_a_card_are_found_in_document_order():
    page = ('<div class="info-container"><h2><a>x</a></h2><h2><a data-gtm-joblist="職缺-職缺名稱">first</a></h2>'
            '<div class="info-tags"><a data-gtm-joblist="職缺-地區-1">here</a></div>'
            '<div class="info-tags"><a data-gtm-joblist="職缺-地區-2">there</a></div></div><a>outside</a>')
    card, = page_fields.list_page_fields(page)["cards"]
    assert (card["job_title"], card["location"], card["company"], card["tags"]) == ("first", "here", None, [])


def test_page_trees_go_at_once():
    gc.collect()
    gc.disable()
    try:
        page_fields.list_page_fields("<div><p>a</p><p>b</p></div>")
        page_fields.detail_page_fields("<div><p>a<b>b</p></div>")
        left = sum(isinstance(o, html_dom.Element) for o in gc.get_objects())
    finally:
        gc.enable()
    assert left == 0


def test_a_task_hands_pages_on_in_small_groups():
    pages = pa.RecordBatch.from_pydict({"snapshot_id": range(120), "html": ["<p>invented</p>"] * 120})
    groups = list(X._page_pass(X._list_page, X.LIST_PASS)([pages]))
    assert [g.num_rows for g in groups] == [50, 50, 20]
    assert [i for g in groups for i in g["snapshot_id"].to_pylist()] == list(range(120))


def test_pages_reach_python_unchanged(spark):
    # Invented pages: absent, empty, a line end, exactly one and two parts, two-unit characters, more than one batch.
    odd = [None, "", "\n", "x" * X.PART_CHARS, "y" * 2 * X.PART_CHARS, "\r\n😀語" * 700, "z" * 1500 * X.PART_CHARS]
    pages = spark.createDataFrame([(i, h) for i, h in enumerate(odd * 20)], "snapshot_id long, html string").coalesce(1)
    echo = T.StructType([T.StructField("title", T.StringType())])
    got = X._run(pages, lambda html: {"title": html}, echo).collect()
    assert [(r.snapshot_id, r.title) for r in got] == list(enumerate(odd * 20))


def test_a_task_over_pages_stays_small(spark):
    class Growth:
        """MB that a Python worker has taken since it received this function."""
        def __getstate__(self):
            return True

        def __setstate__(self, _):
            self.start = self.now()

        def now(self):
            with open("/proc/self/status") as f:
                return next(int(line.split()[1]) for line in f if line.startswith("VmRSS")) // 1024

        def __call__(self, html):
            return {"mb": self.now() - self.start}

    # 100 MB of invented pages for one task.
    pages = spark.range(0, 1000, 1, 1).select(F.col("id").alias("snapshot_id"), F.repeat(F.lit("x"), 100_000).alias("html"))
    grown = X._run(pages, Growth(), T.StructType([T.StructField("mb", T.LongType())]))
    assert grown.agg(F.max("mb")).first()[0] < 50
