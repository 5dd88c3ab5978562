"""Postings and pages from files that earlier crawls left (all contents invented)."""

import json

from hirelens.plans.imports import import_html_dumps, import_json_archive
from hirelens.session import scratch_path
from hirelens.sources.postings_io import CRAWLED_TYPES, read_crawled_csv, write_postings_csv

RECORDS = [
    {"job_id": "007", "seq": 5, "job_title": "晚到 later", "tools": ["SQL"]},
    {"job_id": "007", "seq": 2, "job_title": ' "引號"\n換行, 逗號 ', "tools": [], "skills": ["R", "R"]},
    {"job_id": "old", "seq": 1, "job_title": "already stored"},
    {"job_id": "N", "seq": 9},
    {"seq": 0, "job_title": "no id"},
]


def test_json_arrays_however_they_are_spread_over_files(spark, tmp_path):
    for name, parts in (("one", [RECORDS]), ("many", [RECORDS[3:], [], RECORDS[:1], RECORDS[1:3]])):
        folder, store = tmp_path / name, scratch_path(spark, "store")
        folder.mkdir()
        for i, part in enumerate(parts):
            (folder / f"{i}.json").write_text(json.dumps(part, indent=4, ensure_ascii=False), encoding="utf-8")
        spark.createDataFrame([("old", "kept")], "job_id string, job_title string").write.parquet(store)
        got = {r.job_id: r for r in import_json_archive(spark, str(folder), store).collect()}
        assert set(got) == {"007", "N"}
        assert (got["007"].seq, got["007"].job_title, got["007"].tools, got["007"].skills) == (
            2, ' "引號"\n換行, 逗號 ', [], ["R", "R"])
        assert got["N"].job_title is None and got["N"].tools is None
        assert import_json_archive(spark, str(folder), store).count() == 0
        assert sorted(map(tuple, spark.read.parquet(store).select("job_id", "job_title").collect()), key=str) == sorted(
            [("old", "kept"), ("007", ' "引號"\n換行, 逗號 '), ("N", None)], key=str)


def card(job_id, title):
    return (f'<div class="date-container">10/19</div><div class="info-container"><h2><a data-gtm-joblist="職缺-職缺名稱" '
            f'href="//jobs.example/job/{job_id}">{title}</a></h2><div class="info-tags">'
            f'<a data-gtm-joblist="職缺-薪資-1">月薪40,000~50,000元</a></div></div>')


def test_html_files_without_a_crawl_record(spark, tmp_path):
    pages = {"page-12.html": f"<html>\n\n{card('a', 'A')}\r\n{card('a', 'A')}</html>".encode(),
             "2026-page-3.html": card("b", "B").encode() + b'\n<div class="info-cont',
             "page-4.html": b"<html><head><title>Just a moment...</title></head></html>", "page-5.html": b"",
             "page-6.html": card("c", "C?").encode().replace(b"?", b"\xff")}
    for name, html in pages.items():
        (tmp_path / name).write_bytes(html)
    got = sorted((r.snapshot_id, r.card_pos, r.job_id, r.job_title, r.salary_avg, r.update_date, r.tags)
                 for r in import_html_dumps(spark, str(tmp_path)).collect())
    assert got == [(3, 0, "b", "B", 45000.0, "10/19", "N/A"), (6, 0, "c", "C�", 45000.0, "10/19", "N/A"),
                   (12, 0, "a", "A", 45000.0, "10/19", "N/A"), (12, 1, "a", "A", 45000.0, "10/19", "N/A")]


def test_crawled_csv_comes_back_typed(spark, tmp_path):
    values = dict.fromkeys(CRAWLED_TYPES) | {
        "job_id": "0012", "job_title": ' 標題 "x"\n第二行, ', "company": "N/A", "salary_min": 40000, "salary_avg": 45000.5,
        "salary_note": "", "skills": ["SQL", "a,b"], "tools": [], "languages": "不拘"}
    schema = ", ".join(f"{c} {t}" for c, t in CRAWLED_TYPES.items())
    df = spark.createDataFrame([tuple(values.values())], schema)
    write_postings_csv(df, str(tmp_path / "csv"))
    row = read_crawled_csv(spark, str(tmp_path / "csv")).first().asDict()
    assert row == values | {"company": None, "salary_note": None, "skills": ["SQL", "a", "b"], "tools": None}
    # Pay that another program wrote with a decimal point, and columns in another order.
    write_postings_csv(df.selectExpr("'40000.0' as salary_min", "'N/A' as job_id"), str(tmp_path / "other"))
    row = read_crawled_csv(spark, str(tmp_path / "other")).first()
    assert (row.salary_min, row.job_id, row.skills) == (40000, "N/A", None)
    assert read_crawled_csv(spark, str(tmp_path / "none")).collect() == []
