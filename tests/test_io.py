import os
import tempfile

from pyspark.sql import functions as F

from hirelens.sources.partitioned import read_by_category, with_category_and_date, write_by_category
from hirelens.sources.postings_io import (BOM, postings_from_flat, read_csv_text, read_postings_csv,
                                          read_postings_json, write_postings_csv,
                                          write_postings_json)
from hirelens.sources.searches import page_manifest, resume_point


def _tmp():
    return tempfile.mkdtemp(prefix="hirelens-io-")


def test_csv_round_trip_keeps_text(spark):
    # Made-up postings with awkward text.
    rows = [("j1", "  title, with comma ", "line1\nline2 \"quoted\"", ["a", "b,c"], None),
            ("j2", "資料工程師　", None, ["", "x"], ["工具"]),
            ("j3", None, "end space ", None, [])]
    df = spark.createDataFrame(rows, "job_id string, job_title string, job_description string, "
                                     "tools array<string>, work_skills array<string>")
    out = os.path.join(_tmp(), "csv")
    assert write_postings_csv(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, files[0]), "rb") as fh:
        assert fh.read(3) == BOM.encode("utf-8")
    back = {r.job_id: r for r in read_csv_text(spark, out).collect()}
    assert back["j1"].job_title == "  title, with comma "
    assert back["j1"].job_description == 'line1\nline2 "quoted"'
    assert back["j1"].tools == "a,b,c"
    assert back["j2"].job_title == "資料工程師　" and back["j2"].tools == ",x"
    assert back["j2"].job_description is None and back["j3"].tools is None
    typed = {r.job_id: r for r in read_postings_csv(spark, out).collect()}
    assert typed["j1"].tools == ["a", "b", "c"] and typed["j2"].tools == ["", "x"]


def test_empty_input_writes_nothing(spark):
    df = spark.createDataFrame([], "job_id string")
    out = os.path.join(_tmp(), "none")
    assert not write_postings_csv(df, out)
    assert not write_postings_json(df, out)
    assert not os.path.exists(out)


def test_json_lines_round_trip(spark):
    rows = [("j1", "遠端 OK", ["a", "b"], None), ("j1", "遠端 OK", ["a", "b"], None),
            ("j2", None, [], "英文")]
    df = spark.createDataFrame(rows, "job_id string, d string, tools array<string>, languages string")
    out = os.path.join(_tmp(), "json")
    write_postings_json(df, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.endswith(".json"))
    assert "遠端 OK" in text and "\\u" not in text and "languages" in text
    assert text.count("languages") == 1
    back = read_postings_json(spark, out, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_partitioned_output_keeps_leading_zeros(spark):
    rows = [(1, "https://x/s?jobcat=2007001022&page=1"), (2, "https://x/s?jobcat=0022&page=2"),
            (3, "https://x/s?keyword=a"), (4, "https://x/s?jobcat=12&p=1")]
    df = spark.createDataFrame(rows, "seq long, source_url string") \
        .withColumn("crawled_at", F.lit("2026-07-01 23:59:59").cast("timestamp"))
    keyed = with_category_and_date(df).select("seq", "category", "run_date")
    out = os.path.join(_tmp(), "parted")
    write_by_category(keyed, out)
    back = {r.seq: (r.category, r.run_date)
            for r in read_by_category(spark, out, keyed.select("seq").schema).collect()}
    assert back == {1: ("1022", "20260701"), 2: ("0022", "20260701"), 3: ("nown", "20260701"),
                    4: ("12", "20260701")}


def test_flat_store_to_typed(spark):
    flat = spark.createDataFrame([("a", "x,,y", "N/A", "")], "job_id string, tools string, "
                                                             "work_skills string, job_categories string")
    r = postings_from_flat(flat).first()
    assert r.tools == ["x", "", "y"] and r.work_skills is None and r.job_categories is None
    assert r.company is None


def test_resume_and_manifest_rules(spark):
    searches = spark.createDataFrame([
        (1, "https://b/s", "q=1", 1, 5), (2, "https://b/s", "q=2", 3, None),
        (3, "https://b/s", "q=3", 6, 2), (4, "https://b/s", "q=4 ", 1, 2),
        (5, "https://b/s/", "q=5", 2, 4)],
        "search_id long, base_url string, query_params string, start_page int, end_page int")
    progress = spark.createDataFrame([
        ("q=1", 3, "2026-07-01"), ("q=1", 2, "2026-07-02"), ("q=4", 9, "2026-07-01"),
        ("q=5", None, "2026-07-03"), ("q=5", 3, "2026-07-02")],
        "query_params string, last_page int, saved_at string") \
        .withColumn("saved_at", F.col("saved_at").cast("timestamp"))
    rp = {r.search_id: r.last_page for r in resume_point(searches, progress).collect()}
    assert rp == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1}
    pm = sorted((r.search_id, r.page, r.url) for r in page_manifest(searches, progress).collect())
    assert [(s, p) for s, p, _ in pm] == [(1, 2), (1, 3), (1, 4), (1, 5), (4, 1), (4, 2),
                                          (5, 2), (5, 3), (5, 4)]
    assert pm[0][2] == "https://b/s?q=1&page=2" and pm[-1][2] == "https://b/s/?q=5&page=4"
