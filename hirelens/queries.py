"""Ready-to-run queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the crawl tables as parquet
(``listings.parquet``, ``page_snapshots.parquet``, ...). Queries that write
files put them in a fresh folder below ``spark.checkpoint.dir`` and return
the rows read back from what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import experience as EXP
from .functions import flags as FLG
from .functions import titles as TT
from .functions.nulls import null_sentinels as null_sentinels_df
from .functions.nulls import nulled
from .functions.salary import normalize_salaries as normalize_salaries_df
from .operators import extract as X
from .operators import postings as P
from .operators import search as SE
from .plans import alerts as A
from .plans import crawl as C
from .plans import history as H
from .plans import pay as PAY
from .plans import reports as R
from .plans.analysis import market_analysis_tables
from .plans.features import build_features as build_features_df
from .plans.features import prepare_features
from .plans.features import preview_titles as preview_titles_df
from .plans.features import slice_postings as slice_postings_df
from .plans.features import remote_postings as remote_postings_df
from .plans.features import salaried_postings as salaried_postings_df
from .plans.skill_terms import discover_skill_terms as discover_skill_terms_df
from .session import scratch_path
from .sources import searches as SR
from .sources.partitioned import read_by_category, with_category_and_date
from .sources.partitioned import write_by_category as write_by_category_files
from .sources.postings_io import (postings_from_flat, read_crawled_csv, read_csv_text,
                                  read_postings_json, write_postings_csv as write_csv_files,
                                  write_postings_json as write_json_files)
from .sources.snapshots import read_snapshots as read_snapshots_df
from .sources.snapshots import with_job_id
from .sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _features(spark, data_dir):
    return prepare_features(_t(spark, data_dir, "listings"))


def _snapshots(spark, data_dir):
    return read_snapshots_df(_t(spark, data_dir, "page_snapshots"))


def _pages(spark, data_dir):
    # Copies are kept here; the page parses drop them after parsing.
    return with_job_id(_t(spark, data_dir, "page_snapshots"))


# -- page extraction ----------------------------------------------------------

def _cards(spark, data_dir):
    return X.cards_from_pages(C.list_pages(_pages(spark, data_dir)))


def extract_listings(spark, data_dir):
    """One row per job card of every saved search-result page: title, company, industry, location,
    experience, education, pay text, page URL (N/A when absent)."""
    return _cards(spark, data_dir).select(
        "snapshot_id", "card_pos", "job_title", "company", "industry", "location", "experience",
        "education", "salary", "source_url")


def extract_job_ids(spark, data_dir):
    """Each card's posting id from its title link and the posting-page URL."""
    return X.with_detail_url(_cards(spark, data_dir)).select(
        "snapshot_id", "card_pos", "job_id", "detail_url")


def align_update_dates(spark, data_dir):
    """Each card's update date: the page's n-th date for the n-th card, N/A when the page has
    fewer dates."""
    return _cards(spark, data_dir).select("snapshot_id", "card_pos", "update_date")


def collect_tags(spark, data_dir):
    """Each card's tags in page order joined with , ."""
    return _cards(spark, data_dir).select("snapshot_id", "card_pos", "tags")


def _details(spark, data_dir):
    return X.detail_records(C.detail_pages(_pages(spark, data_dir)))


def extract_descriptions(spark, data_dir):
    """Posting-page description by the first description element present, 未知 when empty."""
    return _details(spark, data_dir).select("snapshot_id", "job_id", "job_description")


def extract_labelled_fields(spark, data_dir):
    """Management duty, work shift, remote work and business travel from the labelled rows."""
    return _details(spark, data_dir).select(
        "snapshot_id", "job_id", "management_responsibility", "work_shift", "remote_work", "bt_exp")


def extract_value_lists(spark, data_dir):
    """Job categories, tools and work skills as ordered lists with their defaults."""
    return _details(spark, data_dir).select(
        "snapshot_id", "job_id", "job_categories", "tools", "work_skills")


def extract_languages(spark, data_dir):
    """The language requirement, 不拘 when none."""
    return _details(spark, data_dir).select("snapshot_id", "job_id", "languages")


def extract_other_conditions(spark, data_dir):
    """The other-conditions paragraph, 無 when none."""
    return _details(spark, data_dir).select("snapshot_id", "job_id", "other_conditions")


def audit_pages(spark, data_dir):
    """Per search-result page: card and date counts, empty/short/misaligned/industry-
    less/challenge flags."""
    return X.page_audit(C.list_pages(_pages(spark, data_dir)))


def quarantine_pages(spark, data_dir):
    """Failed pages, written apart from the good ones and read back."""
    out = scratch_path(spark, "quarantine")
    C.quarantine_pages(_t(spark, data_dir, "page_snapshots")).write.parquet(out)
    return spark.read.parquet(out)


def read_snapshots(spark, data_dir):
    """Saved pages once per snapshot, with the posting id of posting pages."""
    return _snapshots(spark, data_dir)


# -- sources and sinks ----------------------------------------------------------

def read_postings_csv(spark, data_dir):
    """The stored postings typed: absent markers nulled, comma-joined lists split into arrays."""
    return postings_from_flat(_t(spark, data_dir, "posting_store"))


def null_sentinels(spark, data_dir):
    """Listings with absent markers (N/A, empty, pandas NA texts) turned into nulls."""
    return null_sentinels_df(_t(spark, data_dir, "listings"))


def resume_point(spark, data_dir):
    """Per saved search, the last page of its latest progress save, else 1."""
    return SR.resume_point(_t(spark, data_dir, "job_searches"), _t(spark, data_dir, "crawl_progress"))


def page_manifest(spark, data_dir):
    """The search-result page URLs still to crawl per search."""
    return SR.page_manifest(_t(spark, data_dir, "job_searches"), _t(spark, data_dir, "crawl_progress"))


def write_postings_csv(spark, data_dir):
    """Postings written as BOM CSV and read back as text."""
    out = scratch_path(spark, "postings-csv")
    postings = postings_from_flat(_t(spark, data_dir, "posting_store"))
    cols = ["job_id", "job_title", "company", "job_description", "job_categories", "tools",
            "work_skills", "other_conditions"]
    if not write_csv_files(postings.select(*cols), out):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in cols))
    return read_csv_text(spark, out).select(*cols)


def write_postings_json(spark, data_dir):
    """Detail records written as JSON Lines and read back."""
    out = scratch_path(spark, "postings-json")
    cols = ["job_id", "job_description", "job_categories", "tools", "work_skills", "languages",
            "other_conditions"]
    details = _t(spark, data_dir, "job_details").select(*cols)
    schema = details.schema
    if not write_json_files(details, out):
        return spark.createDataFrame([], schema)
    return read_postings_json(spark, out, schema)


def write_by_category(spark, data_dir):
    """Listing keys written into category/run_date folders and read back."""
    out = scratch_path(spark, "by-category")
    rows = with_category_and_date(_t(spark, data_dir, "listings")).select("seq", "category", "run_date")
    write_by_category_files(rows, out)
    return read_by_category(spark, out, rows.select("seq").schema).select("seq", "category", "run_date")


# -- analysis table and column rules ------------------------------------------------

def build_features(spark, data_dir):
    """The analysis table: monthly pay (parsed, else default by level), nulls, experience rank,
    remote/listed flags, company size."""
    return build_features_df(_t(spark, data_dir, "listings"))


def normalize_salaries(spark, data_dir):
    """Monthly min, max, average and a note from pay text."""
    return normalize_salaries_df(_t(spark, data_dir, "listings").select("seq", "salary"))


def rank_experience(spark, data_dir):
    """Experience level and its rank 1-10, null otherwise."""
    return EXP.rank_experience(_t(spark, data_dir, "listings").select("seq", "experience")) \
        .select("seq", "experience_level", "experience_rank")


def impute_salaries(spark, data_dir):
    """Average pay with defaults by experience level filled in, and whether it was filled."""
    df = normalize_salaries_df(_t(spark, data_dir, "listings").select("seq", "salary", "experience"))
    df = EXP.impute_salaries(EXP.rank_experience(df))
    return df.select("seq", "salary_avg", "imputed")


def flag_tags(spark, data_dir):
    """Remote-work and listed-company flags from the tags."""
    return FLG.flag_tags(null_sentinels_df(_t(spark, data_dir, "listings").select("seq", "tags"))) \
        .select("seq", "is_remote", "is_listed")


def classify_company_size(spark, data_dir):
    """大型 or 中小型 from words in the company name."""
    df = null_sentinels_df(_t(spark, data_dir, "listings").select("seq", "company"))
    return FLG.classify_company_size(df).select("seq", "company_size")


def clean_titles(spark, data_dir):
    """Lower-cased titles and titles with role and filler words deleted."""
    df = null_sentinels_df(_t(spark, data_dir, "listings").select("seq", "job_title"))
    return TT.clean_titles(df.where(F.col("job_title").isNotNull())) \
        .select("seq", "title_lower", "title_clean")


def match_title_skills(spark, data_dir):
    """(listing, skill) for each of 22 skill terms found in the cleaned title."""
    df = null_sentinels_df(_t(spark, data_dir, "listings").select("seq", "job_title"))
    df = TT.clean_titles(df.where(F.col("job_title").isNotNull())).select("seq", "title_clean")
    return TT.match_title_skills(df).select("seq", "skill", "skill_index")


def salaried_postings(spark, data_dir):
    """The analysis rows with pay / offering remote work, projected for the reports."""
    return salaried_postings_df(_features(spark, data_dir))


def remote_postings(spark, data_dir):
    """The analysis rows with pay / offering remote work, projected for the reports."""
    return remote_postings_df(_features(spark, data_dir)).select(
        "seq", "job_id", "job_title", "industry", "education", "experience_level", "salary_avg")


# -- posting sets -------------------------------------------------------------

def known_job_ids(spark, data_dir):
    """Posting ids already in the store."""
    return P.known_job_ids(_t(spark, data_dir, "posting_store"))


def new_postings(spark, data_dir):
    """Listings whose posting is not stored yet."""
    return P.new_postings(_t(spark, data_dir, "listings"), _t(spark, data_dir, "posting_store")) \
        .select("seq", "job_id", "job_title", "company", "source_url")


def dedup_within_page(spark, data_dir):
    """First card per (page, id) and per id."""
    return P.dedup_within_page(_t(spark, data_dir, "listings")) \
        .select("source_url", "job_id", "seq", "job_title", "card_pos")


def union_dedup(spark, data_dir):
    """First card per (page, id) and per id."""
    return P.union_dedup(_t(spark, data_dir, "listings")) \
        .select("job_id", "seq", "job_title", "company", "salary", "source_url", "crawled_at")


def enrich_listings(spark, data_dir):
    """Listings joined with the latest detail record of their posting, with skills."""
    return P.enrich_listings(_t(spark, data_dir, "listings"), _t(spark, data_dir, "job_details")) \
        .select("seq", "job_id", "job_title", "salary", "job_description", "skills",
                "job_categories", "remote_work", "tools", "work_skills", "detail_crawled_at")


def merge_into_store(spark, data_dir):
    """Append the enriched postings that the store lacks to a copy of it; stored rows win."""
    path = scratch_path(spark, "store")
    columns = ("job_id", "origin", "seq", "job_title", "salary", "job_description", "tools", "work_skills")
    store = postings_from_flat(_t(spark, data_dir, "posting_store"))
    store.withColumns({"origin": F.lit("store"), "seq": F.lit(None).cast("bigint")}).select(*columns).write.parquet(path)
    batch = P.enrich_listings(_t(spark, data_dir, "listings"), _t(spark, data_dir, "job_details"))
    return P.append_to_store(batch.withColumn("origin", F.lit("batch")), path)


def detail_fetch_queue(spark, data_dir):
    """First-seen new posting ids with the posting-page URL still to fetch."""
    return P.detail_fetch_queue(_t(spark, data_dir, "listings"), _t(spark, data_dir, "posting_store"))


def description_skill_counts(spark, data_dir):
    """Distinct postings asking for each skill, from the latest detail records."""
    return P.description_skill_counts(_t(spark, data_dir, "job_details"))


def preview_titles(spark, data_dir, n: int = 10):
    """First ten titles in crawl order; a row range in crawl order."""
    return preview_titles_df(_t(spark, data_dir, "listings"), n)


def slice_postings(spark, data_dir, start: int = 0, end: int | None = None):
    """First ten titles in crawl order; a row range in crawl order."""
    df = _t(spark, data_dir, "listings").select(
        "seq", "job_id", "job_title", "company", "salary", "source_url")
    return slice_postings_df(df, start, end)


# -- reports --------------------------------------------------------------------

def posting_counts(spark, data_dir):
    """Row counts (all, with pay, parsed pay) and nulls per analysis column."""
    return R.posting_counts(_features(spark, data_dir))


def null_profile(spark, data_dir):
    """Row counts (all, with pay, parsed pay) and nulls per analysis column."""
    return R.null_profile(_features(spark, data_dir))


def experience_distribution(spark, data_dir):
    """Listings per experience level, all ten levels."""
    return R.experience_distribution(_features(spark, data_dir))


def top_industries(spark, data_dir):
    """Ten biggest industries, and their mean and median pay."""
    return R.top_industries(_features(spark, data_dir))


def industry_salary(spark, data_dir):
    """Ten biggest industries, and their mean and median pay."""
    return R.industry_salary(_features(spark, data_dir))


def flagship_industry_pay(spark, data_dir):
    """What the ten biggest hiring industries pay (parsed pay, default by experience)."""
    return R.industry_salary(_features(spark, data_dir))


def location_salary(spark, data_dir):
    """Mean pay and count per location."""
    return R.location_salary(_features(spark, data_dir))


def top_skills(spark, data_dir):
    """Most-named title skills (all, remote), best-paid title skills."""
    return R.top_skills(_features(spark, data_dir))


def skill_salary(spark, data_dir):
    """Most-named title skills (all, remote), best-paid title skills."""
    return R.skill_salary(_features(spark, data_dir))


def salary_histogram(spark, data_dir):
    """Twenty-bin pay histogram; kernel density on 200 points scaled to it."""
    return R.salary_histogram(_features(spark, data_dir))


def salary_density(spark, data_dir):
    """Twenty-bin pay histogram; kernel density on 200 points scaled to it."""
    return R.salary_density(_features(spark, data_dir))


def salary_box_by_experience(spark, data_dir):
    """Box-plot statistics of pay per level / remote flag."""
    return R.salary_box_by_experience(_features(spark, data_dir))


def salary_box_by_remote(spark, data_dir):
    """Box-plot statistics of pay per level / remote flag."""
    return R.salary_box_by_remote(_features(spark, data_dir))


def remote_by_industry(spark, data_dir):
    """Remote-work listings by industry, by education, and the remote split."""
    return R.remote_by_industry(_features(spark, data_dir))


def industry_experience_pivot(spark, data_dir):
    """Cross-tabs of industry × level and level × remote flag."""
    return R.industry_experience_pivot(_features(spark, data_dir))


def skills_by_experience(spark, data_dir):
    """Most frequent (level, skill) and (education, skill) pairs."""
    return R.skills_by_experience(_features(spark, data_dir))


def experience_remote_pivot(spark, data_dir):
    """Cross-tabs of industry × level and level × remote flag."""
    return R.experience_remote_pivot(_features(spark, data_dir))


def remote_distribution(spark, data_dir):
    """Remote-work listings by industry, by education, and the remote split."""
    return R.remote_distribution(_features(spark, data_dir))


def remote_by_education(spark, data_dir):
    """Remote-work listings by industry, by education, and the remote split."""
    return R.remote_by_education(_features(spark, data_dir))


def remote_top_skills(spark, data_dir):
    """Most-named title skills (all, remote), best-paid title skills."""
    return R.remote_top_skills(_features(spark, data_dir))


def skills_by_education(spark, data_dir):
    """Most frequent (level, skill) and (education, skill) pairs."""
    return R.skills_by_education(_features(spark, data_dir))


def company_size_pay(spark, data_dir):
    """Pay by company size and listed flag; the companies with most listings."""
    return R.company_size_pay(_features(spark, data_dir))


def top_hiring_companies(spark, data_dir):
    """Pay by company size and listed flag; the companies with most listings."""
    return R.top_hiring_companies(_features(spark, data_dir))


def pay_by_crawl_month(spark, data_dir):
    """Listings, distinct postings and median pay per industry and crawl month."""
    return R.pay_by_crawl_month(_features(spark, data_dir))


def approx_industry_salary_quantiles(spark, data_dir):
    """Approximate pay quartiles per industry (bounded sketch)."""
    return R.approx_industry_salary_quantiles(_features(spark, data_dir))


def approx_distinct_postings(spark, data_dir):
    """Estimated distinct postings per category and crawl date (HLL sketch)."""
    return R.approx_distinct_postings(_t(spark, data_dir, "listings"))


def market_analysis_report(spark, data_dir):
    """Every summary table behind the analysis figures, as (figure, report, row) JSON rows."""
    return market_analysis_tables(_t(spark, data_dir, "listings"))


# -- crawl jobs -----------------------------------------------------------------

def list_crawl_export(spark, data_dir):
    """The list crawl: de-duplicated listings with pay, written as BOM CSV per category and date,
    plus the page audit."""
    out = C.run_list_crawl(_t(spark, data_dir, "page_snapshots"), scratch_path(spark, "list-crawl"))
    return out.listings


def detail_crawl_enrich(spark, data_dir, start: int = 0, end: int | None = None):
    """The detail crawl: listings with posting-page fields and loose skills, written as CSV and
    JSON Lines."""
    out = C.run_detail_crawl(_t(spark, data_dir, "listings"), _t(spark, data_dir, "page_snapshots"),
                             scratch_path(spark, "detail-crawl"), start, end)
    return out.postings


def integrated_crawl_ingest(spark, data_dir):
    """Added postings of one integrated crawl over all saved pages.

    The given store is read-only here, so new rows are appended to a store
    folder of this run; that folder together with the given table is the
    updated store.
    """
    out = C.run_integrated_crawl(_t(spark, data_dir, "page_snapshots"),
                                 _t(spark, data_dir, "posting_store"),
                                 scratch_path(spark, "integrated-crawl"))
    return out.added


def reload_crawled_postings(spark, data_dir):
    """The postings that an integrated crawl added, read back from its CSV files with their types."""
    out = C.run_integrated_crawl(_t(spark, data_dir, "page_snapshots"), _t(spark, data_dir, "posting_store"),
                                 scratch_path(spark, "integrated-crawl"))
    return read_crawled_csv(spark, out.paths["csv"])


# -- repeated crawls --------------------------------------------------------------

def skill_pair_counts(spark, data_dir):
    """How many postings name both of two skills in their titles."""
    return H.skill_pair_counts(_t(spark, data_dir, "listings"))


def stale_postings(spark, data_dir, date="2026-09-30"):
    """Stored postings that no crawl has seen after ``date``."""
    pages = with_job_id(_t(spark, data_dir, "page_snapshots"))
    lists, details = C.list_pages(pages), C.detail_pages(pages)
    seen = [_t(spark, data_dir, t).select("job_id", F.col("crawled_at").alias("seen_at"))
            for t in ("listings", "job_details")]
    seen.append(lists.select(F.explode("cards.job_id").alias("job_id"), F.col("fetched_at").alias("seen_at")))
    seen.append(details.where(C.detail_failure_reason().isNull()).select("job_id", F.col("fetched_at").alias("seen_at")))
    return H.stale_postings(_t(spark, data_dir, "posting_store"), reduce(DataFrame.unionAll, seen), date)


def posting_change_history(spark, data_dir):
    """Every version of each posting across crawls, and how its pay changed."""
    return H.posting_change_history(_t(spark, data_dir, "listings"))


def crawl_coverage(spark, data_dir):
    """Which result pages of each saved search are saved, failed or missing."""
    lists = C.list_pages(with_job_id(_t(spark, data_dir, "page_snapshots")))
    attempts = lists.select("url", "fetched_at", C.list_failure_reason().isNotNull().alias("failed"))
    return H.crawl_coverage(_t(spark, data_dir, "job_searches"), attempts)


def posting_lifetimes(spark, data_dir):
    """How long the postings of each industry stay online, with those still open counted as such."""
    seen = [_t(spark, data_dir, t).select("job_id", F.col(at).alias("seen_at"))
            for t, at in (("job_details", "crawled_at"), ("posting_store", "stored_at"))]
    return H.posting_lifetimes(_t(spark, data_dir, "listings"), reduce(DataFrame.unionAll, seen))


def repair_stored_postings(spark, data_dir):
    """Stored postings with missing detail fields filled in, as written to the repaired store."""
    out = scratch_path(spark, "store")
    P.repair_details(postings_from_flat(_t(spark, data_dir, "posting_store")), _t(spark, data_dir, "job_details")).write.parquet(out)
    return spark.read.parquet(out).select("job_id", "filled", *P.DETAIL_FIELDS)


# -- pay ----------------------------------------------------------------------------

def pay_cube(spark, data_dir):
    """Pay by industry, location and experience with all subtotals."""
    return PAY.pay_cube(build_features_df(_t(spark, data_dir, "listings")))


def pay_shift_points(spark, data_dir):
    """The weeks in which the pay level of an industry shifted for good."""
    return PAY.pay_shift_points(_t(spark, data_dir, "listings"))


def skill_pay_premium(spark, data_dir):
    """What a skill adds to pay among otherwise equal postings."""
    return PAY.skill_pay_premium(_t(spark, data_dir, "listings"))


def estimate_undisclosed_pay(spark, data_dir):
    """An estimate of monthly pay for each listing, learned from those that state it."""
    return PAY.estimate_undisclosed_pay(_t(spark, data_dir, "listings"))


# -- for job seekers ------------------------------------------------------------------

def search_postings(spark, data_dir, queries=("資料工程師", "Senior Data Engineer", "Python 數據分析師", "Power BI 報表"), k=20):
    """The stored postings that match each query best."""
    path = scratch_path(spark, "search-index")
    SE.build_index(_t(spark, data_dir, "posting_store").where(nulled("job_id").isNotNull()), path)
    return SE.search(spark, path, queries, k)


def new_job_alerts(spark, data_dir):
    """The best new postings for each job seeker's profile and day, as written to their digests."""
    out = scratch_path(spark, "digests")
    alerts = A.new_job_alerts(_t(spark, data_dir, "listings"), _t(spark, data_dir, "posting_store"))
    A.write_digests(alerts, out)
    return spark.read.schema(alerts.schema).parquet(out).select(*alerts.columns)


def discover_skill_terms(spark, data_dir):
    """Words in job descriptions that are used as known skills are."""
    return discover_skill_terms_df(_t(spark, data_dir, "job_details"))
