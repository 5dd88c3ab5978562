"""Crawl jobs over saved pages: list crawl export, detail crawl enrichment, and the
integrated crawl that merges new postings into the store.

Each job is a plan function returning DataFrames (no side effects) and a
``run_*`` function that writes the outputs in a safe order: data first,
progress last, so a stopped run never records progress it did not save.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import nulled
from ..functions.salary import normalize_salaries
from ..functions.skills import loose_skills, merged_skills, strict_skills
from ..functions.urls import DETAIL_URL_PREFIX, category_code, detail_url, utc_date_text
from ..operators import extract as X
from ..operators.asof import latest_marker
from ..operators.positions import slice_by_position
from ..operators.postings import known_job_ids
from ..operators.topk import keep_first
from ..sources.partitioned import write_by_category
from ..sources.postings_io import (BOM, CSV_OPTIONS, flatten_lists, write_postings_csv,
                                   write_postings_json)
from ..sources.snapshots import DETAIL, LIST, with_job_id

CARD_COLUMNS = ("job_title", "job_id", "company", "industry", "location", "experience",
                "education", "salary", "salary_min", "salary_max", "salary_avg", "salary_note",
                "tags", "update_date", "source_url")
DETAIL_COLUMNS = ("job_description", "skills", "job_categories", "management_responsibility",
                  "work_shift", "remote_work", "bt_exp", "languages", "tools", "work_skills",
                  "other_conditions")
POSTING_COLUMNS = CARD_COLUMNS + DETAIL_COLUMNS

#: Why a saved page is set aside.
REASON_CHALLENGE = "challenge"
REASON_NO_CARDS = "no_cards"
REASON_NO_CONTENT = "no_content"

_PAGE_COLS = ("snapshot_id", "url", "kind", "page", "fetched_at", "job_id", "html")


# -- shared building blocks -------------------------------------------------

@dataclass
class ParsedPages:
    """Saved pages (copies kept, with html) and their two parses (one row per snapshot).

    ``keys`` holds (snapshot_id, kind) once per snapshot, for ordering work.
    """
    snapshots: DataFrame
    lists: DataFrame
    details: DataFrame
    keys: DataFrame


def parse_pages(snapshots: DataFrame, persist: bool = False) -> ParsedPages:
    """Parse every saved page (lazy; materialise before reusing).

    Pages are parsed where they are read, so the Python pass runs with the
    scan's parallelism; repeated arrivals of a snapshot are removed from the
    parse output, which no longer carries the page body.
    With ``persist`` the input pages are cached first, for micro-batches.
    """
    pages = with_job_id(snapshots)
    if persist:
        from pyspark import StorageLevel
        pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
    lists, details = list_pages(pages), detail_pages(pages)
    return ParsedPages(pages, lists, details, page_keys(lists, details))


def page_keys(lists: DataFrame, details: DataFrame) -> DataFrame:
    """(snapshot_id, kind) once per snapshot, taken from the two de-duplicated parses."""
    return (lists.select("snapshot_id", F.lit(LIST).alias("kind"))
            .unionByName(details.select("snapshot_id", F.lit(DETAIL).alias("kind"))))


def materialize_pages(parsed: ParsedPages, out_dir: str) -> ParsedPages:
    """Write both parses to ``out_dir`` and read them back, cutting the lineage so the
    Python pass runs exactly once per page even if executors are lost later."""
    spark = parsed.lists.sparkSession
    lp, dp = os.path.join(out_dir, "parsed_lists"), os.path.join(out_dir, "parsed_details")
    parsed.lists.write.mode("overwrite").parquet(lp)
    parsed.details.write.mode("overwrite").parquet(dp)
    lists, details = spark.read.parquet(lp), spark.read.parquet(dp)
    return ParsedPages(parsed.snapshots, lists, details, page_keys(lists, details))


def persist_pages(parsed: ParsedPages) -> ParsedPages:
    """Keep both parses in executor memory/disk (for short-lived micro-batches)."""
    from pyspark import StorageLevel
    lists = parsed.lists.persist(StorageLevel.MEMORY_AND_DISK)
    details = parsed.details.persist(StorageLevel.MEMORY_AND_DISK)
    return ParsedPages(parsed.snapshots, lists, details, page_keys(lists, details))


def unpersist_pages(parsed: ParsedPages) -> None:
    for df in (parsed.lists, parsed.details, parsed.snapshots):
        df.unpersist()


def list_pages(pages: DataFrame) -> DataFrame:
    """Parsed search-result pages, one row per snapshot (input may hold copies).

    Copies of a snapshot are identical and parse identically, so a hash
    ``distinct`` removes them without sorting the parse output.
    """
    cols = [c for c in _PAGE_COLS if c in pages.columns]
    parsed = X.parse_list_pages(pages.where(F.col("kind") == LIST).select(*cols))
    return parsed.distinct()


def detail_pages(pages: DataFrame) -> DataFrame:
    """Parsed posting pages, one row per snapshot (input may hold copies)."""
    cols = [c for c in _PAGE_COLS if c in pages.columns]
    parsed = X.parse_detail_pages(pages.where(F.col("kind") == DETAIL).select(*cols))
    return parsed.distinct()


def failed_pages(parsed: DataFrame, reason: Column) -> DataFrame:
    """Unusable pages of a parse with id, URL, kind, reason and the untouched HTML, once per snapshot."""
    return (parsed.select("snapshot_id", "url", "kind", reason.alias("reason"), F.col("failed_html").alias("html"))
            .where(F.col("reason").isNotNull()))


def all_failed_pages(lists: DataFrame, details: DataFrame) -> DataFrame:
    return failed_pages(lists, list_failure_reason()).unionByName(failed_pages(details, detail_failure_reason()))


def list_failure_reason():
    """Why a parsed list page is unusable (null when it is fine)."""
    return (F.when(X.is_challenge(), F.lit(REASON_CHALLENGE))
            .when(F.size("cards") == 0, F.lit(REASON_NO_CARDS)))


def detail_failure_reason():
    """Why a parsed posting page is unusable (null when it is fine)."""
    return (F.when(X.is_challenge(), F.lit(REASON_CHALLENGE))
            .when(~F.col("has_description") & ~F.col("has_tables"), F.lit(REASON_NO_CONTENT)))


def quarantine_pages(snapshots: DataFrame) -> DataFrame:
    """Failed pages with id, URL, kind, reason and the untouched HTML."""
    pages = with_job_id(snapshots)
    return all_failed_pages(list_pages(pages), detail_pages(pages))


def cards_with_pay(parsed_lists: DataFrame) -> DataFrame:
    return normalize_salaries(X.cards_from_pages(parsed_lists))


def with_owner_page(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, owner_id): the list page each snapshot follows in arrival order.

    Needs one row per snapshot (``ParsedPages.keys`` or distinct snapshots).
    """
    return latest_marker(snapshots.select("snapshot_id", "kind"), "snapshot_id",
                         F.col("kind") == LIST, "owner_id").select("snapshot_id", "owner_id")


def usable_details(parsed_details: DataFrame) -> DataFrame:
    """Posting pages that did not fail (a filter on the parse, no join)."""
    return parsed_details.where(detail_failure_reason().isNull())


# -- list crawl ---------------------------------------------------------------

def list_crawl_listings(parsed_lists: DataFrame) -> DataFrame:
    """One row per posting id over all list pages: the card of lowest (snapshot, position).

    Cards without an id collapse into one 'N/A' row, as the list crawl stores them.
    """
    cards = cards_with_pay(parsed_lists)
    first = keep_first(cards, ["job_id"], [F.col("snapshot_id"), F.col("card_pos")])
    return first.select(*CARD_COLUMNS, "fetched_at")


@dataclass
class ListCrawlOutput:
    listings: DataFrame
    audit: DataFrame
    csv_path: str
    audit_path: str


def run_list_crawl(snapshots: DataFrame, out_dir: str) -> ListCrawlOutput:
    """Write the de-duplicated listings as BOM CSV split by category and run date, plus
    the page audit; return both as read from the written files."""
    spark = snapshots.sparkSession
    lp = os.path.join(out_dir, "parsed_lists")
    list_pages(with_job_id(snapshots)).write.mode("overwrite").parquet(lp)
    parsed = spark.read.parquet(lp)
    audit_path = os.path.join(out_dir, "audit")
    X.page_audit(parsed).write.mode("overwrite").parquet(audit_path)
    # The rows are found once; the export and the result read these files.
    rows_path = os.path.join(out_dir, "listings")
    list_crawl_listings(parsed).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    parted = rows.withColumns({"category": category_code(F.col("source_url")),
                               "run_date": utc_date_text(F.col("fetched_at"))}).drop("fetched_at")
    csv_path = os.path.join(out_dir, "listings_csv")
    if not parted.isEmpty():
        first = parted.columns[0]
        # The byte-order mark rides on the first header name, so every part file starts with it.
        write_by_category(parted.withColumnRenamed(first, BOM + first), csv_path, fmt="csv",
                          mode="overwrite", **CSV_OPTIONS)
    return ListCrawlOutput(rows.drop("fetched_at"), spark.read.parquet(audit_path),
                           csv_path, audit_path)


# -- detail crawl ---------------------------------------------------------------

def detail_crawl_enrich(listings: DataFrame, parsed_details: DataFrame, start: int = 0,
                        end: int | None = None) -> DataFrame:
    """Listings in positions [start, end) of seq order with their posting-page fields.

    A listing is matched to the lowest non-failed posting page of its id. An
    empty or absent description rejects the posting; tools default to
    '不拘'; skills are loose tags of the description and other conditions.
    Listing columns are carried as given; repeated listings repeat.
    """
    rng = slice_by_position(listings, "seq", start, end)
    present = rng.withColumn("_id", nulled("job_id")).where(F.col("_id").isNotNull())
    good = X.detail_records(usable_details(parsed_details),
                            tools_default=X.DETAIL_CRAWL_TOOLS_DEFAULT)
    chosen = (keep_first(good, ["url"], [F.col("snapshot_id")])
              .where(F.coalesce(F.col("raw_description"), F.lit("")) != "")
              .withColumn("skills", merged_skills(F.col("job_description"),
                                                  F.col("other_conditions"), loose_skills))
              .select(F.col("url").alias("_url"), *DETAIL_COLUMNS))
    joined = present.join(chosen, detail_url(F.col("_id")) == F.col("_url"))
    return joined.select("seq", "job_id", "job_title", "company", "industry", "salary",
                         *DETAIL_COLUMNS)


@dataclass
class DetailCrawlOutput:
    postings: DataFrame
    quarantined: DataFrame
    paths: dict


def run_detail_crawl(listings: DataFrame, snapshots: DataFrame, out_dir: str, start: int = 0,
                     end: int | None = None) -> DetailCrawlOutput:
    """Write enriched postings as CSV (lists joined) and JSON Lines, and the failed
    posting pages apart; return what was written."""
    spark = snapshots.sparkSession
    paths = {"csv": os.path.join(out_dir, "postings_csv"),
             "json": os.path.join(out_dir, "postings_json"),
             "rows": os.path.join(out_dir, "postings"),
             "quarantine": os.path.join(out_dir, "quarantine")}
    pages = with_job_id(snapshots)
    dp = os.path.join(out_dir, "parsed_details")
    detail_pages(pages).write.mode("overwrite").parquet(dp)
    parsed = spark.read.parquet(dp)
    failed_pages(parsed, detail_failure_reason()).write.mode("overwrite").parquet(paths["quarantine"])
    detail_crawl_enrich(listings, parsed, start, end).write.mode("overwrite").parquet(paths["rows"])
    rows = spark.read.parquet(paths["rows"])
    write_postings_csv(rows, paths["csv"], mode="overwrite")
    write_postings_json(rows, paths["json"], mode="overwrite")
    return DetailCrawlOutput(rows, spark.read.parquet(paths["quarantine"]), paths)


# -- integrated crawl -------------------------------------------------------------

@dataclass
class CrawlPlan:
    added: DataFrame
    quarantined: DataFrame
    progress: DataFrame


def plan_integrated_crawl(parsed: ParsedPages, store: DataFrame) -> CrawlPlan:
    """New postings from saved pages, as the integrated crawl adds them to the store.

    Cards come from list pages; a card qualifies when its id is present, not
    stored, and a non-failed posting page for that id follows its list page
    (before the next list page). The first qualifying card per id wins, by
    (snapshot, position). Stored ids are removed before the posting-page
    join, which is where the expensive work happens. ``store`` needs only a
    ``job_id`` column.
    """
    owners = with_owner_page(parsed.keys)

    cards = cards_with_pay(parsed.lists).where(F.col("job_id") != X.NA)
    # Probe the store with the (smaller) set of card ids: the store side is
    # only scanned and filtered, and the anti join runs on the hits.
    stored = known_job_ids(store).join(cards.select("job_id").distinct(), "job_id", "left_semi")
    cards = cards.join(stored, "job_id", "left_anti")
    details = (X.detail_records(usable_details(parsed.details))
               .join(owners, "snapshot_id")
               .select(F.col("snapshot_id").alias("detail_snapshot_id"),
                       F.col("owner_id"), F.col("url").alias("detail_url"),
                       *[c for c in DETAIL_COLUMNS if c != "skills"]))
    matched = cards.join(details, (cards["snapshot_id"] == details["owner_id"])
                         & (details["detail_url"] == F.concat(F.lit(DETAIL_URL_PREFIX),
                                                              cards["job_id"])))
    chosen = keep_first(matched, ["job_id"], [F.col("snapshot_id"), F.col("card_pos"),
                                              F.col("detail_snapshot_id")])
    added = chosen.withColumn("skills", merged_skills(F.col("job_description"),
                                                      F.col("other_conditions"), strict_skills))
    added = added.select(*POSTING_COLUMNS, "snapshot_id", "card_pos", "fetched_at")

    quarantined = all_failed_pages(parsed.lists, parsed.details)
    url_page = F.regexp_extract("url", r"&page=([0-9]+)$", 1)
    progress = (parsed.lists
                .select(F.regexp_extract("url", r"\?(.*)&page=[0-9]+$", 1).alias("query_params"),
                        F.coalesce(F.when(url_page != "", url_page).try_cast("int"),
                                   F.col("page")).alias("page"))
                .where(F.col("query_params") != "")
                .groupBy("query_params").agg(F.max("page").cast("int").alias("last_page")))
    return CrawlPlan(added, quarantined, progress)


@dataclass
class CrawlOutput:
    added: DataFrame
    paths: dict


def run_integrated_crawl(snapshots: DataFrame, store: DataFrame, out_dir: str,
                         store_path: str | None = None) -> CrawlOutput:
    """Run the integrated crawl and write, in order: quarantined pages, the added
    postings (appended to the store), CSV, JSON Lines, the per-category split,
    and last the progress per search.
    """
    spark = snapshots.sparkSession
    parsed = materialize_pages(parse_pages(snapshots), out_dir)
    plan = plan_integrated_crawl(parsed, store.select("job_id"))
    paths = {
        "quarantine": os.path.join(out_dir, "quarantine"),
        "added": os.path.join(out_dir, "added"),
        "store": store_path or os.path.join(out_dir, "store"),
        "csv": os.path.join(out_dir, "postings_csv"),
        "json": os.path.join(out_dir, "postings_json"),
        "by_category": os.path.join(out_dir, "by_category"),
        "progress": os.path.join(out_dir, "progress"),
    }
    plan.quarantined.write.mode("overwrite").parquet(paths["quarantine"])
    # Materialise the new rows once; every later output reads these files.
    plan.added.write.mode("overwrite").parquet(paths["added"])
    added = spark.read.parquet(paths["added"])
    flat = flatten_lists(added.select(*POSTING_COLUMNS)).withColumn("stored_at", F.current_timestamp())
    flat.write.mode("append").parquet(paths["store"])
    write_postings_csv(added.select(*POSTING_COLUMNS), paths["csv"], mode="overwrite")
    write_postings_json(added.select(*POSTING_COLUMNS), paths["json"], mode="overwrite")
    parted = added.withColumns({"category": category_code(F.col("source_url")),
                                "run_date": utc_date_text(F.col("fetched_at"))})
    write_by_category(flatten_lists(parted.select(*POSTING_COLUMNS, "category", "run_date")),
                      paths["by_category"], mode="overwrite")
    (plan.progress.withColumn("saved_at", F.current_timestamp())
     .write.mode("append").parquet(paths["progress"]))
    return CrawlOutput(added.select(*POSTING_COLUMNS), paths)
