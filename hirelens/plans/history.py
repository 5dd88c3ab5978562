"""Reports over repeated crawls: versions of a posting, stale postings, page coverage, skill pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import null_sentinels, nulled
from ..functions.salary import normalize_salaries
from ..functions.titles import clean_titles, title_skill_hits
from ..functions.urls import utc_date

#: A change of any of these starts a new version of a posting.
VERSIONED = ("job_title", "company", "industry", "location", "experience", "education", "salary", "tags")


def skill_pair_counts(listings: DataFrame) -> DataFrame:
    """How many postings name both skills of a pair in their titles, for pairs that occur."""
    titled = clean_titles(null_sentinels(listings.select("job_id", "job_title"))).where("job_id is not null")
    skills = titled.select("job_id", F.explode(title_skill_hits(F.col("title_clean"))["skill"]).alias("skill"))
    # At most 22 terms for each posting, so the pairs of one posting are few.
    sets = skills.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    pairs = F.flatten(F.transform("skills", lambda a, i: F.transform(
        F.slice("skills", i + 2, F.size("skills")), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return (sets.where(F.size("skills") > 1).select(F.explode(pairs).alias("p")).groupBy("p.skill_a", "p.skill_b")
            .agg(F.count("*").alias("n")))


def stale_postings(store: DataFrame, sightings: DataFrame, date: str) -> DataFrame:
    """Stored postings last seen on or before ``date`` (a UTC day).

    ``sightings`` has job_id and seen_at; a posting's own stored_at counts too.
    """
    stored = null_sentinels(store.select("job_id", "stored_at")).where("job_id is not null").distinct()
    last = sightings.groupBy("job_id").agg(F.max("seen_at").alias("seen_at"))
    return (stored.join(last, "job_id", "left")
            .select("job_id", "stored_at", F.greatest("stored_at", "seen_at").alias("last_seen"))
            .where(utc_date(F.col("last_seen")) <= F.lit(date).cast("date")))


def posting_change_history(listings: DataFrame) -> DataFrame:
    """One row per version of each posting, with when it held and how its pay changed."""
    rows = normalize_salaries(null_sentinels(listings)).where("job_id is not null")
    in_time = Window.partitionBy("job_id").orderBy("crawled_at", "seq")
    state = F.struct(*VERSIONED)
    rows = rows.withColumn("version", F.sum(F.when(
        F.lag(state).over(in_time).eqNullSafe(state), 0).otherwise(1)).over(in_time).cast("int"))
    versions = rows.groupBy("job_id", "version").agg(
        F.min("crawled_at").alias("valid_from"), F.count("*").alias("n_seen"),
        *[F.first(c).alias(c) for c in VERSIONED], F.first("salary_avg").alias("salary_avg"))
    by_version = Window.partitionBy("job_id").orderBy("version")
    return versions.select(
        "job_id", "version", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"), "n_seen",
        *VERSIONED, F.col("salary_avg").cast("double").alias("salary_avg"),
        (F.col("salary_avg") - F.lag("salary_avg").over(by_version)).cast("double").alias("pay_change"))


def crawl_coverage(searches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Whether each result page of each search is saved, failed or missing.

    ``attempts`` has one row per saved list page: url, fetched_at and failed.
    """
    pages = searches.where("start_page <= end_page").select(
        "search_id", "base_url", "query_params", F.explode(F.sequence("start_page", "end_page")).alias("page"))
    pages = pages.select("search_id", "page", F.concat("base_url", F.lit("?"), "query_params", F.lit("&page="),
                                                       F.col("page").cast("string")).alias("url"))
    tried = attempts.groupBy("url").agg(F.count("*").alias("attempts"), F.max("fetched_at").alias("last_fetched"),
                                        F.min("failed").alias("all_failed"))
    return pages.join(tried, "url", "left").select(
        "search_id", "page", "url", F.when(F.col("attempts").isNull(), "missing").when(F.col("all_failed"), "failed")
        .otherwise("saved").alias("status"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_fetched")


#: A posting not seen for more than this many days before the latest crawl has closed.
CLOSED_AFTER_DAYS = 30


def posting_lifetimes(listings: DataFrame, other_sightings: DataFrame) -> DataFrame:
    """Per industry, how many postings stay online for how long (a Kaplan-Meier curve).

    Postings that are still open count among those at risk up to the days they
    have been seen for, and never as closed. ``other_sightings`` has job_id and
    seen_at. One row per industry and number of days at which postings closed.
    """
    latest = listings.agg(F.max(utc_date(F.col("crawled_at")))).first()[0]
    own = listings.select(nulled("job_id").alias("job_id"), F.col("crawled_at").alias("seen_at"), "seq",
                          nulled("industry").alias("industry"))
    seen = own.unionByName(other_sightings.select("job_id", "seen_at"), allowMissingColumns=True)
    day = utc_date(F.col("seen_at"))
    postings = (seen.where("job_id is not null").groupBy("job_id")
                .agg(F.min(day).alias("first"), F.max(day).alias("last"), F.min_by("industry", "seq").alias("industry"))
                .where("industry is not null"))
    closed = F.datediff(F.lit(latest).cast("date"), F.col("last")) > CLOSED_AFTER_DAYS
    counts = postings.groupBy("industry", F.datediff("last", "first").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(closed).alias("closed"))
    by_days = Window.partitionBy("industry").orderBy("days")
    curve = counts.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    curve = curve.where("closed > 0").withColumn("survival", F.product(1 - F.col("closed") / F.col("at_risk")).over(
        by_days.rowsBetween(Window.unboundedPreceding, 0)))
    return curve.select("industry", "days", "at_risk", "closed", "survival")
