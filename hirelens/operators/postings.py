"""Posting-level set operations: known ids, new postings, keep-first, enrich, merge.

Keep-first picks are by ``seq`` (the crawl's row order), so results do not
depend on partitioning or batch splits. Joins on posting id are left to the
planner (AQE picks broadcast or sort-merge at run time); nothing forces a
broadcast of the growing store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.nulls import nulled, null_sentinels
from ..functions.skills import merged_skills, strict_skills
from ..functions.urls import detail_url
from .topk import keep_first


def known_job_ids(store: DataFrame) -> DataFrame:
    """Distinct non-null ids of the store (absent markers count as null)."""
    return (store.select(nulled("job_id").alias("job_id"))
            .where(F.col("job_id").isNotNull()).distinct())


def present_ids(listings: DataFrame) -> DataFrame:
    """Listings after absent markers are nulled, without rows lacking an id."""
    return null_sentinels(listings).where(F.col("job_id").isNotNull())


def new_postings(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Listings whose id is present and not stored; repeats within listings stay."""
    return present_ids(listings).join(known_job_ids(store), "job_id", "left_anti")


def dedup_within_page(listings: DataFrame) -> DataFrame:
    """First card (lowest seq) per (page URL, id)."""
    return keep_first(present_ids(listings), ["source_url", "job_id"], [F.col("seq")])


def union_dedup(*batches: DataFrame) -> DataFrame:
    """Union batches by name and keep the earliest row (lowest seq) per id."""
    merged = batches[0]
    for b in batches[1:]:
        merged = merged.unionByName(b, allowMissingColumns=True)
    return keep_first(present_ids(merged), ["job_id"], [F.col("seq")])


def latest_details(details: DataFrame) -> DataFrame:
    """One detail record per id: latest crawl, ties to the smallest description (nulls last).

    Remaining columns break any further tie, so the pick never depends on
    partitioning (exact copies are interchangeable anyway).
    """
    order = [F.desc_nulls_last("crawled_at"), F.asc_nulls_last("job_description")]
    order += [F.asc_nulls_last(c) for c in details.columns
              if c not in ("job_id", "crawled_at", "job_description")]
    return keep_first(details.where(F.col("job_id").isNotNull()), ["job_id"], order)


def with_skills(details: DataFrame, tagger=strict_skills) -> DataFrame:
    """Add ``skills``: tags of the description and of the other conditions, united."""
    return details.withColumn("skills", merged_skills(F.col("job_description"),
                                                       F.col("other_conditions"), tagger))


def enrich_listings(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join of listings with the latest detail record per id.

    Detail values replace same-named listing values; the detail crawl time is
    kept as ``detail_crawled_at``. Repeated listings give repeated rows.
    """
    chosen = with_skills(latest_details(details)).withColumnRenamed("crawled_at",
                                                                    "detail_crawled_at")
    left = present_ids(listings)
    shared = [c for c in left.columns if c in chosen.columns and c != "job_id"]
    return left.drop(*shared).join(chosen, "job_id", "inner")


def merge_into_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-only merge: store rows unchanged, plus the first batch row of each new id.

    Columns are aligned by name; a column missing on one side is null there.
    ``origin`` tells the two apart. Re-merging the same batch adds nothing
    once the result becomes the store.
    """
    fresh = new_rows_for_store(store, batch)
    stored = store.withColumn("origin", F.lit("store")).withColumn("seq", F.lit(None).cast("bigint"))
    return stored.unionByName(fresh.withColumn("origin", F.lit("batch")), allowMissingColumns=True)


def append_to_store(batch: DataFrame, path: str) -> DataFrame:
    """Append the rows that an insert-only merge adds to the store at ``path``; return the whole store.

    The store keeps its columns: those that ``batch`` lacks are null in new
    rows. Appending the same batch again adds nothing.
    """
    spark = batch.sparkSession
    store = spark.read.parquet(path)
    fresh = store.limit(0).unionByName(new_rows_for_store(store, batch), allowMissingColumns=True)
    fresh.select(*store.columns).write.mode("append").parquet(path)
    return spark.read.schema(store.schema).parquet(path)


def new_rows_for_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Only the rows an insert-only merge would append (first batch row per unseen id)."""
    known = known_job_ids(store)
    return keep_first(batch.where(F.col("job_id").isNotNull()).join(known, "job_id", "left_anti"),
                      ["job_id"], [F.col("seq")])


def detail_fetch_queue(listings: DataFrame, store: DataFrame) -> DataFrame:
    """First-seen listing per id that the store lacks, with the detail URL to fetch."""
    first = keep_first(new_postings(listings, store), ["job_id"], [F.col("seq")])
    return first.select("job_id", "seq", "source_url", detail_url(F.col("job_id")).alias("detail_url"))


def description_skill_counts(details: DataFrame) -> DataFrame:
    """Distinct postings per skill, from the latest detail record of each posting."""
    tagged = with_skills(latest_details(details)).select("job_id", F.explode("skills").alias("skill"))
    # One record per posting and distinct tags per record, so a row count is a posting count.
    return (tagged.groupBy("skill").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), F.asc("skill")))


#: Detail fields in the order of a detail record, and what the extractors write where they found nothing.
DETAIL_FIELDS = ("job_description", "job_categories", "management_responsibility", "work_shift", "remote_work", "bt_exp",
                 "languages", "tools", "work_skills", "other_conditions")
NOT_FOUND = ("未知", "--")


def repair_details(store: DataFrame, details: DataFrame) -> DataFrame:
    """Fill detail fields that stored postings lack from other detail records of the same posting.

    Each field takes its latest value that isn't absent, so fields can come
    from different records; of values equally late the lowest is taken. Adds
    ``filled``, the names of the replaced fields. A posting without an id, or
    without such a record, stays as it is.
    """
    def present(c: str) -> Column:
        if isinstance(store.schema[c].dataType, T.ArrayType):
            return F.coalesce(F.exists(c, lambda v: ~v.isin(*NOT_FOUND)), F.lit(False))
        return F.coalesce(~F.col(c).isin(*NOT_FOUND), F.lit(False))

    age = -F.coalesce(F.unix_micros("crawled_at"), F.lit(-2**62))
    found = null_sentinels(details).where("job_id is not null").groupBy("job_id").agg(
        *[F.min(F.when(present(c), F.struct(age.alias("age"), F.col(c).alias("value"))))["value"].alias(f"_{c}")
          for c in DETAIL_FIELDS])
    lacking = {c: ~present(c) & F.col(f"_{c}").isNotNull() for c in DETAIL_FIELDS}
    filled = F.filter(F.array(*[F.when(lacks, c) for c, lacks in lacking.items()]), lambda c: c.isNotNull())
    return store.join(found, "job_id", "left").withColumn("filled", filled).select(*[
        F.when(lacking[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in lacking else F.col(c)
        for c in store.columns], "filled")
