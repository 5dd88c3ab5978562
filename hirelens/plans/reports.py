"""Market reports over the analysis table (see ``features.prepare_features``).

Every report is an aggregate with map-side partial aggregation followed by
a bounded top-k or a small ordered result; none collects postings. Ties in
top-k lists go to the key in ascending code-point order. Reports read the
prepared table, so ``title_lower``/``title_clean`` and ``imputed`` are
available; pass ``prepare_features(listings)`` (persisted when many reports
run together).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.experience import EXPERIENCE_LEVELS
from ..functions.titles import PAIR_REPORT_SKILLS, TITLE_SKILLS, match_title_skills
from ..operators.distribution import box_stats, density_curve, histogram
from ..operators.topk import top_k
from .features import FEATURE_COLUMNS, remote_postings

TOP_N = 10
HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
#: Column aliases for the experience levels in cross-tabs, in level order.
LEVEL_ALIASES = ("exp_any", "exp_1y", "exp_2y", "exp_3y", "exp_4y", "exp_5y", "exp_6y",
                 "exp_7y", "exp_8y", "exp_10y")
#: Rank accuracy of the approximate quantiles (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def posting_counts(features: DataFrame) -> DataFrame:
    """All rows, rows with pay after imputation, rows whose pay text parsed."""
    return features.agg(
        F.count("*").alias("total_rows"),
        F.count("salary_avg").alias("salaried_rows"),
        F.count_if(~F.col("imputed")).alias("parsed_rows"),
    )


def null_profile(features: DataFrame) -> DataFrame:
    """Nulls per analysis column, one row per column, in column order."""
    counts = features.agg(*[
        F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in FEATURE_COLUMNS
    ])
    return counts.unpivot([], list(FEATURE_COLUMNS), "column_name", "null_count")


def experience_distribution(features: DataFrame) -> DataFrame:
    """Rows per level for all ten levels (zero when absent), largest first."""
    rank = F.col("experience_rank")
    counts = features.agg(*[
        F.count_if(rank == i + 1).cast("bigint").alias(f"l{i + 1}")
        for i in range(len(EXPERIENCE_LEVELS))
    ])
    stack = ", ".join(f"'{lvl}', {i + 1}, l{i + 1}" for i, lvl in enumerate(EXPERIENCE_LEVELS))
    return (counts.selectExpr(f"stack({len(EXPERIENCE_LEVELS)}, {stack}) "
                              "as (experience_level, experience_rank, n)")
            .orderBy(F.desc("n"), F.asc("experience_rank")))


def top_industries(features: DataFrame, k: int = TOP_N) -> DataFrame:
    counts = (features.where(F.col("industry").isNotNull())
              .groupBy("industry").agg(F.count("*").alias("n")))
    return top_k(counts, k, [F.desc("n"), F.asc("industry")])


def industry_salary(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Mean, exact median and count of pay for the ``k`` industries with most rows."""
    stats = (features.where(F.col("industry").isNotNull())
             .groupBy("industry")
             .agg(F.avg("salary_avg").alias("mean_salary"),
                  F.median("salary_avg").cast("double").alias("median_salary"),
                  F.count("*").alias("n")))
    return top_k(stats, k, [F.desc("n"), F.asc("industry")])


def location_salary(features: DataFrame) -> DataFrame:
    return (features.where(F.col("location").isNotNull())
            .groupBy("location")
            .agg(F.avg("salary_avg").alias("mean_salary"), F.count("*").alias("n"))
            .orderBy("location"))


def title_skill_rows(features: DataFrame, text_col: str = "title_clean",
                     terms: tuple[str, ...] = TITLE_SKILLS) -> DataFrame:
    return match_title_skills(features, text_col, terms)


def top_skills(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Skills named in the most cleaned titles."""
    counts = (title_skill_rows(features.select("seq", "title_clean"))
              .groupBy("skill").agg(F.count("*").alias("n")))
    return top_k(counts, k, [F.desc("n"), F.asc("skill")])


def skill_salary(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Mean pay per skill in the raw lower-cased title; the ``k`` best paid."""
    sal = features.where(F.col("salary_avg").isNotNull()).select("seq", "title_lower", "salary_avg")
    stats = (title_skill_rows(sal, "title_lower")
             .groupBy("skill").agg(F.avg("salary_avg").alias("mean_salary"),
                                   F.count("*").alias("n")))
    return top_k(stats, k, [F.desc("mean_salary"), F.asc("skill")])


def salary_histogram(features: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return histogram(features, "salary_avg", bins)


def salary_density(features: DataFrame, points: int = DENSITY_POINTS,
                   bins: int = HISTOGRAM_BINS) -> DataFrame:
    return density_curve(features, "salary_avg", points, bins)


def salary_box_by_experience(features: DataFrame) -> DataFrame:
    df = features.where(F.col("experience_level").isNotNull())
    # At most ten levels: the quartile table is size-bounded and broadcast.
    return (box_stats(df, "salary_avg", ["experience_level", "experience_rank"], few_groups=True)
            .orderBy("experience_rank"))


def salary_box_by_remote(features: DataFrame) -> DataFrame:
    return box_stats(features, "salary_avg", ["is_remote"], few_groups=True).orderBy("is_remote")


def remote_by_industry(features: DataFrame, k: int = TOP_N) -> DataFrame:
    counts = (remote_postings(features).where(F.col("industry").isNotNull())
              .groupBy("industry").agg(F.count("job_id").alias("n")))
    return top_k(counts, k, [F.desc("n"), F.asc("industry")])


def industry_experience_pivot(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Counts by industry and level for the first ``k`` industries by name, zero-filled."""
    level = F.col("experience_level")
    has_id = F.col("job_id").isNotNull()
    counts = (features.where(F.col("industry").isNotNull() & level.isNotNull())
              .groupBy("industry")
              .agg(*[F.count_if(has_id & (level == lvl)).cast("bigint").alias(alias)
                     for lvl, alias in zip(EXPERIENCE_LEVELS, LEVEL_ALIASES)]))
    return top_k(counts, k, [F.asc("industry")])


def _skill_pairs(features: DataFrame, key: str, key_order, k: int) -> DataFrame:
    terms = TITLE_SKILLS[:PAIR_REPORT_SKILLS]
    cols = ["seq", "title_clean", key] + (["experience_rank"] if key == "experience_level" else [])
    pairs = title_skill_rows(features.select(*cols), "title_clean", terms)
    group = [key, "skill"] + (["experience_rank"] if key == "experience_level" else [])
    counts = pairs.groupBy(*group).agg(F.count("*").alias("n"))
    out = top_k(counts, k, [F.desc("n"), key_order, F.asc("skill")])
    return out.select(key, "skill", "n")


def skills_by_experience(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Most frequent (level, skill) pairs over the first five title terms; null level kept."""
    return _skill_pairs(features, "experience_level", F.asc_nulls_last("experience_rank"), k)


def skills_by_education(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Most frequent (education, skill) pairs over the first five title terms; null kept."""
    return _skill_pairs(features, "education", F.asc_nulls_last("education"), k)


def experience_remote_pivot(features: DataFrame) -> DataFrame:
    has_id = F.col("job_id").isNotNull()
    return (features.where(F.col("experience_level").isNotNull())
            .groupBy("experience_level", "experience_rank")
            .agg(F.count_if(has_id & ~F.col("is_remote")).cast("bigint").alias("remote_false"),
                 F.count_if(has_id & F.col("is_remote")).cast("bigint").alias("remote_true"))
            .orderBy("experience_rank")
            .select("experience_level", "remote_false", "remote_true"))


def remote_distribution(features: DataFrame) -> DataFrame:
    return (features.groupBy("is_remote").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), F.asc("is_remote")))


def remote_by_education(features: DataFrame) -> DataFrame:
    return (remote_postings(features).where(F.col("education").isNotNull())
            .groupBy("education").agg(F.count("job_id").alias("n"))
            .orderBy(F.desc("n"), F.asc("education")))


def remote_top_skills(features: DataFrame, k: int = TOP_N) -> DataFrame:
    return top_skills(remote_postings(features), k)


def approx_industry_salary_quantiles(features: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact n and approximate quartiles per industry (bounded sketch per group)."""
    return (features.where(F.col("industry").isNotNull())
            .groupBy("industry")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("salary_avg", [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select("industry", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))
            .orderBy("industry"))




#: log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
DISTINCT_LG_K = 14


def approx_distinct_postings(listings: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Rows and estimated distinct ids per (category, run date); estimate capped at rows.

    An HLL sketch per group keeps memory fixed (a few KB) however many ids
    a group holds, and merges map-side. Small groups stay in the sketch's
    coupon-list mode, where the count is exact, so tiny groups do not suffer
    register collisions.
    """
    from ..functions.nulls import nulled
    from ..sources.partitioned import with_category_and_date
    df = with_category_and_date(listings.select("job_id", "source_url", "crawled_at")) \
        .withColumn("job_id", nulled("job_id")).where(F.col("job_id").isNotNull())
    return (df.groupBy("category", "run_date")
            .agg(F.count("*").alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("job_id", lg_k)).alias("_est"))
            .select("category", "run_date", "rows",
                    F.least(F.col("_est"), F.col("rows")).cast("bigint").alias("distinct_ids")))


def company_size_pay(features: DataFrame) -> DataFrame:
    """Pay and remote share by company size class and listed-company flag."""
    return (features.groupBy("company_size", "is_listed")
            .agg(F.count("*").alias("n"),
                 F.avg("salary_avg").alias("mean_salary"),
                 F.median("salary_avg").cast("double").alias("median_salary"),
                 F.avg(F.col("is_remote").cast("double")).alias("remote_share"))
            .orderBy("company_size", "is_listed"))


def top_hiring_companies(features: DataFrame, k: int = TOP_N) -> DataFrame:
    """Companies with the most listings: rows, distinct postings and mean pay.

    One staffing company can hold a large share of all rows; the counts and
    sums aggregate map-side, and the distinct-posting count is planned as a
    (company, id) pre-aggregation, so that company never lands whole in one task.
    """
    stats = (features.where(F.col("company").isNotNull())
             .groupBy("company")
             .agg(F.count("*").alias("n"),
                  F.countDistinct("job_id").alias("postings"),
                  F.avg("salary_avg").alias("mean_salary")))
    return top_k(stats, k, [F.desc("n"), F.asc("company")])


def pay_by_crawl_month(features: DataFrame) -> DataFrame:
    """Listings, distinct postings and median pay per industry and crawl month (UTC, yyyy-MM).

    Follows the market over time. Distinct postings are counted apart from the
    median, which would otherwise be gathered for each posting first; both
    sides have one row per (industry, month).
    """
    from ..functions.urls import utc_date_text
    month = F.concat_ws("-", F.substring(utc_date_text(F.col("crawled_at")), 1, 4),
                        F.substring(utc_date_text(F.col("crawled_at")), 5, 2))
    dated = (features.where(F.col("industry").isNotNull() & F.col("crawled_at").isNotNull())
             .withColumn("month", month))
    by_month = dated.groupBy("industry", "month")
    pay = by_month.agg(F.count("*").alias("n"),
                       F.median("salary_avg").cast("double").alias("median_salary"))
    postings = by_month.agg(F.countDistinct("job_id").alias("postings"))
    return (pay.join(postings, ["industry", "month"])
            .select("industry", "month", "n", "postings", "median_salary")
            .orderBy("industry", "month"))
