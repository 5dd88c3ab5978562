"""Tell job seekers, day by day, which new postings fit them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.salary import normalize_salaries
from ..functions.titles import clean_titles, title_skill_hits
from ..functions.urls import utc_date
from ..operators.postings import known_job_ids, union_dedup


@dataclass(frozen=True)
class Profile:
    """What someone looks for; no cities means any city."""

    name: str
    skills: tuple[str, ...]
    cities: tuple[str, ...]
    min_pay: float


PROFILES = (
    Profile("engineer", ("python", "spark", "etl"), (), 50000),
    Profile("analyst", ("sql", "tableau", "power bi"), ("台北市", "新北市"), 40000),
    Profile("cloud", ("aws", "gcp", "azure", "docker", "kubernetes"), ("台北市", "新竹市", "新竹縣"), 45000),
)


def new_job_alerts(listings: DataFrame, store: DataFrame, profiles: Sequence[Profile] = PROFILES, k: int = 10) -> DataFrame:
    """The ``k`` best new postings for each profile and day of the crawl, best first.

    A posting fits if its title names one of the profile's skills, its location
    begins with one of the cities and its pay isn't known to be too low. More
    matching skills come first, then higher pay, then the earlier listing.
    """
    new = union_dedup(normalize_salaries(listings)).join(known_job_ids(store), "job_id", "left_anti")
    new = clean_titles(new).withColumn("skills", title_skill_hits(F.col("title_clean"))["skill"])
    matches = []
    for p in profiles:
        n_skills = F.size(F.array_intersect("skills", F.array(*[F.lit(s) for s in p.skills])))
        city = F.lit(True) if not p.cities else F.coalesce(
            F.exists(F.array(*[F.lit(c) for c in p.cities]), lambda c: F.startswith(F.col("location"), c)), F.lit(False))
        fits = (n_skills > 0) & city & F.coalesce(F.col("salary_avg") >= p.min_pay, F.lit(True))
        matches.append(F.when(fits, F.struct(F.lit(p.name).alias("profile"), n_skills.alias("n_skills"))))
    # A posting is read once for all profiles.
    fitting = new.withColumn("m", F.explode(F.filter(F.array(*matches), lambda m: m.isNotNull()))).select(
        "m.profile", utc_date(F.col("crawled_at")).alias("day"), "seq", "job_id", "job_title", "company", "m.n_skills",
        "salary_avg", "source_url")
    order = Window.partitionBy("profile", "day").orderBy(F.desc("n_skills"), F.desc_nulls_last("salary_avg"), "seq")
    return (fitting.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("profile", "day", "rank", "job_id", "job_title", "company", "n_skills", "salary_avg", "source_url"))


def write_digests(alerts: DataFrame, path: str) -> None:
    """One folder for each profile and day with the postings to send."""
    alerts.repartition("profile", "day").sortWithinPartitions("rank").write.partitionBy("profile", "day").parquet(path)
