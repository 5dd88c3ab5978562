"""The whole analysis job: every summary table behind the six figures.

The analysis table is prepared once and written to the scratch folder, then
each report reads the few columns it needs. The combined result is a long table of (report, figures, row)
with each report row as JSON, which is what a dashboard or a notebook reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from . import reports as R
from .features import prepare_features

#: Figures and the reports behind their panels, in panel order.
FIGURES = (
    ("salary", ("salary_histogram", "salary_density", "salary_box_by_experience",
                "industry_salary", "salary_box_by_remote")),
    ("industry", ("top_industries", "industry_salary", "remote_by_industry",
                  "industry_experience_pivot")),
    ("experience", ("experience_distribution", "salary_box_by_experience",
                    "skills_by_experience", "experience_remote_pivot")),
    ("remote", ("remote_distribution", "salary_box_by_remote", "remote_by_industry",
                "remote_by_education")),
    ("skills", ("top_skills", "skill_salary", "remote_top_skills", "skills_by_education")),
    ("overview", ("salary_histogram", "salary_density", "salary_box_by_experience",
                  "industry_salary", "salary_box_by_remote", "top_skills",
                  "experience_remote_pivot")),
)

#: Tables printed before the figures: counts, null profile and pay by location.
SUMMARIES = ("posting_counts", "null_profile", "location_salary")


def report_tables(listings: DataFrame) -> dict[str, DataFrame]:
    """Every report, keyed by name, over one written analysis table."""
    path = scratch_path(listings.sparkSession, "analysis")
    prepare_features(listings).write.parquet(path)
    features = listings.sparkSession.read.parquet(path)
    names = list(SUMMARIES) + sorted({r for _, rs in FIGURES for r in rs})
    return {name: getattr(R, name)(features) for name in names}


def market_analysis_tables(listings: DataFrame) -> DataFrame:
    """(report, figures, row): every report row once, with the figures whose panels it feeds
    ('summary' for the printed tables), and the row as JSON."""
    tables = report_tables(listings)
    uses: dict[str, list[str]] = {name: ["summary"] for name in SUMMARIES}
    for figure, names in FIGURES:
        for name in names:
            uses.setdefault(name, [])
            if figure not in uses[name]:
                uses[name].append(figure)
    parts = [_as_rows(name, figures, tables[name]) for name, figures in uses.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_rows(name: str, figures: list[str], df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("report"),
                     F.array(*[F.lit(f) for f in figures]).alias("figures"),
                     F.to_json(F.struct(*df.columns)).alias("row"))
