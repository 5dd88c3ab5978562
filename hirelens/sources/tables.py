"""Declared schemas of the crawl tables and a reader that binds them by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Result cards as the list crawl wrote them; every field is text, absent is 'N/A'.
LISTINGS = _schema(
    ("seq", L), ("job_title", S), ("job_id", S), ("company", S), ("industry", S),
    ("location", S), ("experience", S), ("education", S), ("salary", S), ("tags", S),
    ("update_date", S), ("source_url", S), ("page", I), ("card_pos", I), ("crawled_at", TS),
)

#: Detail-page records of the detail crawl, keyed by posting id (re-crawls repeat ids).
JOB_DETAILS = _schema(
    ("job_id", S), ("job_description", S), ("job_categories", ARR),
    ("management_responsibility", S), ("work_shift", S), ("remote_work", S), ("bt_exp", S),
    ("languages", S), ("tools", ARR), ("work_skills", ARR), ("other_conditions", S),
    ("crawled_at", TS),
)

#: The de-duplicated store, flattened as CSV: list columns are comma-joined text.
POSTING_STORE = _schema(
    ("job_id", S), ("job_title", S), ("company", S), ("industry", S), ("location", S),
    ("experience", S), ("education", S), ("salary", S), ("tags", S), ("update_date", S),
    ("source_url", S), ("job_description", S), ("job_categories", S),
    ("management_responsibility", S), ("work_shift", S), ("remote_work", S), ("bt_exp", S),
    ("languages", S), ("tools", S), ("work_skills", S), ("other_conditions", S),
    ("stored_at", TS),
)

#: Raw saved pages in arrival order: search-result ('list') and posting ('detail') pages.
PAGE_SNAPSHOTS = _schema(
    ("snapshot_id", L), ("url", S), ("kind", S), ("page", I), ("fetched_at", TS), ("html", S),
)

#: Saved search definitions expanded into page URLs by the crawl.
JOB_SEARCHES = _schema(
    ("search_id", L), ("base_url", S), ("query_params", S), ("start_page", I),
    ("end_page", I), ("created_at", TS),
)

#: Saved resume points: last page reached per search, one row per save.
CRAWL_PROGRESS = _schema(("query_params", S), ("last_page", I), ("saved_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "job_details": JOB_DETAILS,
    "posting_store": POSTING_STORE,
    "page_snapshots": PAGE_SNAPSHOTS,
    "job_searches": JOB_SEARCHES,
    "crawl_progress": CRAWL_PROGRESS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Binding by name (never by position) keeps files with reordered or extra
    columns readable; a missing column becomes a typed null.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Read one crawl table (parquet) from ``data_dir`` with its declared schema.

    ``partitions`` deals the rows out anew, which moves the whole table. It is
    for small tables that are stored in one piece and feed costly rules.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    df = bind_schema(df, schema) if schema is not None else df
    return df if partitions is None else df.repartition(partitions)
