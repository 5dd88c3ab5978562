"""Posting files: headed UTF-8 CSV with a byte-order mark, and JSON Lines.

CSV is the store's interchange format: list columns are joined with ','
(which cannot be undone when a value holds a comma), values are written
untrimmed and quoted as needed so newlines, quotes and commas survive.
JSON Lines keeps arrays intact and leaves null fields out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.nulls import null_sentinels, nulled
from .tables import bind_schema

BOM = "\ufeff"  # byte-order mark written before the header
LIST_SEPARATOR = ","
LIST_COLUMNS = ("job_categories", "tools", "work_skills")

#: The stored posting as typed columns (lists as arrays).
POSTING_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("job_id", T.StringType()), ("job_title", T.StringType()), ("company", T.StringType()),
        ("industry", T.StringType()), ("location", T.StringType()),
        ("experience", T.StringType()), ("education", T.StringType()),
        ("salary", T.StringType()), ("tags", T.StringType()), ("update_date", T.StringType()),
        ("source_url", T.StringType()), ("job_description", T.StringType()),
        ("job_categories", T.ArrayType(T.StringType())),
        ("management_responsibility", T.StringType()), ("work_shift", T.StringType()),
        ("remote_work", T.StringType()), ("bt_exp", T.StringType()),
        ("languages", T.StringType()), ("tools", T.ArrayType(T.StringType())),
        ("work_skills", T.ArrayType(T.StringType())), ("other_conditions", T.StringType()),
        ("stored_at", T.TimestampType()),
    ]
])

#: Columns of the postings that the integrated crawl writes, and their types.
CRAWLED_TYPES = {
    "job_id": "string", "job_title": "string", "company": "string", "industry": "string", "location": "string",
    "experience": "string", "education": "string", "salary": "string", "salary_min": "bigint", "salary_max": "bigint",
    "salary_avg": "double", "salary_note": "string", "tags": "string", "update_date": "string", "source_url": "string",
    "job_description": "string", "skills": "array<string>", "job_categories": "array<string>",
    "management_responsibility": "string", "work_shift": "string", "remote_work": "string", "bt_exp": "string",
    "languages": "string", "tools": "array<string>", "work_skills": "array<string>", "other_conditions": "string",
}

#: Options that keep CSV text intact: quoted multi-line values, nothing trimmed.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def split_list(col: Column) -> Column:
    """Comma-joined text back to an array, empty pieces kept; null stays null."""
    return F.when(col.isNotNull(), F.split(col, LIST_SEPARATOR, -1))


def join_list(col: Column) -> Column:
    """Array to comma-joined text; null stays null (null items are skipped)."""
    return F.when(col.isNotNull(), F.array_join(col, LIST_SEPARATOR))


def postings_from_flat(flat: DataFrame) -> DataFrame:
    """Typed postings from the flattened (all-text) store rows.

    Columns are bound by name; absent markers become nulls; list columns are
    split back into arrays. No row is dropped, nothing is trimmed.
    """
    texts = [f.name for f in POSTING_SCHEMA.fields if f.name != "stored_at"]
    present = set(flat.columns)
    cols = [(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in texts]
    ts = (F.col("stored_at").cast("timestamp") if "stored_at" in present
          else F.lit(None).cast("timestamp")).alias("stored_at")
    df = null_sentinels(flat.select(*cols, ts))
    return df.withColumns({c: split_list(F.col(c)) for c in LIST_COLUMNS}).select(
        *[f.name for f in POSTING_SCHEMA.fields])


def flatten_lists(df: DataFrame) -> DataFrame:
    """Join every array<string> column with ',' for CSV output."""
    return df.withColumns({f.name: join_list(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, T.ArrayType)})


def _strip_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first and first.startswith(BOM):
        return df.withColumnRenamed(first, first[len(BOM):])
    return df


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed posting CSV (BOM optional, multi-line fields) as typed postings."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return postings_from_flat(_strip_bom(raw))


def write_postings_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write postings as headed UTF-8 CSV with a byte-order mark; lists joined by ','.

    Returns False and writes nothing when ``df`` is empty. Every part file
    starts with the BOM because it is carried by the first header name.
    """
    if df.isEmpty():
        return False
    flat = flatten_lists(df)
    first = flat.columns[0]
    (flat.withColumnRenamed(first, BOM + first)
     .write.mode(mode).options(**CSV_OPTIONS).csv(path))
    return True


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV back as text columns, without trimming or typing."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return _strip_bom(raw)


def read_crawled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed postings, pay and skills included, from the CSV files that the integrated crawl writes.

    Columns are bound by name. Absent markers become nulls in all text but the
    id; joined lists are split, so a value that held a comma comes back as
    several. Whole amounts may have a decimal point. No files give no rows.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in CRAWLED_TYPES.items())
    try:
        raw = read_csv_text(spark, path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    raw = bind_schema(raw, T.StructType([T.StructField(name, T.StringType()) for name in CRAWLED_TYPES]))
    columns = []
    for name, kind in CRAWLED_TYPES.items():
        value = F.col(name) if name == "job_id" else nulled(name)
        if kind == "array<string>":
            value = split_list(value)
        elif kind == "bigint":
            value = value.try_cast("decimal(38,6)").cast("bigint")
        elif kind == "double":
            value = value.try_cast("double")
        columns.append(value.alias(name))
    return raw.select(*columns)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of all files below ``path``, each file one JSON array that may span many lines.

    Fields are bound by name; a field that a record leaves out is null. A file
    is read by one task, record by record.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("encoding", "UTF-8").json(path)


def write_postings_json(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write JSON Lines: arrays intact, non-ASCII unescaped, null fields left out."""
    if df.isEmpty():
        return False
    df.write.mode(mode).option("ignoreNullFields", "true").option("encoding", "UTF-8").json(path)
    return True


def read_postings_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`write_postings_json` with a declared schema."""
    return bind_schema(spark.read.schema(schema).json(path), schema)
