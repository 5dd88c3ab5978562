"""Output split into folders by search category code and run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.urls import category_code, utc_date_text


def with_category_and_date(df: DataFrame, url_col: str = "source_url",
                           ts_col: str = "crawled_at") -> DataFrame:
    """Add ``category`` (last four of the jobcat code, 'nown' when absent) and ``run_date``."""
    return df.withColumns({"category": category_code(F.col(url_col)),
                           "run_date": utc_date_text(F.col(ts_col))})


def write_by_category(df: DataFrame, path: str, fmt: str = "parquet",
                      mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` (with category and run_date) into category=/run_date= folders.

    Rows are clustered by the two keys first so each task writes few files;
    the rebalance hint lets adaptive execution split a hot (category, date)
    over several tasks and merge small ones, instead of one task per key.
    """
    (df.hint("rebalance", "category", "run_date")
     .write.mode(mode).partitionBy("category", "run_date").options(**options).format(fmt).save(path))


def read_by_category(spark: SparkSession, path: str, schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read partitioned output back; category and run_date stay text (codes keep zeros)."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("category", T.StringType(), True),
        T.StructField("run_date", T.StringType(), True),
    ])
    return spark.read.schema(full).format(fmt).load(path)
