"""Prepare a training corpus: filter, de-duplicate, clean and encode the documents.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns token ids. What a stage decides about a text
holds for every row with that text, whatever its doc_id: ids may be null or
repeat. A null text is treated as an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import queries as Q
from hirelens.llm.byte_pairs import BytePairs, encode_texts
from hirelens.llm.contamination import find_benchmark_passages
from hirelens.llm.near_duplicates import near_duplicate_groups
from hirelens.llm.secrets import content_id, findings, redact, update_ledger
from hirelens.llm.toxicity import score, train
from hirelens.operators.positions import unused_name
from hirelens.session import scratch_path


def _drop_texts(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the texts that ``find(docs, id_col)`` returns, told by their content."""
    content = unused_name(docs, "content")
    rows = docs.withColumn(content, content_id(F.col("text")))
    return rows.join(find(rows, content).select(content).distinct(), content, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores at or above its limit."""
    model = train(docs, Q.table(spark, sf_dir, "labels").where(~Q.held_out()))
    return _drop_texts(docs, lambda rows, content: score(rows, model, content).where(F.col("score") >= Q.TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of nearly equal texts: that with the smallest doc_id, null last."""
    row, path = unused_name(docs, "row"), scratch_path(spark, "numbered")
    # Written once, so that a row keeps its number when tasks run again.
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicate_groups(rows.select(order.alias("id"), "text"), "id")
    dropped = groups.where("id != group_id").select(F.col("id.row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    benchmark = Q.table(spark, sf_dir, "benchmark")
    return _drop_texts(docs, lambda rows, content: find_benchmark_passages(rows, benchmark, content)
                       .where(Q.is_contaminated()))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    ledger = update_ledger(docs, scratch_path(spark, "secrets-ledger"))
    clean = findings(docs, ledger).withColumn("text", redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text").cast("bigint"))
                            .otherwise(F.col("n_chars"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document: doc_id, n_tokens and ids."""
    return encode_texts(docs, BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], Q.VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written and read again before the next."""
    docs = Q.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
