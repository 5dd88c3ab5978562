"""First-seen posting counts per category and crawl date, over listings read as a stream.

A posting counts once, under the category and date of the row where its id
first appears in crawl order (seq), even when later rows carry earlier
timestamps. Spark keeps that row of each posting as state, so a batch costs
what its own rows cost, and neither the order of arrival nor the split into
batches changes the counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import nulled
from ..sources.partitioned import with_category_and_date
from ..sources.tables import LISTINGS
from .batches import read_batches, write_batch

#: Listing files per micro-batch.
FILES_PER_BATCH = 4

_FIRST_SEEN = "job_id string, first struct<seq:bigint,category:string,run_date:string>"


def first_seen(rows: DataFrame) -> DataFrame:
    """(job_id, first): the row of lowest seq of each posting, with its category and run date."""
    dated = with_category_and_date(
        rows.select(nulled("job_id").alias("job_id"), "seq", "source_url", "crawled_at"))
    return (dated.where(F.col("job_id").isNotNull())
            .groupBy("job_id").agg(F.min(F.struct("seq", "category", "run_date")).alias("first")))


def run_new_posting_counts(spark: SparkSession, inbox: str, out_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Drain ``inbox`` (resuming from the checkpoint) and return counts per
    (category, run_date) of postings first seen there.

    Each batch writes the postings that it saw; one that runs again starts
    from the same state and writes the same rows.
    """
    table = os.path.join(out_dir, "first_seen")
    listings = (spark.readStream.schema(LISTINGS).option("maxFilesPerTrigger", files_per_batch)
                .parquet(inbox))
    query = (first_seen(listings).writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return new_posting_counts(spark, table)


def new_posting_counts(spark: SparkSession, table: str) -> DataFrame:
    rows = read_batches(spark, table, spark.createDataFrame([], _FIRST_SEEN).schema)
    # A posting has a row for each batch that saw it; the lowest is the first sighting of all.
    first = rows.groupBy("job_id").agg(F.min("first").alias("first"))
    return first.groupBy("first.category", "first.run_date").agg(F.count("*").alias("n"))
