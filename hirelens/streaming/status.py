"""Which postings are open, closed or reopened, kept up to date while crawls arrive.

Each batch writes the spells of the postings that it saw: the stretches of time
in which a posting was seen again and again without a longer break. The spells
of all batches are joined when the status is read, so a late sighting can join
two of them, and the result depends neither on the order of arrival nor on how
rows are split into batches. A posting that stays unseen gets no row that could
close it: ``posting_status`` closes it by the clock, which is the latest
sighting of any posting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.nulls import nulled
from ..sources.tables import LISTINGS
from .batches import read_batches, write_batch

#: Listing files per micro-batch.
FILES_PER_BATCH = 4
#: A posting unseen for longer than this many days has closed.
CLOSED_AFTER_DAYS = 30
DAY = 86_400_000_000

SPELLS = "job_id string, opened bigint, last bigint, n_seen bigint"


def join_spells(spells: DataFrame, limit: int) -> DataFrame:
    """Join the spells of each posting that are no more than ``limit`` apart."""
    in_time = Window.partitionBy("job_id").orderBy("opened", "last")
    reached = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (spells.withColumn("opens", F.when(F.col("opened") - reached <= limit, 0).otherwise(1))
                .withColumn("spell", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy("job_id", "spell").agg(
        F.min("opened").alias("opened"), F.max("last").alias("last"), F.sum("n_seen").alias("n_seen")).drop("spell")


def seen_spells(sightings: DataFrame, limit: int) -> DataFrame:
    """Spells of the postings in ``sightings`` (job_id, at); all rows without an id make up one, for the clock."""
    moments = sightings.groupBy("job_id", F.when(F.col("job_id").isNotNull(), F.col("at")).alias("moment")).agg(
        F.min("at").alias("opened"), F.max("at").alias("last"), F.count("*").alias("n_seen"))
    return join_spells(moments.drop("moment"), limit)


def run_posting_status(spark: SparkSession, inbox: str, out_dir: str, days: int = CLOSED_AFTER_DAYS,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in all listings now in ``inbox`` (resuming from the checkpoint) and return the status of every posting.

    A batch that runs again writes the same rows. ``days`` must stay the same between runs.
    """
    table = os.path.join(out_dir, "spells")
    sightings = (spark.readStream.schema(LISTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
                 .select(nulled("job_id").alias("job_id"), F.unix_micros("crawled_at").alias("at")).where("at is not null"))
    query = (sightings.writeStream
             .foreachBatch(lambda df, batch_id: write_batch(seen_spells(df, days * DAY), table, batch_id))
             .option("checkpointLocation", os.path.join(out_dir, "spells_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return posting_status(spark, table, days)


def posting_status(spark: SparkSession, table: str, days: int = CLOSED_AFTER_DAYS) -> DataFrame:
    """One row per posting: status, when its last spell began, when it was last seen, and its sightings and returns.

    Rows without an id move the clock but are no posting.
    """
    rows = read_batches(spark, table, spark.createDataFrame([], SPELLS).schema)
    clock = rows.agg(F.max("last")).first()[0]
    latest = join_spells(rows.where("job_id is not null"), days * DAY).groupBy("job_id").agg(
        F.max("opened").alias("opened"), F.max("last").alias("last"), F.sum("n_seen").alias("n_seen"),
        (F.count("*") - 1).alias("n_reopened"))
    closed = F.lit(clock) - F.col("last") > days * DAY
    return latest.select(
        "job_id", F.when(closed, "closed").otherwise("open").alias("status"),
        F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros("last").alias("last_seen"), "n_seen",
        "n_reopened")
