"""The donation-feed ingest as an incremental Structured Streaming job.

New Parquet files landing in the feed folder are picked up in micro-batches.
Each batch is split as the batch ingest does (bad dates to the quarantine,
good rows de-duplicated by id, ``known_donor`` flagged) and only ids not yet
in the clean table are added.  Re-deliveries can arrive long after the
original, so de-duplication is against the clean table itself rather than
against watermark-bounded state.

A re-delivery is an exact copy, so it carries the original's donation date.
The clean table is therefore partitioned by donation ``month`` as well as by
``batch_id``, and a batch compares its ids only with the months it holds:
the partition filter prunes the scan to those folders, so the cost of a
batch follows the months it touches, not the size of the whole table.  The
month list of a batch is small (one value per calendar month present).

Every batch writes into its own ``batch_id`` partitions with dynamic
partition overwrite, and compares only against earlier batches: when Spark
replays a batch after a failure, the replay replaces that batch's partitions
instead of appending a second copy, so the tables are the same as after a
clean run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.dates import month_start
from quarry.plans.donors import split_donation_feed

FEED_SCHEMA = "id bigint, user_id bigint, donation_date date"


def _month() -> Column:
    return month_start("donation_date")


def _batch_months(batch: DataFrame) -> list[Column]:
    """The calendar months of the dated rows of one micro-batch (a superset of its clean months).

    Months travel as ISO text written by Spark, which keeps years such as
    201 that Python's date formatting cannot hand back to the JVM.
    """
    months = (batch.where(F.col("donation_date").isNotNull())
              .select(F.date_format(_month(), "yyyy-MM-dd").alias("m")).distinct().collect())
    return [F.to_date(F.lit(r["m"])) for r in months]


def _existing_ids(spark: SparkSession, path: str, before_batch: int,
                  months: list[Column]) -> DataFrame | None:
    try:
        table = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return table.where((F.col("batch_id") < before_batch) & F.col("month").isin(months)).select("id")


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def start_donation_feed(spark: SparkSession, feed_dir: str, users: DataFrame, out_dir: str,
                        checkpoint_location: str | None = None, as_of: str | dt.date | None = None,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental ingest of ``feed_dir`` into ``out_dir/clean`` and ``out_dir/quarantine``.

    ``checkpoint_location`` defaults to a folder under the shared
    ``spark.checkpoint.dir``.  With ``available_now`` the query processes
    what is in the folder and stops; otherwise it keeps running.
    """
    clean_path, quarantine_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    if checkpoint_location is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("give checkpoint_location or set spark.checkpoint.dir")
        checkpoint_location = os.path.join(base, "quarry-streams", "donation_feed")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = split_donation_feed(batch, users, as_of)
        seen = _existing_ids(batch.sparkSession, clean_path, batch_id, _batch_months(batch))
        if seen is not None:
            clean = clean.join(seen, "id", "left_anti")
        _write_batch(clean.withColumns({"month": _month(), "batch_id": F.lit(batch_id)}), clean_path,
                     ["month", "batch_id"])
        _write_batch(quarantine.withColumn("batch_id", F.lit(batch_id)), quarantine_path, ["batch_id"])

    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
