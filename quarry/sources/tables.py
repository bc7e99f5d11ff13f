"""Named Parquet tables: one file or folder per table inside a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import shared_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader, so callers should select and filter right after this.
    """
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table or view registered in the session catalog."""
    return spark.table(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote.

    Overwrite mode makes the job idempotent: rerunning on the same input
    leaves the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For a step that several later ones use, or that ends an iteration: it is
    computed once, survives lost executors and cuts the lineage.  Each call takes
    a new folder, which stays until the shared folder is emptied.
    """
    path = write_table(df, shared_dir(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}"))
    return df.sparkSession.read.schema(df.schema).parquet(path)
