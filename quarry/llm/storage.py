"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarry.session import shared_dir


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    The table survives lost executors and cuts the lineage.  Each call takes a
    new folder, so concurrent runs never meet; the caller's result may read it
    lazily, so it stays until the shared folder is emptied.  ``options`` go to
    the Parquet writer.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
