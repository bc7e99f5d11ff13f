"""Profiling of the raw startup export, and reading it from zipped CSV.

These figures describe the table as delivered, before any cleaning: per
column types, gaps and distinct counts; numeric and text summaries; which
columns go missing together; and the status mix.  Wide tables are
profiled in long form (one ``(column, value)`` row per cell, counted with
map-side combining), so 41 columns cost one pass and one shuffle rather
than 41 jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.aggregate import value_counts
from quarry.operators.profile import (column_profile, dataset_report, describe_categorical, describe_numeric,
                                      missing_patterns)
from quarry.plans._io import table
from quarry.plans._sql import profile_sql
from quarry.sources.zipped import read_zipped_csv

_TYPES = ("seed", "venture", "equity_crowdfunding", "undisclosed", "convertible_note", "debt_financing", "angel",
          "grant", "private_equity", "post_ipo_equity", "post_ipo_debt", "secondary_market", "product_crowdfunding")
# The raw export's columns and their types, in stored order.
RAW_SCHEMA = (
    [("permalink", "string"), ("name", "string"), ("homepage_url", "string"), ("category_list", "string"),
     ("market", "string"), ("funding_total_usd", "string"), ("status", "string"), ("country_code", "string"),
     ("state_code", "string"), ("region", "string"), ("city", "string"), ("funding_rounds", "bigint"),
     ("participants", "bigint"), ("founded_at", "string"), ("founded_month", "string"),
     ("founded_quarter", "string"), ("founded_year", "bigint"), ("first_funding_at", "string"),
     ("mid_funding_at", "string"), ("last_funding_at", "string")]
    + [(t, "double") for t in _TYPES]
    + [(f"round_{r}", "double") for r in "ABCDEFGH"])
RAW_COLUMNS = [c for c, _ in RAW_SCHEMA]


def status_shares(raw: DataFrame) -> DataFrame:
    """Frequency and share of each non-missing status, as stored."""
    return value_counts(raw, "status", normalize=True)


def read_startups_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ZIP archives, each one semicolon-separated startup CSV.

    All 41 columns are text and empty fields are NULL; an archive whose
    header differs fails the job.
    """
    return read_zipped_csv(spark, path, sep=";", columns=RAW_COLUMNS)


STARTUPS_COLUMN_PROFILE_SQL = profile_sql("startups", RAW_SCHEMA)
_NUMERIC = [c for c, t in RAW_SCHEMA if t != "string"]
_TEXT = [c for c, t in RAW_SCHEMA if t == "string"]
STARTUPS_DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(\"{c}\") AS n, avg(\"{c}\") AS mean, "
    f"CASE WHEN count(\"{c}\") >= 2 THEN stddev_samp(\"{c}\") END AS std, CAST(min(\"{c}\") AS DOUBLE) AS min, "
    f"quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.5) AS median, "
    f"quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.75) AS q3, CAST(max(\"{c}\") AS DOUBLE) AS max, "
    f"quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.75) - quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.25) AS iqr "
    f"FROM startups" for c in _NUMERIC)
STARTUPS_DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(\"{c}\") AS n, count(DISTINCT \"{c}\") AS distinct_values, "
    f"(SELECT \"{c}\" FROM startups WHERE \"{c}\" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top, "
    f"(SELECT count(*) FROM startups WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\" ORDER BY count(*) DESC LIMIT 1) "
    f"AS top_freq FROM startups" for c in _TEXT)
STARTUPS_MISSING_PATTERNS_SQL = f"""
WITH p AS (SELECT concat_ws(',', {', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in RAW_COLUMNS)})
                  AS pattern FROM startups)
SELECT pattern, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM p GROUP BY pattern
"""
STARTUPS_STATUS_SHARES_SQL = """
SELECT status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM startups WHERE status IS NOT NULL GROUP BY status
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "startups")


def startups_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_raw(spark, data_dir))


def startups_describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(_raw(spark, data_dir))


def startups_describe_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_categorical(_raw(spark, data_dir))


def startups_dataset_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw column: profile, numeric summary and commonest text value together."""
    return dataset_report(_raw(spark, data_dir))


def startups_missing_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_patterns(_raw(spark, data_dir))


def startups_status_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_shares(_raw(spark, data_dir)).select("status", "n", F.col("share"))
