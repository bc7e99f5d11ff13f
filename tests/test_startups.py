"""Raw-startup profiling against reference SQL, and the zipped-CSV reader."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest

from quarry.plans import startups as s
from tests_support import ODD, SCALES
from conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark, schema_of

CASES = {
    "startups_column_profile": (s.startups_column_profile_job, s.STARTUPS_COLUMN_PROFILE_SQL,
                                "column string, type string, rows bigint, missing bigint, missing_share double, "
                                "distinct_values bigint"),
    "startups_describe_numeric": (s.startups_describe_numeric_job, s.STARTUPS_DESCRIBE_NUMERIC_SQL,
                                  "column string, n bigint, mean double, std double, min double, q1 double, "
                                  "median double, q3 double, max double, iqr double"),
    "startups_describe_categorical": (s.startups_describe_categorical_job, s.STARTUPS_DESCRIBE_CATEGORICAL_SQL,
                                      "column string, n bigint, distinct_values bigint, top string, top_freq bigint"),
    "startups_missing_patterns": (s.startups_missing_patterns_job, s.STARTUPS_MISSING_PATTERNS_SQL,
                                  "pattern string, rows bigint, share double"),
    "startups_status_shares": (s.startups_status_shares_job, s.STARTUPS_STATUS_SHARES_SQL,
                               "status string, n bigint, share double"),
}


@pytest.mark.parametrize("scale", SCALES + [ODD])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, schema = CASES[name]
    df = job(spark, data_dir(scale))
    assert schema_of(df) == schema
    assert_matches_sql(df, sql, data_dir(scale))


def _zip(path, header, rows, sep=";"):
    text = io.StringIO()
    w = csv.writer(text, delimiter=sep, quotechar='"', lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("part.csv", text.getvalue())


def test_zip_reader_reads_every_archive(spark, tmp_path):
    cols = ["a", "b", "c"]
    # Made-up rows with separators, quotes, line breaks and empty fields.
    rows1 = [["1", "x;y", ""], ["2", 'he said "hi"', "line\nbreak"]]
    rows2 = [["3", " padded ", "z"]]
    _zip(tmp_path / "one.zip", cols, rows1)
    _zip(tmp_path / "two.zip", cols, rows2)
    out = rows_of_spark(s.read_zipped_csv(spark, str(tmp_path), sep=";", columns=cols))
    assert_same_rows(out, [("1", "x;y", None), ("2", 'he said "hi"', "line\nbreak"), ("3", " padded ", "z")])


def test_zip_reader_rejects_other_header(spark, tmp_path):
    _zip(tmp_path / "one.zip", ["a", "b"], [["1", "2"]])
    _zip(tmp_path / "two.zip", ["a", "c"], [["3", "4"]])
    with pytest.raises(Exception, match="header"):
        s.read_zipped_csv(spark, str(tmp_path), sep=";", columns=["a", "b"]).collect()


def test_dataset_report_joins_summaries(spark):
    rep = {r["column"]: r for r in s.startups_dataset_report_job(spark, data_dir("sf0.01")).collect()}
    prof = {r["column"]: r for r in s.startups_column_profile_job(spark, data_dir("sf0.01")).collect()}
    assert set(rep) == set(prof) and len(rep) == 41
    assert rep["seed"]["num_median"] is not None and rep["seed"]["top"] is None
    assert rep["status"]["top"] is not None and rep["status"]["num_mean"] is None
    assert all(rep[c]["missing"] == prof[c]["missing"] for c in rep)
