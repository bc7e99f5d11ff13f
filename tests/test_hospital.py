"""Hospital-stay analyses against their reference SQL and brute-force statistics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import hospital as h
from tests_support import ODD, SCALES
from ttest_reference import moments, p_value
from conftest import assert_matches_sql, data_dir, rows_of_spark, schema_of

CLEAN_SCHEMA = ("income_date date, outcome_date date, user_id bigint, is_num bigint, code string, payer string, "
                "fin_source string, dept string, profile string, bed_days bigint, is_plan string, "
                "income_mkb string, outcome_mkb string")
CASES = {
    "hospital_stay_summary": (h.hospital_stay_summary_job, h.HOSPITAL_STAY_SUMMARY_SQL,
                              "n bigint, mean double, std double, min bigint, q1 double, median double, q3 double, "
                              "max bigint, iqr double, whisker_low bigint, whisker_high bigint, outliers bigint"),
    "hospital_stay_histogram": (h.hospital_stay_histogram_job, h.HOSPITAL_STAY_HISTOGRAM_SQL,
                                "bin int, bin_low double, bin_high double, n bigint"),
    "hospital_stay_box_by_department": (h.hospital_stay_box_by_department_job,
                                        h.HOSPITAL_STAY_BOX_BY_DEPARTMENT_SQL,
                                        "dept string, q1 double, median double, q3 double, iqr double, "
                                        "whisker_low bigint, whisker_high bigint, outliers bigint"),
    "hospital_top_departments": (h.hospital_top_departments_job, h.HOSPITAL_TOP_DEPARTMENTS_SQL,
                                 "dept string, mean_bed_days double, stays bigint"),
    "hospital_monthly_admissions": (h.hospital_monthly_admissions_job, h.HOSPITAL_MONTHLY_ADMISSIONS_SQL,
                                    "year int, month int, month_start date, admissions bigint"),
    "hospital_duplicate_rows": (h.hospital_duplicate_rows_job, h.HOSPITAL_DUPLICATE_ROWS_SQL,
                                "income_date string, outcome_date string, user_id bigint, is_num bigint, "
                                "code string, region string, payer string, fin_source string, dept string, "
                                "profile string, bed_days bigint, is_plan string, income_mkb string, "
                                "outcome_mkb string, copies bigint"),
    "hospital_column_profile": (h.hospital_column_profile_job, h.HOSPITAL_COLUMN_PROFILE_SQL,
                                "column string, type string, rows bigint, missing bigint, missing_share double, "
                                "distinct_values bigint"),
}


@pytest.mark.parametrize("scale", SCALES + [ODD])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, schema = CASES[name]
    df = job(spark, data_dir(scale))
    assert schema_of(df) == schema
    assert_matches_sql(df, sql, data_dir(scale))


@pytest.mark.parametrize("scale", SCALES + [ODD])
def test_clean_job_writes_tables(spark, tmp_path, scale):
    out = str(tmp_path / "clean")
    df = h.hospital_clean_job(spark, data_dir(scale), out)
    assert schema_of(df) == CLEAN_SCHEMA
    assert_matches_sql(df, h.HOSPITAL_CLEAN_SQL, data_dir(scale))
    audit = rows_of_spark(spark.read.parquet(out + "/audit").orderBy("step_no"))
    raw = spark.read.parquet(data_dir(scale) + "/hospital_stays.parquet").count()
    assert audit[0][2] == raw and audit[-1][3] == df.count()
    assert all(a[3] == b[2] for a, b in zip(audit, audit[1:]))
    quarantine = spark.read.parquet(out + "/quarantine")
    assert quarantine.count() == audit[1][4]


def test_unpadded_and_impossible_dates(spark):
    rows = [("1.2.2021", "01.02.2021", 1, 1, "c", "r1", "p", "f", "d", "pr", 3, "Плановая", "A", "B"),
            ("01.02.2021", "1.2.2021", 1, 1, "c", "r2", "p", "f", "d", "pr", 3, "Плановая", "A", "B"),
            ("31.02.2021", "1.3.2021", 2, 2, "c", "r1", "p", "f", "d", "pr", 4, "Плановая", "A", "B"),
            ("", "1.3.2021", 3, 3, "c", "r1", "p", "f", "d", "pr", 4, "Плановая", "A", "B"),
            ("1.3.2021", "2.3.2021", 4, 4, "c", "r1", "p", "f", "d", "pr", 4, "Плановая", None, "B")]
    raw = spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c in h.INTEGER_COLUMNS else 'string'}" for c in h.RAW_COLUMNS))
    clean, quarantine = h.split_stays(raw)
    assert clean.count() == 1  # the two stays differ only in region and in date padding
    assert quarantine.count() == 2


def test_stay_summary_of_few_and_missing_bed_days(spark):
    def summary(*days):
        stays = spark.createDataFrame([(d, "a") for d in days], "bed_days bigint, dept string")
        return tuple(h.stay_summary(stays).first())

    assert summary() == (0, *[None] * 10, 0)
    assert summary(None, 4) == (1, 4.0, None, 4, 4.0, 4.0, 4.0, 4, 0.0, 4, 4, 0)
    expected = (5, 9.6, math.sqrt(289.3), 1, 2.0, 2.0, 3.0, 40, 1.0, 1, 3, 1)
    assert summary(1, 2, 2, 3, None, 40) == pytest.approx(expected)


def test_stay_summary_reads_the_cleaned_stays_once(spark):
    """Every pass starts from the stays per length, which Spark computes once for all of them."""
    df = h.hospital_stay_summary_job(spark, data_dir("sf0.001"))
    nodes = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    cleaned = [node for node in nodes if "Aggregate [" in node and "outcome_mkb" in node]
    assert 0 < len(cleaned) == sum("Aggregate [bed_days#" in node for node in nodes)


STAY_DATES = "user_id bigint, dept string, income_date date, outcome_date date, income_mkb string"


def test_readmissions_of_odd_stays(spark):
    day = lambda d: dt.date(2021, 3, d)
    rows = [(1, "a", day(1), day(5), "X"), (1, "b", day(8), day(9), "X"),    # back after three days
            (2, "a", day(10), day(4), "X"),                                  # ends before it begins, follows no stay
            (3, "a", day(10), day(4), "X"), (3, "a", day(10), day(4), "Y"),  # each follows the other
            (None, "a", day(1), day(5), "X"), (None, "a", day(8), day(9), "X"),  # unknown patients are not matched
            (4, None, day(1), day(5), "X"), (4, None, day(5), day(6), "X")]  # a transfer
    out = {r[0]: tuple(r[1:]) for r in h.readmissions(spark.createDataFrame(rows, STAY_DATES)).collect()}
    assert out == {"a": (6, 3, 50.0, 5.0), "b": (1, 0, 0.0, None), None: (2, 0, 0.0, None)}
    assert h.readmissions(spark.createDataFrame([], STAY_DATES)).count() == 0


def test_readmissions_clean_the_stays_once(spark):
    """Both sides of the join read written stays: neither looks at the raw columns again."""
    df = h.hospital_readmissions_job(spark, data_dir("sf0.001"))
    assert "mkb" not in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_stay_tests_brute_force(spark, scale):
    clean = h.clean_stays(spark.read.parquet(data_dir(scale) + "/hospital_stays.parquet"))
    rows = {r["test"]: r for r in h.stay_tests(clean).collect()}
    values = [r[0] for r in clean.select("bed_days").collect()]
    planned = [r[0] for r in clean.where(F.col("is_plan") == h.PLANNED).select("bed_days").collect()]
    emergency = [r[0] for r in clean.where(F.col("is_plan") == h.EMERGENCY).select("bed_days").collect()]
    n, m, v = moments(values)
    for name, mu, alt in (("mean_ne_7", 7, "two-sided"), ("mean_gt_10", 10, "greater")):
        t = (m - mu) / math.sqrt(v / n)
        r = rows[name]
        assert r["n_a"] == n and math.isclose(r["mean_a"], m, rel_tol=1e-9)
        assert math.isclose(r["t"], t, rel_tol=1e-9) and r["dof"] == n - 1
        assert abs(r["p_value"] - p_value(t, n - 1, alt)) < 1e-8
        assert r["reject"] == (r["p_value"] < 0.05) and r["n_b"] is None
    n1, m1, v1 = moments(planned)
    n2, m2, v2 = moments(emergency)
    u1, u2 = v1 / n1, v2 / n2
    t = (m1 - m2) / math.sqrt(u1 + u2)
    dof = (u1 + u2) ** 2 / (u1 ** 2 / (n1 - 1) + u2 ** 2 / (n2 - 1))
    r = rows["plan_vs_emergency"]
    assert (r["n_a"], r["n_b"]) == (n1, n2)
    assert math.isclose(r["t"], t, rel_tol=1e-9) and math.isclose(r["dof"], dof, rel_tol=1e-9)
    assert abs(r["p_value"] - p_value(t, dof, "two-sided")) < 1e-8


def test_known_p_values(spark):
    from quarry.functions.stats import student_t_p_value
    df = spark.createDataFrame([(1.0, 1.0), (2.228138852, 10.0)], "t double, dof double")
    out = [r[0] for r in df.select(student_t_p_value("t", "dof")).collect()]
    assert abs(out[0] - 0.5) < 1e-9 and abs(out[1] - 0.05) < 1e-8
    half = [r[0] for r in df.select(student_t_p_value("t", "dof", "greater")).collect()]
    assert abs(half[0] - 0.25) < 1e-9 and abs(half[1] - 0.025) < 1e-8


def test_tests_null_when_too_small(spark):
    stays = spark.createDataFrame([(5, "Плановая"), (5, "Экстренная")], "bed_days bigint, is_plan string")
    for r in h.stay_tests(stays).collect():
        assert r["t"] is None and r["p_value"] is None and r["reject"] is None


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_approx_quantiles_within_rank_error(spark, scale):
    clean = h.clean_stays(spark.read.parquet(data_dir(scale) + "/hospital_stays.parquet"))
    out = h.stay_quantiles_approx(clean).collect()
    groups = {}
    for dept, v in clean.select("dept", "bed_days").collect():
        groups.setdefault(dept, []).append(v)
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[r["dept"]])
        n = len(vals)
        assert r["n"] == n
        for p, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert got in vals
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_type_narrowing(spark, tmp_path, scale):
    out = str(tmp_path / "narrow")
    df = h.hospital_type_narrowing_job(spark, data_dir(scale), out)
    assert schema_of(df) == "column string, min bigint, max bigint, narrow_type string"
    assert_matches_sql(df, h.HOSPITAL_TYPE_NARROWING_SQL, data_dir(scale))
    written = spark.read.parquet(out + "/stays_narrow")
    types = {f.name: f.dataType.simpleString() for f in written.schema.fields}
    for c, _, _, t in rows_of_spark(df):
        assert types[c] == t
