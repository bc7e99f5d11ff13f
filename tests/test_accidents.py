"""Road-accident analyses against their reference SQL."""

from __future__ import annotations

import pytest

from quarry.plans import accidents as a
from tests_support import ODD, SCALES
from conftest import assert_matches_sql, data_dir, rows_of_spark, schema_of

CASES = {
    "accident_size_profile": (a.accident_size_profile_job, a.ACCIDENT_SIZE_PROFILE_SQL,
                              "participants_count int, n bigint, share double, nonpositive boolean, "
                              "above_five boolean, iqr_outlier boolean"),
    "accident_correlations": (a.accident_correlations_job, a.ACCIDENT_CORRELATIONS_SQL,
                              "x string, y string, n bigint, r double"),
    "accident_weather_mix": (a.accident_weather_mix_job, a.ACCIDENT_WEATHER_MIX_SQL,
                             "category string, weather string, n bigint, row_pct double"),
    "accident_top_category_weather": (a.accident_top_category_weather_job, a.ACCIDENT_TOP_CATEGORY_WEATHER_SQL,
                                      "category string, weather string, accidents bigint"),
    "accident_light_by_gender": (a.accident_light_by_gender_job, a.ACCIDENT_LIGHT_BY_GENDER_SQL,
                                 "gender string, light string, n bigint, pct double"),
    "accident_injury_contrast": (a.accident_injury_contrast_job, a.ACCIDENT_INJURY_CONTRAST_SQL,
                                 "cohort string, attribute string, rank int, value string, n bigint, "
                                 "share double, share_of_top double"),
    "accident_participant_key_check": (a.accident_participant_key_check_job,
                                       a.ACCIDENT_PARTICIPANT_KEY_CHECK_SQL, "id bigint, issue string, rows bigint"),
    "accident_size_density": (a.accident_size_density_job, a.ACCIDENT_SIZE_DENSITY_SQL,
                              "participants_count int, injured_count int, n bigint"),
}


@pytest.mark.parametrize("scale", SCALES + [ODD])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, schema = CASES[name]
    df = job(spark, data_dir(scale))
    assert schema_of(df) == schema
    assert_matches_sql(df, sql, data_dir(scale))


def _tables(spark, acc_rows, par_rows):
    acc = spark.createDataFrame(acc_rows, "id bigint, light string, weather string, category string, "
                                          "road_conditions string, participant_categories string")
    par = spark.createDataFrame(par_rows, "id bigint, role string, gender string, health_status string, "
                                          "participant_seq bigint")
    return acc, par


def test_first_driver_decides_injury(spark):
    acc, par = _tables(spark, [(1, "day", "w", "c", "r", "p"), (2, "day", "w", "c", "r", "p"),
                               (3, "night", "w", "c", "r", "p")],
                       [(1, a.DRIVER, "m", None, 1),  # first driver's health missing: injured
                        (2, "Пассажир", "f", "x", 1), (2, a.DRIVER, "f", a.UNHURT, 2), (2, a.DRIVER, "f", "x", 3)])
    out = {(r["cohort"], r["attribute"], r["value"]): r["n"] for r in a.injury_contrast(acc, par).collect()}
    assert out[("injured", "light", "day")] == 1
    assert out[("not_injured", "light", "day")] == 1  # accident 2: first driver unhurt
    assert out[("not_injured", "light", "night")] == 1  # accident 3: no driver row


def test_shares_sum_to_one(spark):
    df = a.weather_mix(spark.read.parquet(data_dir("sf0.01") + "/road_accidents.parquet"))
    for _, total in df.groupBy("category").sum("row_pct").collect():
        assert abs(total - 100.0) < 1e-9
    light = a.accident_light_by_gender_job(spark, data_dir("sf0.01"))
    for _, total in light.groupBy("gender").sum("pct").collect():
        assert abs(total - 100.0) < 1e-9


def test_key_check_reports_both_issues(spark):
    acc, par = _tables(spark, [(1, "d", "w", "c", "r", "p"), (2, "d", "w", "c", "r", "p")],
                       [(1, "Пассажир", "m", None, 1), (1, "Пассажир", "m", None, 1)])
    out = sorted(rows_of_spark(a.participant_key_check(acc, par)))
    assert out == [(1, "duplicate_seq", 2), (1, "no_driver", 2), (2, "no_driver", 0)]
