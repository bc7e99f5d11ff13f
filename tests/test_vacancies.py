"""Vacancy analyses against their reference SQL."""

from __future__ import annotations

import pytest

from quarry.plans import vacancies as v
from tests_support import ODD, SCALES
from conftest import assert_matches_sql, data_dir, rows_of_spark, schema_of

CASES = {
    "vacancy_salary_range": (v.vacancy_salary_range_job, v.VACANCY_SALARY_RANGE_SQL,
                             "avg_salary_from decimal(13,0), min_salary_from decimal(12,1), "
                             "max_salary_from decimal(12,1), avg_salary_to decimal(13,0), "
                             "min_salary_to decimal(12,1), max_salary_to decimal(12,1)"),
    "vacancies_by_area": (v.vacancies_by_area_job, v.VACANCIES_BY_AREA_SQL, "area string, vacancies bigint"),
    "vacancies_by_employer": (v.vacancies_by_employer_job, v.VACANCIES_BY_EMPLOYER_SQL,
                              "employer string, vacancies bigint"),
    "vacancies_by_work_mode": (v.vacancies_by_work_mode_job, v.VACANCIES_BY_WORK_MODE_SQL,
                               "employment string, schedule string, vacancies bigint"),
    "vacancy_grade_mix": (v.vacancy_grade_mix_job, v.VACANCY_GRADE_MIX_SQL,
                          "position string, grade string, vacancies bigint"),
    "vacancy_top_employers": (v.vacancy_top_employers_job, v.VACANCY_TOP_EMPLOYERS_SQL,
                              "employer string, employment string, schedule string, avg_salary_from double, "
                              "avg_salary_to double, vacancies bigint"),
    "vacancy_hard_skills": (v.vacancy_hard_skills_job, v.VACANCY_HARD_SKILLS_SQL,
                            "skill string, experience string, name string, n bigint"),
    "vacancy_soft_skills": (v.vacancy_soft_skills_job, v.VACANCY_SOFT_SKILLS_SQL,
                            "skill string, experience string, name string, n bigint"),
}

ORDERED = {"vacancies_by_area", "vacancies_by_employer", "vacancies_by_work_mode"}


@pytest.mark.parametrize("scale", SCALES + [ODD])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, schema = CASES[name]
    df = job(spark, data_dir(scale))
    assert schema_of(df) == schema
    assert_matches_sql(df, sql, data_dir(scale), ordered=name in ORDERED)


def test_keywords_ignore_case(spark):
    rows = [(1, "Ведущий АНАЛИТИК ДАННЫХ", "e", "a", "Senior (6+ years)", "full", "day", None, None, None, None),
            (2, "System Analyst", "e", "a", None, "full", "day", None, None, None, None),
            (3, "Системный аналитик данных", "e", "a", "БЕЗ ОПЫТА", "full", "day", None, None, None, None),
            (4, "Developer", "e", "a", "junior", "full", "day", None, None, None, None)]
    df = spark.createDataFrame(rows, "vacancy_id bigint, name string, employer string, area string, "
                                     "experience string, employment string, schedule string, "
                                     "salary_from decimal(12,1), salary_to decimal(12,1), key_skills_1 string, "
                                     "soft_skills_1 string")
    out = sorted(rows_of_spark(v.vacancy_grade_mix(df)))
    assert out == [("data_analyst", "junior", 1), ("data_analyst", "senior", 1), ("system_analyst", "undefined", 1)]
