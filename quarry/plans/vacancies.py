"""Job-vacancy analyses: salary range, counts by area, employer and work mode,
analyst positions by seniority grade, top employers and commonest skills.

Input ``vacancies``: one row per vacancy with title, employer, area,
experience text, employment, schedule, the two salary bounds
(``DECIMAL(12,1)``, often missing) and the first hard and soft skill.
Text is grouped exactly as stored; keyword matching lower-cases both the
text and the keywords with Unicode rules, so Cyrillic titles match in any
case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.labels import classify_by_keywords
from quarry.functions.text import contains_any
from quarry.operators.filters import filter_non_blank
from quarry.operators.ordering import top_k
from quarry.plans._io import table

# Position keywords, in priority order: data analyst, then system analyst.
POSITION_RULES = (
    ("data_analyst", ("аналитик данных", "data analyst")),
    ("system_analyst", ("системный аналитик", "system analyst")),
)
# Seniority keywords of the experience text, in priority order.
GRADE_RULES = (
    ("junior", ("junior", "младший", "без опыта")),
    ("middle", ("middle", "средний", "1-3 года", "3-6 лет")),
    ("senior", ("senior", "старший", "более 6 лет")),
)
ANALYST_KEYWORD = "аналитик"  # "analyst"


def vacancy_salary_range(vacancies: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of both salary bounds over vacancies stating any salary.

    Means are rounded half away from zero to whole units on exact decimals;
    a bound with no values gives NULL.  Absurd values are kept.
    """
    stated = vacancies.where(F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())

    def mean(c: str):
        exact = F.sum(c) / F.count(c).cast("decimal(20,0)")
        return F.round(exact, 0).cast("decimal(13,0)")

    return stated.agg(mean("salary_from").alias("avg_salary_from"), F.min("salary_from").alias("min_salary_from"),
                      F.max("salary_from").alias("max_salary_from"), mean("salary_to").alias("avg_salary_to"),
                      F.min("salary_to").alias("min_salary_to"), F.max("salary_to").alias("max_salary_to"))


VACANCY_SALARY_RANGE_SQL = """
SELECT CAST(round(avg(salary_from)) AS DECIMAL(13, 0)) AS avg_salary_from,
       min(salary_from) AS min_salary_from, max(salary_from) AS max_salary_from,
       CAST(round(avg(salary_to)) AS DECIMAL(13, 0)) AS avg_salary_to,
       min(salary_to) AS min_salary_to, max(salary_to) AS max_salary_to
FROM vacancies WHERE salary_from IS NOT NULL OR salary_to IS NOT NULL
"""


def _count_by(vacancies: DataFrame, keys: list[str]) -> DataFrame:
    return (vacancies.groupBy(*keys).agg(F.count(F.lit(1)).alias("vacancies"))
            .orderBy(F.col("vacancies").desc(), *[F.col(k).asc_nulls_first() for k in keys]))


def vacancies_by_area(vacancies: DataFrame) -> DataFrame:
    """Vacancies per area as stored, largest first."""
    return _count_by(vacancies, ["area"])


def vacancies_by_employer(vacancies: DataFrame) -> DataFrame:
    """Vacancies per employer as stored, largest first.

    One employer holds a large share of the rows; the count is combined on
    the map side, so that key costs one partial row per task.
    """
    return _count_by(vacancies, ["employer"])


def vacancies_by_work_mode(vacancies: DataFrame) -> DataFrame:
    """Vacancies per (employment, schedule) pair, largest first."""
    return _count_by(vacancies, ["employment", "schedule"])


VACANCIES_BY_AREA_SQL = """
SELECT area, count(*) AS vacancies FROM vacancies GROUP BY area ORDER BY vacancies DESC, area NULLS FIRST
"""
VACANCIES_BY_EMPLOYER_SQL = """
SELECT employer, count(*) AS vacancies FROM vacancies GROUP BY employer
ORDER BY vacancies DESC, employer NULLS FIRST
"""
VACANCIES_BY_WORK_MODE_SQL = """
SELECT employment, schedule, count(*) AS vacancies FROM vacancies GROUP BY employment, schedule
ORDER BY vacancies DESC, employment NULLS FIRST, schedule NULLS FIRST
"""


def vacancy_grade_mix(vacancies: DataFrame, positions=POSITION_RULES, grades=GRADE_RULES) -> DataFrame:
    """Data and system analyst vacancies by position and seniority grade.

    Position comes from the title, grade from the experience text (NULL or
    unmatched gives ``undefined``); the first matching rule wins.
    """
    position = classify_by_keywords("name", positions, "other")
    grade = classify_by_keywords("experience", grades, "undefined")
    labelled = vacancies.select(position.alias("position"), grade.alias("grade"))
    return (labelled.where(F.col("position").isin(*[p for p, _ in positions]))
            .groupBy("position", "grade").agg(F.count(F.lit(1)).alias("vacancies")))


def _like_any(column: str, words) -> str:
    return " OR ".join(f"contains(lower({column}), '{w}')" for w in words)


VACANCY_GRADE_MIX_SQL = f"""
WITH labelled AS (
    SELECT CASE WHEN {_like_any('name', POSITION_RULES[0][1])} THEN 'data_analyst'
                WHEN {_like_any('name', POSITION_RULES[1][1])} THEN 'system_analyst'
                ELSE 'other' END AS position,
           CASE WHEN experience IS NULL THEN 'undefined'
                WHEN {_like_any('experience', GRADE_RULES[0][1])} THEN 'junior'
                WHEN {_like_any('experience', GRADE_RULES[1][1])} THEN 'middle'
                WHEN {_like_any('experience', GRADE_RULES[2][1])} THEN 'senior'
                ELSE 'undefined' END AS grade
    FROM vacancies)
SELECT position, grade, count(*) AS vacancies FROM labelled
WHERE position <> 'other' GROUP BY 1, 2
"""


def vacancy_top_employers(vacancies: DataFrame, keyword: str = ANALYST_KEYWORD, k: int = 10) -> DataFrame:
    """The ``k`` commonest (employer, employment, schedule) groups among titles with ``keyword``.

    Mean salary bounds are unrounded means of the values present.
    """
    keys = ["employer", "employment", "schedule"]
    groups = (vacancies.where(contains_any("name", [keyword]))
              .groupBy(*keys)
              .agg(F.avg(F.col("salary_from").cast("double")).alias("avg_salary_from"),
                   F.avg(F.col("salary_to").cast("double")).alias("avg_salary_to"),
                   F.count(F.lit(1)).alias("vacancies")))
    return top_k(groups, k, [F.col("vacancies").desc(), *[F.col(c).asc_nulls_first() for c in keys]])


VACANCY_TOP_EMPLOYERS_SQL = f"""
SELECT employer, employment, schedule,
       avg(CAST(salary_from AS DOUBLE)) AS avg_salary_from, avg(CAST(salary_to AS DOUBLE)) AS avg_salary_to,
       count(*) AS vacancies
FROM vacancies WHERE contains(lower(name), '{ANALYST_KEYWORD}')
GROUP BY 1, 2, 3
ORDER BY vacancies DESC, employer NULLS FIRST, employment NULLS FIRST, schedule NULLS FIRST
LIMIT 10
"""


def _top_skills(vacancies: DataFrame, skill: str, k: int) -> DataFrame:
    keys = [skill, "experience", "name"]
    groups = (filter_non_blank(vacancies, skill).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
              .select(F.col(skill).alias("skill"), "experience", "name", "n"))
    return top_k(groups, k, [F.col("n").desc(), F.col("skill").asc_nulls_first(),
                             F.col("experience").asc_nulls_first(), F.col("name").asc_nulls_first()])


def vacancy_hard_skills(vacancies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest (first hard skill, experience, title) combinations.

    Rows with a NULL or empty skill are left out; a single space is a skill.
    """
    return _top_skills(vacancies, "key_skills_1", k)


def vacancy_soft_skills(vacancies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest (first soft skill, experience, title) combinations."""
    return _top_skills(vacancies, "soft_skills_1", k)


def _skills_sql(column: str) -> str:
    return f"""
SELECT {column} AS skill, experience, name, count(*) AS n
FROM vacancies WHERE {column} IS NOT NULL AND {column} <> ''
GROUP BY 1, 2, 3
ORDER BY n DESC, skill NULLS FIRST, experience NULLS FIRST, name NULLS FIRST
LIMIT 10
"""


VACANCY_HARD_SKILLS_SQL = _skills_sql("key_skills_1")
VACANCY_SOFT_SKILLS_SQL = _skills_sql("soft_skills_1")


def vacancy_salary_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancy_salary_range(table(spark, data_dir, "vacancies"))


def vacancies_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies_by_area(table(spark, data_dir, "vacancies"))


def vacancies_by_employer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies_by_employer(table(spark, data_dir, "vacancies"))


def vacancies_by_work_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies_by_work_mode(table(spark, data_dir, "vacancies"))


def vacancy_grade_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancy_grade_mix(table(spark, data_dir, "vacancies"))


def vacancy_top_employers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancy_top_employers(table(spark, data_dir, "vacancies"))


def vacancy_hard_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancy_hard_skills(table(spark, data_dir, "vacancies"))


def vacancy_soft_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancy_soft_skills(table(spark, data_dir, "vacancies"))
