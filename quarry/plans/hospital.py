"""Hospital-stay analyses: cleaning, length-of-stay distribution, departments,
monthly admissions, t-tests on bed days, raw-table profiling and type narrowing.

Input ``hospital_stays`` has no unique id, day.month.year date texts (padded
or not, some impossible or empty), an almost constant ``region`` with a
look-alike spelling, and exact repeated rows.  Every analysis of stays runs
on the cleaned table built by :func:`clean_stays`; the cleaning is lazy, so
Spark plans it once per query and reuses its shuffle where the plan needs
the cleaned rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.dates import parse_date
from quarry.operators._util import attach, scalar_row, with_row
from quarry.operators.aggregate import quantile_expr
from quarry.operators.cleaning import duplicate_rows
from quarry.operators.columns import apply_types, narrow_numeric_types
from quarry.operators.ordering import top_k
from quarry.operators.profile import box_stats, cleaning_audit, column_profile, histogram
from quarry.operators.stats import moments, one_sample_result, tests_frame, welch_result
from quarry.plans._io import table
from quarry.plans._sql import profile_sql
from quarry.session import input_tag, shared_dir
from quarry.sources.tables import saved, write_table

DATE_FORMAT = "d.M.yyyy"  # day.month.year, zero padding optional
PLANNED = "Плановая"  # planned admission
EMERGENCY = "Экстренная"  # emergency admission
RAW_COLUMNS = ("income_date", "outcome_date", "user_id", "is_num", "code", "region", "payer", "fin_source",
               "dept", "profile", "bed_days", "is_plan", "income_mkb", "outcome_mkb")
INTEGER_COLUMNS = ("user_id", "is_num", "bed_days")


def _parsed(raw: DataFrame) -> DataFrame:
    """Steps 1-3: drop rows lacking a diagnosis, drop ``region``, parse both dates."""
    with_diagnoses = raw.where(F.col("income_mkb").isNotNull() & F.col("outcome_mkb").isNotNull())
    return with_diagnoses.drop("region").withColumns({
        "_income_text": F.col("income_date"), "_outcome_text": F.col("outcome_date"),
        "income_date": parse_date("income_date", DATE_FORMAT),
        "outcome_date": parse_date("outcome_date", DATE_FORMAT)})


def split_stays(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned stays and the quarantine of rows whose dates do not parse.

    Steps, in order: drop rows where either diagnosis is missing; drop
    ``region``; parse the dates (empty, missing or impossible dates go to the
    quarantine with their original text); remove exact duplicate rows.  So two
    stays that differ only in region become one.
    """
    parsed = _parsed(raw)
    ok = F.col("income_date").isNotNull() & F.col("outcome_date").isNotNull()
    quarantine = parsed.where(~ok).select(
        F.col("_income_text").alias("income_date"), F.col("_outcome_text").alias("outcome_date"),
        *[c for c in RAW_COLUMNS if c not in ("income_date", "outcome_date", "region")])
    clean = parsed.where(ok).drop("_income_text", "_outcome_text").distinct()
    return clean, quarantine


def clean_stays(raw: DataFrame) -> DataFrame:
    """The cleaned, typed, de-duplicated stay table (see :func:`split_stays`)."""
    return split_stays(raw)[0]


def clean_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows before and after each cleaning step."""
    parsed = _parsed(raw)
    counts = parsed.agg(F.count(F.lit(1)).alias("with_diagnoses"),
                        F.count_if(F.col("income_date").isNotNull() & F.col("outcome_date").isNotNull())
                        .alias("dated"))
    figures = {"raw": raw.agg(F.count(F.lit(1))).scalar(), "step": scalar_row(counts),
               "clean": clean.agg(F.count(F.lit(1))).scalar()}
    with_diag, dated = F.col("step.with_diagnoses"), F.col("step.dated")
    return cleaning_audit(raw.sparkSession, [("drop_missing_diagnosis", F.col("raw"), with_diag),
                                             ("quarantine_bad_dates", with_diag, dated),
                                             ("drop_duplicates", dated, F.col("clean"))], figures)


def write_clean_stays(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned stays, the quarantine and the step audit; return the written stays."""
    clean, quarantine = split_stays(raw)
    path = write_table(clean, f"{out_dir}/stays")
    write_table(quarantine, f"{out_dir}/quarantine")
    written = raw.sparkSession.read.parquet(path)
    write_table(clean_audit(raw, written), f"{out_dir}/audit")
    return written


# Reference SQL of the cleaned table, reused by the analyses' SQL.
_DATE_SQL = "CAST(try_strptime({c}, '%d.%m.%Y') AS DATE)"
HOSPITAL_CLEAN_SQL = f"""
SELECT DISTINCT {_DATE_SQL.format(c='income_date')} AS income_date,
       {_DATE_SQL.format(c='outcome_date')} AS outcome_date,
       user_id, is_num, code, payer, fin_source, dept, profile, bed_days, is_plan, income_mkb, outcome_mkb
FROM hospital_stays
WHERE income_mkb IS NOT NULL AND outcome_mkb IS NOT NULL
  AND {_DATE_SQL.format(c='income_date')} IS NOT NULL AND {_DATE_SQL.format(c='outcome_date')} IS NOT NULL
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({HOSPITAL_CLEAN_SQL})\n{body}"


def stay_summary(stays: DataFrame, k: float = 1.5) -> DataFrame:
    """Summary and box-plot figures of bed days.

    n, mean, sample std, min, exact quartiles (linear interpolation), max,
    IQR, whiskers (the furthest values inside the ``k * IQR`` fences) and the
    count of rows outside them.  All figures follow from the number of stays of
    each length, so the stays are read once.  The fences are scalar subqueries of
    the first aggregate, so the second pass over the lengths needs no join.
    """
    v, n = F.col("bed_days"), F.col("stays")
    lengths = stays.where(v.isNotNull()).groupBy(v).agg(F.count(v).alias("stays"))
    stats = lengths.agg(F.coalesce(F.sum(n), F.lit(0)).alias("n"),
                        (F.sum(v.cast("double") * n) / F.sum(n)).alias("mean"), F.min(v).alias("min"),
                        quantile_expr(v, [0.25, 0.5, 0.75], frequency=n).alias("_q"), F.max(v).alias("max"))
    stats = stats.select("n", "mean", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"), "max", (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"))
    fenced = with_row(lengths, stats.select("mean", "q1", "q3", "iqr"), "_f")
    q1, q3, iqr = F.col("_f.q1"), F.col("_f.q3"), F.col("_f.iqr")
    low, high = q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
    inside = (v >= low) & (v <= high)
    tails = fenced.agg(F.sqrt(F.try_divide(F.sum(n * F.pow(v - F.col("_f.mean"), 2)), F.sum(n) - 1)).alias("std"),
                       F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
                       F.coalesce(F.sum(F.when(~inside, n)), F.lit(0)).alias("outliers"))
    return attach(stats, tails).select("n", "mean", "std", "min", "q1", "median", "q3", "max", "iqr", "whisker_low",
                                       "whisker_high", "outliers")


HOSPITAL_STAY_SUMMARY_SQL = _with_clean("""
, s AS (
    SELECT count(bed_days) AS n, avg(bed_days) AS mean, stddev_samp(bed_days) AS std, min(bed_days) AS min,
           quantile_cont(bed_days, 0.25) AS q1, quantile_cont(bed_days, 0.5) AS median,
           quantile_cont(bed_days, 0.75) AS q3, max(bed_days) AS max
    FROM clean)
SELECT s.n, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max, s.q3 - s.q1 AS iqr,
       (SELECT min(bed_days) FROM clean WHERE bed_days >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
       (SELECT max(bed_days) FROM clean WHERE bed_days <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
       (SELECT count(*) FROM clean WHERE bed_days < s.q1 - 1.5 * (s.q3 - s.q1)
                                      OR bed_days > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
FROM s
""")


def stay_box_by_department(stays: DataFrame, k: float = 1.5) -> DataFrame:
    """Box-plot figures of bed days per department: quartiles, IQR, whiskers, outliers.

    Fences are computed per department by aggregation and joined back on the
    department; the fence table has one row per department.
    """
    box = box_stats(stays, "bed_days", ["dept"], k)
    return box.select("dept", "q1", "median", "q3", "iqr", F.col("whisker_low").cast("bigint").alias("whisker_low"),
                      F.col("whisker_high").cast("bigint").alias("whisker_high"), "outliers")


HOSPITAL_STAY_BOX_BY_DEPARTMENT_SQL = _with_clean("""
, q AS (SELECT dept, quantile_cont(bed_days, 0.25) AS q1, quantile_cont(bed_days, 0.5) AS median,
               quantile_cont(bed_days, 0.75) AS q3 FROM clean GROUP BY dept),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.dept, f.q1, f.median, f.q3, f.iqr,
       min(c.bed_days) FILTER (WHERE c.bed_days BETWEEN f.lo AND f.hi) AS whisker_low,
       max(c.bed_days) FILTER (WHERE c.bed_days BETWEEN f.lo AND f.hi) AS whisker_high,
       count(*) FILTER (WHERE c.bed_days < f.lo OR c.bed_days > f.hi) AS outliers
FROM f JOIN clean c ON c.dept IS NOT DISTINCT FROM f.dept
GROUP BY f.dept, f.q1, f.median, f.q3, f.iqr
""")


def stay_histogram(stays: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of bed days; the maximum falls in the last bin."""
    return histogram(stays, "bed_days", bins)


HOSPITAL_STAY_HISTOGRAM_SQL = _with_clean("""
, b AS (SELECT CAST(min(bed_days) AS DOUBLE) AS lo, CAST(max(bed_days) AS DOUBLE) AS hi FROM clean),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
counts AS (
    SELECT CAST(CASE WHEN b.hi = b.lo THEN 0
                     ELSE least(floor((bed_days - b.lo) / ((b.hi - b.lo) / 30.0)), 29) END AS INTEGER) AS bin,
           count(*) AS n
    FROM clean, b GROUP BY 1)
SELECT bins.bin, b.lo + bins.bin * ((b.hi - b.lo) / 30.0) AS bin_low,
       b.lo + (bins.bin + 1) * ((b.hi - b.lo) / 30.0) AS bin_high, coalesce(counts.n, 0) AS n
FROM bins CROSS JOIN b LEFT JOIN counts ON counts.bin = bins.bin
ORDER BY bins.bin
""")


def top_departments(stays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the longest mean stay."""
    groups = stays.groupBy("dept").agg(F.avg("bed_days").alias("mean_bed_days"), F.count(F.lit(1)).alias("stays"))
    return top_k(groups, k, [F.col("mean_bed_days").desc(), F.col("dept").asc_nulls_first()])


HOSPITAL_TOP_DEPARTMENTS_SQL = _with_clean("""
SELECT dept, avg(bed_days) AS mean_bed_days, count(*) AS stays FROM clean GROUP BY dept
ORDER BY mean_bed_days DESC, dept NULLS FIRST LIMIT 10
""")


def monthly_admissions(stays: DataFrame) -> DataFrame:
    """Admissions (stay rows, not distinct patients) per month of admission."""
    y, m = F.year("income_date"), F.month("income_date")
    return (stays.groupBy(y.alias("year"), m.alias("month"))
            .agg(F.count(F.lit(1)).alias("admissions"))
            .select("year", "month", F.make_date("year", "month", F.lit(1)).alias("month_start"), "admissions"))


HOSPITAL_MONTHLY_ADMISSIONS_SQL = _with_clean("""
SELECT CAST(year(income_date) AS INTEGER) AS year, CAST(month(income_date) AS INTEGER) AS month,
       make_date(year(income_date), month(income_date), 1) AS month_start, count(*) AS admissions
FROM clean GROUP BY 1, 2, 3
""")


def stay_tests(stays: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Three t-tests on bed days in one pass over the stays.

    ``mean_ne_7``: mean differs from 7 (two-sided); ``mean_gt_10``: mean
    exceeds 10; ``plan_vs_emergency``: planned against emergency admissions,
    Welch's unequal-variance test, two-sided.
    """
    v = F.col("bed_days")
    agg = stays.agg(*moments(v, "all"), *moments(F.when(F.col("is_plan") == PLANNED, v), "a"),
                    *moments(F.when(F.col("is_plan") == EMERGENCY, v), "b"))
    c = F.col
    return tests_frame(agg, [
        one_sample_result("mean_ne_7", c("all_n"), c("all_mean"), c("all_var"), 7, "two-sided", alpha),
        one_sample_result("mean_gt_10", c("all_n"), c("all_mean"), c("all_var"), 10, "greater", alpha),
        welch_result("plan_vs_emergency", c("a_n"), c("a_mean"), c("a_var"), c("b_n"), c("b_mean"), c("b_var"),
                     "two-sided", alpha)])


def readmissions(stays: DataFrame, days: int = 30) -> DataFrame:
    """Per department: stays followed by another admission of the patient within ``days`` days, and the mean gap.

    An admission on the day of discharge is a transfer and doesn't count.  The
    admission dates of a patient are few, whatever the number of stays, so they
    travel as one array and no pairs of stays are made.  Stays and admission dates
    read rows that are written once, so the stays are cleaned once for both.
    """
    stays = saved(stays.select("user_id", "dept", "income_date", "outcome_date"), "stay-dates")
    dates = (stays.groupBy("user_id", "income_date").agg(F.count("*").alias("stays")).groupBy("user_id")
             .agg(F.collect_list(F.struct("income_date", "stays")).alias("admissions")))
    gap = F.array_min(F.transform(
        F.filter("admissions", lambda a: a["income_date"].between(
            F.date_add("outcome_date", 1), F.date_add("outcome_date", days))
            & ((a["income_date"] != F.col("income_date")) | (a["stays"] > 1))),  # another stay, not this one
        lambda a: F.datediff(a["income_date"], F.col("outcome_date"))))
    return (stays.join(dates, "user_id", "left").select("dept", gap.alias("gap")).groupBy("dept")
            .agg(F.count("*").alias("stays"), F.count("gap").alias("readmitted"),
                 (F.count("gap") * F.lit(100.0) / F.count("*")).alias("readmitted_pct"),
                 F.avg("gap").alias("mean_gap_days")))


HOSPITAL_READMISSIONS_SQL = _with_clean("""
, numbered AS (SELECT *, row_number() OVER () AS stay FROM clean),
gaps AS (SELECT a.stay, min(b.income_date - a.outcome_date) AS gap FROM numbered a JOIN numbered b
         ON a.user_id = b.user_id AND a.stay <> b.stay AND b.income_date - a.outcome_date BETWEEN 1 AND 30
         GROUP BY a.stay)
SELECT dept, count(*) AS stays, count(gap) AS readmitted, 100.0 * count(gap) / count(*) AS readmitted_pct,
       avg(gap) AS mean_gap_days
FROM numbered LEFT JOIN gaps USING (stay) GROUP BY dept
""")


def duplicate_stays(raw: DataFrame) -> DataFrame:
    """Every copy of each raw stay repeated in all 14 columns, with the copy count."""
    return duplicate_rows(raw)


HOSPITAL_DUPLICATE_ROWS_SQL = f"""
SELECT h.*, d.copies FROM hospital_stays h
JOIN (SELECT {', '.join(RAW_COLUMNS)}, count(*) AS copies FROM hospital_stays
      GROUP BY ALL HAVING count(*) > 1) d
  ON {' AND '.join(f'h.{c} IS NOT DISTINCT FROM d.{c}' for c in RAW_COLUMNS)}
"""


RAW_TYPES = [(c, "bigint" if c in INTEGER_COLUMNS else "string") for c in RAW_COLUMNS]
HOSPITAL_COLUMN_PROFILE_SQL = profile_sql("hospital_stays", RAW_TYPES)


def stay_quantiles_approx(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate bed-day quartiles per department for very large stay tables.

    Greenwald-Khanna sketches merge across tasks in bounded memory; with the
    default accuracy the rank error is 1/10000 of the group size.  Every
    returned value is an observed bed-day count of the group.
    """
    q = F.percentile_approx("bed_days", [0.25, 0.5, 0.75], accuracy)
    return (stays.groupBy("dept").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("dept", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def narrow_types(stays: DataFrame) -> DataFrame:
    """Smallest integer type holding each integer column of the cleaned stays."""
    return narrow_numeric_types(stays, list(INTEGER_COLUMNS))


HOSPITAL_TYPE_NARROWING_SQL = _with_clean(", s AS (" + "\nUNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS \"column\", min({c}) AS min, max({c}) AS max FROM clean"
    for i, c in enumerate(INTEGER_COLUMNS)) + """)
SELECT "column", min, max,
       CASE WHEN min IS NULL AND max IS NULL THEN 'tinyint'
            WHEN min >= -128 AND max <= 127 THEN 'tinyint'
            WHEN min >= -32768 AND max <= 32767 THEN 'smallint'
            WHEN min >= -2147483648 AND max <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM s ORDER BY pos
""")


def write_narrowed_stays(stays: DataFrame, out_dir: str) -> DataFrame:
    """Write the stays with each integer column in its narrowest type; return the type table.

    The three-row type table is the only thing brought to the driver: the
    output schema depends on it.
    """
    types = narrow_types(stays)
    chosen = {r["column"]: r["narrow_type"] for r in types.collect()}
    write_table(apply_types(stays, chosen), f"{out_dir}/stays_narrow")
    return types


# --- jobs over the raw tables ---------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "hospital_stays")


def hospital_clean_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw stays into ``out_dir`` (default: under the shared checkpoint folder)."""
    out = out_dir or shared_dir(spark, "hospital_clean", input_tag(data_dir))
    return write_clean_stays(_raw(spark, data_dir), out)


def hospital_stay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_summary(clean_stays(_raw(spark, data_dir)))


def hospital_stay_box_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_box_by_department(clean_stays(_raw(spark, data_dir)))


def hospital_stay_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_histogram(clean_stays(_raw(spark, data_dir)))


def hospital_top_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_departments(clean_stays(_raw(spark, data_dir)))


def hospital_monthly_admissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_admissions(clean_stays(_raw(spark, data_dir)))


def hospital_readmissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmissions(clean_stays(_raw(spark, data_dir)))


def hospital_stay_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_tests(clean_stays(_raw(spark, data_dir)))


def hospital_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_stays(_raw(spark, data_dir))


def hospital_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_raw(spark, data_dir))


def hospital_stay_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_quantiles_approx(clean_stays(_raw(spark, data_dir)))


def hospital_type_narrowing_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "hospital_type_narrowing", input_tag(data_dir))
    return write_narrowed_stays(clean_stays(_raw(spark, data_dir)), out)
