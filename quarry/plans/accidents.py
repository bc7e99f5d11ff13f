"""Road-accident analyses: accident size, correlations, weather and lighting
mixes, first-driver cohorts and participant key checks.

Inputs: ``road_accidents`` (one row per accident; weather, road conditions
and similar list-like columns are text and are treated as whole values) and
``accident_participants`` (about two rows per accident, ordered within an
accident by ``participant_seq``).  "The first driver" of an accident is its
participant row with role ``Водитель`` (driver) and the smallest sequence
number; it is found with a map-side-combinable ``min`` aggregate, so an
accident with a very large number of participant rows does not end up
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.labels import not_equal_or_missing
from quarry.operators._util import with_row
from quarry.operators.cleaning import nan_to_null
from quarry.operators.columns import flatten_structs, normalize_column_names, replace_values
from quarry.operators.nearby import pairs_with_earlier
from quarry.operators.ordering import top_k
from quarry.operators.reshape import crosstab, crosstab_percent
from quarry.operators.stats import correlation_matrix
from quarry.operators.windows import first_per_key, top_shares_by_cohort
from quarry.plans._io import table
from quarry.sources.csv import cast_to_types, column_types, read_csv
from quarry.sources.tables import saved, table_path, write_table

DRIVER = "Водитель"  # driver
UNHURT = "Не пострадал"  # not hurt
# Road-condition text recoded before counting: the long marking description
# becomes a short label.
ROAD_CONDITION_RECODE = {
    "['Сухое', 'Отсутствие, плохая различимость горизонтальной разметки проезжей части']":
        "['Сухое', 'Разметка не различима']",
}
NUMERIC_COLUMNS = ("lat", "lon", "scheme", "injured_count", "participants_count")
CONTRAST_ATTRIBUTES = ("light", "weather", "category", "road_conditions", "participant_categories")


# Nested fields of the raw accident export arrive flattened with dotted
# names; the coordinate pair is renamed to latitude and longitude.
NESTED_PREFIX = r"^properties\."
COORDINATE_RENAMES = {"point.lat": "lat", "point.long": "lon"}


def clean_accident_columns(raw: DataFrame) -> DataFrame:
    """Drop the ``properties.`` prefix of flattened names and rename the coordinates.

    Names are also stripped, lower-cased and given ``_`` for spaces; two
    columns that would end up with one name fail the job.
    """
    renamed = raw.toDF(*[COORDINATE_RENAMES.get(c, c) for c in raw.columns])
    return normalize_column_names(renamed, remove=NESTED_PREFIX)


def first_drivers(participants: DataFrame, cols=("gender", "health_status")) -> DataFrame:
    """One row per accident with a driver: its first driver's ``id, participant_seq`` and ``cols``."""
    drivers = participants.where(F.col("role") == DRIVER)
    return first_per_key(drivers, ["id"], ["participant_seq"], list(cols))


_FIRST_DRIVER_SQL = f"""
first_driver AS (
    SELECT id, gender, health_status FROM (
        SELECT id, gender, health_status,
               row_number() OVER (PARTITION BY id ORDER BY participant_seq, gender, health_status) AS rn
        FROM accident_participants WHERE role = '{DRIVER}')
    WHERE rn = 1)"""


def size_profile(accidents: DataFrame, k: float = 1.5) -> DataFrame:
    """Frequency of each participant count with plausibility and IQR-outlier flags.

    Quartiles are exact and are computed from the small value-count table
    (``percentile`` with frequencies), so the accident table is scanned once.
    """
    pc = F.col("participants_count")
    counts = accidents.where(pc.isNotNull()).groupBy(pc).agg(F.count(F.lit(1)).alias("n"))
    figures = counts.agg(F.percentile(pc, [0.25, 0.75], F.col("n")).alias("q"), F.sum("n").alias("total"))
    q1, q3, total = F.col("_f.q")[0], F.col("_f.q")[1], F.col("_f.total")
    iqr = q3 - q1
    return with_row(counts, figures, "_f").select(
        pc, "n", F.try_divide(F.col("n").cast("double"), total).alias("share"),
        (pc <= 0).alias("nonpositive"), (pc > 5).alias("above_five"),
        ((pc < q1 - F.lit(k) * iqr) | (pc > q3 + F.lit(k) * iqr)).alias("iqr_outlier"))


ACCIDENT_SIZE_PROFILE_SQL = """
WITH q AS (SELECT quantile_cont(participants_count, 0.25) AS q1, quantile_cont(participants_count, 0.75) AS q3
           FROM road_accidents),
c AS (SELECT participants_count, count(*) AS n FROM road_accidents
      WHERE participants_count IS NOT NULL GROUP BY 1)
SELECT c.participants_count, c.n, c.n / sum(c.n) OVER () AS share,
       c.participants_count <= 0 AS nonpositive, c.participants_count > 5 AS above_five,
       (c.participants_count < q.q1 - 1.5 * (q.q3 - q.q1) OR c.participants_count > q.q3 + 1.5 * (q.q3 - q.q1))
           AS iqr_outlier
FROM c CROSS JOIN q
"""


def correlations(accidents: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric accident columns."""
    return correlation_matrix(nan_to_null(accidents, list(NUMERIC_COLUMNS)), list(NUMERIC_COLUMNS))


ACCIDENT_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN isnan(corr({b}, {a})) THEN NULL ELSE corr({b}, {a}) END AS r FROM road_accidents"
    for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:])


def weather_mix(accidents: DataFrame) -> DataFrame:
    """Category-by-weather counts over the full grid of present levels, with row percentages."""
    grid = crosstab(accidents, "category", "weather")
    return crosstab_percent(grid, "category", "weather", "row", "n", "row_pct")


ACCIDENT_WEATHER_MIX_SQL = """
WITH c AS (SELECT DISTINCT category FROM road_accidents WHERE category IS NOT NULL),
w AS (SELECT DISTINCT weather FROM road_accidents WHERE weather IS NOT NULL),
o AS (SELECT category, weather, count(*) AS n FROM road_accidents
      WHERE category IS NOT NULL AND weather IS NOT NULL GROUP BY 1, 2),
g AS (SELECT c.category, w.weather, coalesce(o.n, 0) AS n
      FROM c CROSS JOIN w LEFT JOIN o ON o.category = c.category AND o.weather = w.weather)
SELECT category, weather, n, CAST(n AS DOUBLE) * 100.0 / sum(n) OVER (PARTITION BY category) AS row_pct FROM g
"""


def top_category_weather(accidents: DataFrame, k: int = 5) -> DataFrame:
    """For the ``k`` commonest categories, distinct accidents per weather text.

    The kept categories are at most ``k`` rows, so they are broadcast into
    a semi-join.
    """
    counts = accidents.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    kept = top_k(counts, k, [F.col("n").desc(), F.col("category").asc()]).select("category")
    return (accidents.join(F.broadcast(kept), "category", "left_semi").where(F.col("weather").isNotNull())
            .groupBy("category", "weather").agg(F.count_distinct("id").alias("accidents")))


ACCIDENT_TOP_CATEGORY_WEATHER_SQL = """
WITH kept AS (SELECT category, count(*) AS n FROM road_accidents WHERE category IS NOT NULL
              GROUP BY 1 ORDER BY n DESC, category LIMIT 5)
SELECT category, weather, count(DISTINCT id) AS accidents FROM road_accidents
WHERE category IN (SELECT category FROM kept) AND weather IS NOT NULL
GROUP BY 1, 2
"""


def light_by_gender(accidents: DataFrame, participants: DataFrame) -> DataFrame:
    """Lighting of accidents by the gender of the first driver, with percentages within gender."""
    drivers = first_drivers(participants, ["gender"])
    joined = drivers.join(accidents.select("id", "light"), "id", "left")
    counts = (joined.where(F.col("gender").isNotNull() & F.col("light").isNotNull())
              .groupBy("gender", "light").agg(F.count(F.lit(1)).alias("n")))
    return crosstab_percent(counts, "gender", "light", "row", "n", "pct")


ACCIDENT_LIGHT_BY_GENDER_SQL = f"""
WITH {_FIRST_DRIVER_SQL},
c AS (SELECT d.gender, a.light, count(*) AS n FROM first_driver d LEFT JOIN road_accidents a ON a.id = d.id
      WHERE d.gender IS NOT NULL AND a.light IS NOT NULL GROUP BY 1, 2)
SELECT gender, light, n, CAST(n AS DOUBLE) * 100.0 / sum(n) OVER (PARTITION BY gender) AS pct FROM c
"""


def injury_contrast(accidents: DataFrame, participants: DataFrame, n: int = 3) -> DataFrame:
    """Top conditions of accidents whose first driver was hurt against the others.

    ``injured`` when the first driver's health is anything but unhurt
    (missing counts as hurt); accidents without a driver row are
    ``not_injured``.  One road-condition text is recoded first.
    """
    drivers = first_drivers(participants, ["health_status"]).select("id", "health_status",
                                                                   F.lit(True).alias("_has_driver"))
    flagged = accidents.join(drivers, "id", "left")
    hurt = F.coalesce(F.col("_has_driver"), F.lit(False)) & not_equal_or_missing("health_status", UNHURT)
    cohorts = flagged.withColumn("cohort", F.when(hurt, F.lit("injured")).otherwise(F.lit("not_injured")))
    for old, new in ROAD_CONDITION_RECODE.items():
        cohorts = replace_values(cohorts, "road_conditions", {old: new})
    return top_shares_by_cohort(cohorts, "cohort", list(CONTRAST_ATTRIBUTES), n)


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_RECODE_SQL = " ".join(f"WHEN a.road_conditions = {_sql_text(o)} THEN {_sql_text(nw)}"
                       for o, nw in ROAD_CONDITION_RECODE.items())
ACCIDENT_INJURY_CONTRAST_SQL = f"""
WITH {_FIRST_DRIVER_SQL},
a AS (
    SELECT CASE WHEN d.id IS NOT NULL AND d.health_status IS DISTINCT FROM '{UNHURT}' THEN 'injured'
                ELSE 'not_injured' END AS cohort,
           a.light, a.weather, a.category,
           CASE {_RECODE_SQL} ELSE a.road_conditions END AS road_conditions, a.participant_categories
    FROM road_accidents a LEFT JOIN first_driver d ON d.id = a.id),
long AS ({' UNION ALL '.join(f"SELECT cohort, '{c}' AS attribute, {c} AS value FROM a" for c in CONTRAST_ATTRIBUTES)}),
c AS (SELECT cohort, attribute, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort, attribute ORDER BY n DESC, value) AS rank,
             sum(n) OVER (PARTITION BY cohort, attribute) AS total FROM c)
SELECT cohort, attribute, CAST(rank AS INTEGER) AS rank, value, n, n / total AS share,
       n / sum(n) OVER (PARTITION BY cohort, attribute) AS share_of_top
FROM r WHERE rank <= 3
"""


def participant_key_check(accidents: DataFrame, participants: DataFrame) -> DataFrame:
    """Accidents without a driver row, and accidents repeating a sequence number.

    Participants are counted per ``(accident, seq)`` and then per accident,
    two combinable aggregates.  ``rows`` is the accident's participant row
    count (0 if none); an accident can be reported under both issues.
    """
    per_seq = participants.groupBy("id", "participant_seq").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("role") == DRIVER).alias("driver"))
    per_acc = per_seq.groupBy("id").agg(F.sum("n").alias("rows"), F.max("n").alias("max_n"),
                                       F.max("driver").alias("has_driver"))
    j = accidents.select("id").join(per_acc, "id", "left")
    issues = F.array(F.when(~F.coalesce(F.col("has_driver"), F.lit(False)), F.lit("no_driver")),
                     F.when(F.coalesce(F.col("max_n"), F.lit(0)) > 1, F.lit("duplicate_seq")))
    return (j.select("id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
                     F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


ACCIDENT_PARTICIPANT_KEY_CHECK_SQL = f"""
WITH s AS (SELECT id, participant_seq, count(*) AS n, bool_or(role = '{DRIVER}') AS driver
           FROM accident_participants GROUP BY 1, 2),
p AS (SELECT id, sum(n) AS rows, max(n) AS max_n, bool_or(driver) AS has_driver FROM s GROUP BY 1),
j AS (SELECT a.id, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows, coalesce(p.has_driver, false) AS has_driver,
             coalesce(p.max_n, 0) AS max_n
      FROM road_accidents a LEFT JOIN p ON p.id = a.id)
SELECT id, 'no_driver' AS issue, rows FROM j WHERE NOT has_driver
UNION ALL
SELECT id, 'duplicate_seq' AS issue, rows FROM j WHERE max_n > 1
"""


def size_density(accidents: DataFrame) -> DataFrame:
    """Accidents at each (participant count, injured count) point, NULL a value."""
    return accidents.groupBy("participants_count", "injured_count").agg(F.count(F.lit(1)).alias("n"))


ACCIDENT_SIZE_DENSITY_SQL = """
SELECT participants_count, injured_count, count(*) AS n FROM road_accidents GROUP BY 1, 2
"""


def driver_experience(participants: DataFrame, edges: tuple[float, ...] = (0, 2, 5, 10, 20, 40)) -> DataFrame:
    """Drivers and hurt drivers per band of driving experience between neighbouring ``edges``.

    A band holds its lower edge; only the last one holds its upper edge too.
    Every band has a row.  All bands are counted in one aggregate.
    """
    years = F.nanvl("years_of_driving_experience", F.lit(None).cast("double"))
    drivers = participants.where(F.col("role") == DRIVER).select(
        years.alias("years"), not_equal_or_missing("health_status", UNHURT).alias("hurt"))
    bands = []
    for low, high in zip(edges, edges[1:]):
        inside = (F.col("years") >= low) & ((F.col("years") <= high) if high == edges[-1] else (F.col("years") < high))
        bands.append((float(low), float(high), inside))
    counts = drivers.agg(*[F.struct(F.lit(low).alias("from_years"), F.lit(high).alias("to_years"),
                                    F.count_if(inside).alias("drivers"), F.count_if(inside & F.col("hurt")).alias("hurt"))
                           .alias(f"band_{i}") for i, (low, high, inside) in enumerate(bands)])
    return counts.select(F.inline(F.array(*counts.columns))).withColumn(
        "hurt_pct", F.try_divide(F.col("hurt") * F.lit(100.0), F.col("drivers")))


ACCIDENT_DRIVER_EXPERIENCE_SQL = f"""
WITH bands(from_years, to_years) AS (VALUES (0.0::DOUBLE, 2.0::DOUBLE), (2, 5), (5, 10), (10, 20), (20, 40)),
d AS (SELECT years_of_driving_experience AS years, health_status IS DISTINCT FROM '{UNHURT}' AS hurt
      FROM accident_participants WHERE role = '{DRIVER}' AND NOT isnan(years_of_driving_experience))
SELECT from_years, to_years, count(years) AS drivers, count(*) FILTER (WHERE hurt) AS hurt,
       100.0 * count(*) FILTER (WHERE hurt) / nullif(count(years), 0) AS hurt_pct
FROM bands LEFT JOIN d ON years >= from_years AND (years < to_years OR years = 40 AND to_years = 40)
GROUP BY from_years, to_years
"""


def repeat_places(accidents: DataFrame, metres: float = 500, days: int = 365) -> DataFrame:
    """Accidents that happened close to earlier ones, to find dangerous places.

    One row per accident with at least one other at most ``metres`` away in the
    ``days`` before it: how many there are, how many of them have its category, and
    how far the nearest is.  Accidents without a real position or time are left out.
    """
    at = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                          F.try_to_timestamp("datetime", F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz"))
    events = accidents.select("id", "category", "lat", "lon", at.alias("at")).where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & F.col("at").isNotNull())
    pairs = pairs_with_earlier(events, metres, days * 86_400)
    return pairs.groupBy("id").agg(
        F.count("*").alias("earlier"),
        F.count_if(F.col("earlier_category").eqNullSafe(F.col("category"))).alias("earlier_same_category"),
        F.min("metres").alias("nearest_m"))


ACCIDENT_REPEAT_PLACES_SQL = """
WITH a AS (SELECT id, category, radians(lat) AS lat, radians(lon) AS lon, try_cast(datetime AS TIMESTAMP) AS at
           FROM road_accidents WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (SELECT a.id, a.category = b.category AS same,
                 2 * 6371008.8 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
                                           + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) AS metres
          FROM a JOIN a b ON b.at < a.at AND b.at >= a.at - INTERVAL 365 DAY AND abs(a.lat - b.lat) < 0.0001)
SELECT id, count(*) AS earlier, count(*) FILTER (WHERE same) AS earlier_same_category, min(metres) AS nearest_m
FROM pairs WHERE metres <= 500 GROUP BY id
"""


def flatten_export(records: DataFrame, unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """The accidents and the participants of a nested accident export.

    A record has ``id``, ``geometry`` and ``properties``; records with one ``id`` are
    copies and count once.  Every field of ``geometry`` and ``properties``, at any
    depth, is a column of the accidents.  The list ``properties.participants`` gives
    one row per element instead, with its place in the list as ``participant_seq``.
    An accident without participants stays among the accidents.  With ``unique`` the
    records are known to hold no copies.

    Copies are dropped after the records are dealt out by ``id``: nested records are
    sorted for that, and a task that reads a file would sort all of it.
    """
    once = records if unique else records.repartition("id").dropDuplicates(["id"])
    rest = [f"properties.`{f.name}`" for f in records.schema["properties"].dataType if f.name != "participants"]
    accidents = flatten_structs(once.select("id", "geometry.*", *rest))
    people = once.select("id", F.posexplode("properties.participants").alias("at", "person"))
    return accidents, people.select("id", (F.col("at") + 1).cast("long").alias("participant_seq"), "person.*")


def ingest_export(records: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables ``accidents`` and ``participants`` under ``out_dir`` and return the participants."""
    once = saved(records.repartition("id").dropDuplicates(["id"]), "accident-records")
    accidents, participants = flatten_export(once, unique=True)
    write_table(accidents, table_path(out_dir, "accidents"))
    return records.sparkSession.read.parquet(write_table(participants, table_path(out_dir, "participants")))


def ingest_typed_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Write accident CSV files of unknown types as the typed table ``accidents`` and return its column types."""
    text = read_csv(spark, csv_dir)
    types = column_types(text)
    write_table(cast_to_types(text, types), table_path(out_dir, "accidents"))
    return types


def _acc(spark, d):
    return table(spark, d, "road_accidents")


def _par(spark, d):
    return table(spark, d, "accident_participants")


def accident_size_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_profile(_acc(spark, data_dir))


def accident_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations(_acc(spark, data_dir))


def accident_weather_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_mix(_acc(spark, data_dir))


def accident_top_category_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_category_weather(_acc(spark, data_dir))


def accident_light_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return light_by_gender(_acc(spark, data_dir), _par(spark, data_dir))


def accident_injury_contrast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return injury_contrast(_acc(spark, data_dir), _par(spark, data_dir))


def accident_participant_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return participant_key_check(_acc(spark, data_dir), _par(spark, data_dir))


def accident_size_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_density(_acc(spark, data_dir))


def accident_driver_experience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_experience(_par(spark, data_dir))


def accident_repeat_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_places(_acc(spark, data_dir))
