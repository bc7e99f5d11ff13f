"""Regional tourism panels: cleaning, long form, supply spread, package
trends, top regions and two t-tests.

Inputs are two wide panels keyed by ``region``: ``hotel_stock`` (hotels,
beds, hostels, sanatoriums for each year) and ``tour_market`` (tour packages
by category and year, 2023 guests and package values).  Every measure cell
is number text with gaps: NULL, ``-``, ``н/д`` ("no data"), space thousands
separators and a few negatives.  :func:`parse_measure` turns a cell into a
double; anything but a plain decimal number becomes missing.  Column names
carry the year (``hotels_2019``), and metric and year are recovered from
the name at plan time, never per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.functions.text import remove_whitespace
from quarry.operators.aggregate import quantile_expr
from quarry.operators.ordering import top_k
from quarry.operators.reshape import melt_panel, panel_means
from quarry.operators.stats import moments, one_sample_result, pooled_result, tests_frame
from quarry.plans._io import table
from quarry.session import input_tag, shared_dir
from quarry.sources.csv import read_csv, string_schema
from quarry.sources.tables import write_table

YEARS = tuple(range(2018, 2024))
HOTEL_METRICS = ("hotels", "hotel_beds", "hostels", "hostel_beds", "sanatoriums", "sanatorium_beds")
PACKAGE_CATEGORIES = ("total", "rus_domestic", "rus_outbound", "foreign_inbound")
SUPPLY_KINDS = ("hotels", "hostels", "sanatoriums")
HOTEL_COLUMNS = ("region",) + tuple(f"{m}_{y}" for y in YEARS for m in HOTEL_METRICS)
# A measure cell, once white space is removed: optional minus, digits, optional fraction.
MEASURE_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_measure(c: Column | str) -> Column:
    """Measure text to double: white space removed, plain decimals only, else NULL."""
    text = remove_whitespace(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(MEASURE_TEXT), text.try_cast("double"))


def measure_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "region"]


def typed_panel(df: DataFrame) -> DataFrame:
    """The panel with every measure parsed to double; regions kept as stored."""
    return df.select("region", *[parse_measure(c).alias(c) for c in measure_columns(df)])


# DuckDB form of parse_measure, for the reference SQL.
def _measure_sql(c: str) -> str:
    text = f"regexp_replace({c}, '[\\s\\pZ]', '', 'g')"
    return f"CASE WHEN regexp_matches({text}, '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST({text} AS DOUBLE) END"


def measure_gaps(panels: dict[str, DataFrame]) -> DataFrame:
    """Per measure column: rows, missing cells after parsing and negative values.

    The cells of all panels are stacked into ``(table, column, text)`` rows
    in one narrow pass, each cell is parsed once, and the counts come from a
    single grouped aggregate, so the work does not grow with a wide
    expression per column.
    """
    stacked = None
    for t, (name, df) in enumerate(panels.items()):
        cells = [F.struct(F.lit(t * 1000 + i).alias("position"), F.lit(name).alias("table"),
                          F.lit(c).alias("column"), F.col(c).alias("text"))
                 for i, c in enumerate(measure_columns(df))]
        part = df.select(F.inline(F.array(*cells)))
        stacked = part if stacked is None else stacked.unionByName(part)
    value = parse_measure("text")
    return (stacked.groupBy("position", "table", "column")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("missing"),
                 F.count_if(value < 0).alias("negatives"))
            .orderBy("position").drop("position"))


def write_typed_panels(panels: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each panel with double measures; rerunning overwrites in place."""
    return {name: write_table(typed_panel(df), f"{out_dir}/{name}") for name, df in panels.items()}


def _gap_sql(table_name: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table_name}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, "
        f"count(*) FILTER (WHERE ({_measure_sql(c)}) IS NULL) AS missing, "
        f"count(*) FILTER (WHERE ({_measure_sql(c)}) < 0) AS negatives FROM {table_name}" for c in cols)


TOUR_MARKET_COLUMNS = tuple(f"packages_{c}_{y}" for y in YEARS for c in PACKAGE_CATEGORIES) + (
    "guests_total_2023", "guests_russia_2023", "guests_foreign_2023",
    "cost_total_2023", "cost_rus_domestic_2023", "cost_rus_outbound_2023")
TOURISM_CLEAN_SQL = (_gap_sql("hotel_stock", list(HOTEL_COLUMNS[1:])) + "\nUNION ALL\n"
                     + _gap_sql("tour_market", list(TOUR_MARKET_COLUMNS)))


def _metric_year(name: str):
    metric, _, year = name.rpartition("_")
    return (metric, int(year)) if year.isdigit() else None


def long_panel(hotel: DataFrame) -> DataFrame:
    """One row per region row and measure cell: ``region, metric, year, value``; gaps kept."""
    return melt_panel(hotel, ["region"], _metric_year, parse_measure)


TOURISM_LONG_PANEL_SQL = "\nUNION ALL\n".join(
    f"SELECT region, '{_metric_year(c)[0]}' AS metric, {_metric_year(c)[1]} AS year, {_measure_sql(c)} AS value "
    f"FROM hotel_stock" for c in HOTEL_COLUMNS[1:])


def supply_by_year(hotel: DataFrame) -> DataFrame:
    """Spread across regions of hotels, hostels and sanatoriums per year.

    ``n`` present values, min, exact quartiles and max per (kind, year).
    The panel is stacked once to (kind, year, value) and aggregated.
    """
    cols = [f"{k}_{y}" for k in SUPPLY_KINDS for y in YEARS]
    structs = [F.struct(F.lit(_metric_year(c)[0]).alias("kind"), F.lit(_metric_year(c)[1]).alias("year"),
                        parse_measure(c).alias("value")) for c in cols]
    long = hotel.select(F.inline(F.array(*structs)))
    v = F.col("value")
    return (long.groupBy("kind", "year")
            .agg(F.count(v).alias("n"), F.min(v).alias("min"), quantile_expr(v, [0.25, 0.5, 0.75]).alias("_q"),
                 F.max(v).alias("max"))
            .select("kind", F.col("year").cast("int").alias("year"), "n", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))


TOURISM_SUPPLY_BY_YEAR_SQL = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{k}' AS kind, {y} AS year, {_measure_sql(f'{k}_{y}')} AS value FROM hotel_stock"
    for k in SUPPLY_KINDS for y in YEARS) + """)
SELECT kind, CAST(year AS INTEGER) AS year, count(value) AS n, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM long GROUP BY kind, year
"""


def package_trend(tour_market: DataFrame) -> DataFrame:
    """Mean packages per region by year for the four package categories (one aggregate)."""
    return panel_means(tour_market, PACKAGE_CATEGORIES, YEARS, lambda m, y: f"packages_{m}_{y}", parse_measure)


TOURISM_PACKAGE_TREND_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({y} AS INTEGER) AS year, "
    + ", ".join(f"avg({_measure_sql(f'packages_{c}_{y}')}) AS {c}" for c in PACKAGE_CATEGORIES)
    + " FROM tour_market" for y in YEARS)


def top_regions(tour_market: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest 2023 package value (missing values dropped)."""
    valued = tour_market.select("region", parse_measure("cost_total_2023").alias("cost_total_2023"))
    return top_k(valued.where(F.col("cost_total_2023").isNotNull()), k,
                 [F.col("cost_total_2023").desc(), F.col("region").asc()])


TOURISM_TOP_REGIONS_SQL = f"""
SELECT region, {_measure_sql('cost_total_2023')} AS cost_total_2023 FROM tour_market
WHERE ({_measure_sql('cost_total_2023')}) IS NOT NULL
ORDER BY cost_total_2023 DESC, region LIMIT 10
"""


def tourism_tests(tour_market: DataFrame, alpha: float = 0.05) -> DataFrame:
    """``cost_gt_800``: 2023 package value above 800 (one-sample, greater);
    ``domestic_2022_lt_2023``: domestic packages 2022 below 2023 (pooled
    variance, unpaired, each year dropping its own gaps)."""
    agg = tour_market.agg(*moments(parse_measure("cost_total_2023"), "c"),
                          *moments(parse_measure("packages_rus_domestic_2022"), "a"),
                          *moments(parse_measure("packages_rus_domestic_2023"), "b"))
    c = F.col
    return tests_frame(agg, [
        one_sample_result("cost_gt_800", c("c_n"), c("c_mean"), c("c_var"), 800, "greater", alpha),
        pooled_result("domestic_2022_lt_2023", c("a_n"), c("a_mean"), c("a_var"), c("b_n"), c("b_mean"),
                      c("b_var"), "less", alpha)])


def read_hotel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the hotel panel from semicolon-separated text with a header.

    Every column is text (numbers are parsed later, by the analyses); quoted
    fields may hold separators, quotes or line breaks; empty fields are NULL;
    padding and Unicode in region names are kept.
    """
    return read_csv(spark, path, sep=";", schema=string_schema(list(HOTEL_COLUMNS)))


def _panels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"hotel_stock": table(spark, data_dir, "hotel_stock"),
            "tour_market": table(spark, data_dir, "tour_market")}


def tourism_clean_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed copies of both panels and return the per-column gap counts."""
    panels = _panels(spark, data_dir)
    write_typed_panels(panels, out_dir or shared_dir(spark, "tourism_clean", input_tag(data_dir)))
    return measure_gaps(panels)


def tourism_long_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_panel(table(spark, data_dir, "hotel_stock"))


def tourism_supply_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply_by_year(table(spark, data_dir, "hotel_stock"))


def tourism_package_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return package_trend(table(spark, data_dir, "tour_market"))


def tourism_top_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_regions(table(spark, data_dir, "tour_market"))


def tourism_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tourism_tests(table(spark, data_dir, "tour_market"))
