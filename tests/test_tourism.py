"""Tourism panel analyses against reference SQL and brute-force statistics."""

from __future__ import annotations

import math

import pytest

from quarry.plans import tourism as t
from tests_support import ODD, SCALES
from ttest_reference import moments, p_value
from conftest import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark, schema_of

CASES = {
    "tourism_long_panel": (t.tourism_long_panel_job, t.TOURISM_LONG_PANEL_SQL,
                           "region string, metric string, year int, value double"),
    "tourism_supply_by_year": (t.tourism_supply_by_year_job, t.TOURISM_SUPPLY_BY_YEAR_SQL,
                               "kind string, year int, n bigint, min double, q1 double, median double, "
                               "q3 double, max double"),
    "tourism_package_trend": (t.tourism_package_trend_job, t.TOURISM_PACKAGE_TREND_SQL,
                              "year int, total double, rus_domestic double, rus_outbound double, "
                              "foreign_inbound double"),
    "tourism_top_regions": (t.tourism_top_regions_job, t.TOURISM_TOP_REGIONS_SQL,
                            "region string, cost_total_2023 double"),
}


@pytest.mark.parametrize("scale", SCALES + [ODD])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, schema = CASES[name]
    df = job(spark, data_dir(scale))
    assert schema_of(df) == schema
    assert_matches_sql(df, sql, data_dir(scale))


@pytest.mark.parametrize("scale", SCALES + [ODD])
def test_clean_writes_typed_panels(spark, tmp_path, scale):
    out = str(tmp_path / "typed")
    df = t.tourism_clean_job(spark, data_dir(scale), out)
    assert schema_of(df) == "table string, column string, rows bigint, missing bigint, negatives bigint"
    assert_matches_sql(df, t.TOURISM_CLEAN_SQL, data_dir(scale))
    hotel = spark.read.parquet(out + "/hotel_stock")
    assert {f.dataType.simpleString() for f in hotel.schema.fields if f.name != "region"} == {"double"}
    assert hotel.count() == spark.read.parquet(data_dir(scale) + "/hotel_stock.parquet").count()


def test_parse_measure_cases(spark):
    df = spark.createDataFrame([("1 234",), ("-",), ("н/д",), (None,), ("",), ("-12.5",), ("12,5",), ("1e3",),
                                (" 7 ",)], "v string")
    out = [r[0] for r in df.select(t.parse_measure("v")).collect()]
    assert out == [1234.0, None, None, None, None, -12.5, None, None, 7.0]


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_tests_brute_force(spark, scale):
    raw = spark.read.parquet(data_dir(scale) + "/tour_market.parquet")
    rows = {r["test"]: r for r in t.tourism_tests(raw).collect()}
    typed = t.typed_panel(raw)
    cost = [r[0] for r in typed.select("cost_total_2023").collect() if r[0] is not None]
    a = [r[0] for r in typed.select("packages_rus_domestic_2022").collect() if r[0] is not None]
    b = [r[0] for r in typed.select("packages_rus_domestic_2023").collect() if r[0] is not None]
    n, m, v = moments(cost)
    tt = (m - 800) / math.sqrt(v / n)
    r = rows["cost_gt_800"]
    assert r["n_a"] == n and math.isclose(r["t"], tt, rel_tol=1e-9)
    assert abs(r["p_value"] - p_value(tt, n - 1, "greater")) < 1e-8
    n1, m1, v1 = moments(a)
    n2, m2, v2 = moments(b)
    dof = n1 + n2 - 2
    vp = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
    tt = (m1 - m2) / math.sqrt(vp * (1 / n1 + 1 / n2))
    r = rows["domestic_2022_lt_2023"]
    assert (r["n_a"], r["n_b"], r["dof"]) == (n1, n2, dof)
    assert math.isclose(r["t"], tt, rel_tol=1e-9)
    assert abs(r["p_value"] - p_value(tt, dof, "less")) < 1e-8
    assert r["reject"] == (r["p_value"] < 0.05)


def test_hotel_csv_round_trip(spark, tmp_path):
    raw = spark.read.parquet(data_dir("odd") + "/hotel_stock.parquet")
    # Made-up awkward regions: separators, quotes, a line break and padding.
    extra = spark.createDataFrame([("  Край; \"Южный\"\nрайон ",) + ("1 234",) * (len(t.HOTEL_COLUMNS) - 1),
                                   ("",) + (None,) * (len(t.HOTEL_COLUMNS) - 1)],
                                  ", ".join(f"{c} string" for c in t.HOTEL_COLUMNS))
    src = raw.unionByName(extra)
    folder = str(tmp_path / "csv")
    (src.write.option("header", True).option("sep", ";").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = t.read_hotel_csv(spark, folder)
    expected = [tuple(None if v == "" else v for v in r) for r in rows_of_spark(src)]
    assert_same_rows(rows_of_spark(back), expected)
