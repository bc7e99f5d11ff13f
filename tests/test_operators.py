"""Generic operators and column functions on small hand-built frames."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry import functions as qf
from quarry.operators import (aggregate, columns, filters, ordering, profile, reshape,
                              sets, stats, windows)
from conftest import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (10.0, "b"), (None, None)], "v double, g string")


def test_strip_and_parse(spark):
    df = spark.createDataFrame([("  x \t",), (" 1,234 ",), ("1d",), ("12.0",), (None,)], "t string")
    out = [tuple(r) for r in df.select(qf.strip_text("t"), qf.parse_number("t", thousands=",", dtype="bigint"),
                                        qf.parse_number("t")).collect()]
    assert out == [("x", None, None), ("1,234", 1234, None), ("1d", None, None), ("12.0", 12, 12.0),
                   (None, None, None)]


def test_dates(spark):
    df = spark.createDataFrame([("1.2.2021", dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
                                ("31.02.2021", dt.date(2020, 2, 29), dt.date(2021, 3, 1))],
                               "t string, a date, b date")
    out = df.select(qf.parse_date("t", "d.M.yyyy"), qf.age_years("a", F.col("b")), qf.date_span("a", "b")).collect()
    assert [tuple(r) for r in out] == [(dt.date(2021, 2, 1), 0, 365), (None, 1, 366)]


def test_ratio_and_rounding(spark):
    df = spark.createDataFrame([(663670, 25, 1.015), (5, 0, 2.5)], "a bigint, b bigint, x double")
    out = df.select(qf.ratio("a", "b", integer=True), qf.ratio("a", "b"), qf.round_like_pandas("x", 2),
                    qf.round_half_up(F.col("x").cast("decimal(10,3)"), 2)).collect()
    assert out[0][0] == 26546 and out[1][0] is None and out[1][1] is None
    assert out[0][2] == 1.01 and float(out[0][3]) == 1.02  # pandas and SQL numeric rounding differ


def test_labels(spark):
    df = spark.createDataFrame([("Senior DATA ANALYST", None, True), ("junior", False, None), (None, None, None)],
                               "t string, a boolean, b boolean")
    out = df.select(qf.classify_by_keywords("t", [("da", ["data analyst"]), ("jr", ["junior"])], "other"),
                    qf.first_true_label([("a", "a"), ("b", "b")], "none"),
                    qf.indicator_not_equal("t", "junior")).collect()
    assert [tuple(r) for r in out] == [("da", "b", 1), ("jr", "none", 0), ("other", "none", 1)]


def test_filters_null_semantics(spark):
    df = spark.createDataFrame([("x",), ("",), (" ",), (None,)], "c string")
    assert filters.filter_non_blank(df, "c").count() == 2
    assert filters.filter_in(df, "c", ["x"], negate=True).count() == 3  # NULL is kept by the complement
    assert filters.drop_missing(df, ["c"]).count() == 3


def test_value_counts_and_rates(spark, values):
    vc = {r[0]: (r[1], r[2]) for r in aggregate.value_counts(values, "g", normalize=True).collect()}
    assert vc == {"a": (2, 0.5), "b": (2, 0.5)}
    vc_all = {r[0]: r[2] for r in aggregate.value_counts(values, "g", normalize=True, dropna=False).collect()}
    assert vc_all["a"] == 0.4 and vc_all[None] == 0.2
    rate = aggregate.flag_rate(values, F.col("v") > 2, ["g"]).where("g = 'b'").collect()[0]
    assert (rate["rows"], rate["flagged"], rate["rate"]) == (2, 2, 100.0)


def test_reshape_round_trip(spark):
    wide = spark.createDataFrame([("r1", 1.0, None), ("r2", 3.0, 4.0)], "id string, x double, y double")
    long = reshape.melt(wide, ["id"], ["x", "y"])
    assert long.count() == 4  # missing values are kept
    back = reshape.pivot(long, ["id"], "variable", "value", ["x", "y"])
    assert_same_rows(rows_of_spark(back), rows_of_spark(wide))
    grid = rows_of_spark(reshape.crosstab(spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "y")],
                                                                "r string, c string"), "r", "c"))
    assert_same_rows(grid, [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 1)])


def test_first_per_key_and_shares(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "z")], "k int, seq int, v string")
    first = rows_of_spark(windows.first_per_key(df, ["k"], ["seq"]))
    assert_same_rows(first, [(1, 1, "a"), (2, 5, "z")])
    shares = windows.share_of_total(df, ["k"])
    assert abs(sum(r["share"] for r in shares.collect()) - 100.0) < 1e-9
    kept = windows.filter_by_group_total(df, ["k"], "seq", 6)
    assert kept.count() == 3


def test_reindex_and_union(spark):
    df = spark.createDataFrame([("b", 2), ("z", 9)], "key string, n int")
    out = [tuple(r) for r in ordering.reindex(df, "key", ["a", "b"]).collect()]
    assert out == [("a", None), ("b", 2)]
    assert sets.union_all(df, df).count() == 4


def test_histogram_and_box(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 100]], "v int")
    hist = profile.histogram(df, "v", 10).collect()
    assert len(hist) == 10 and sum(r["n"] for r in hist) == 10 and hist[-1]["n"] == 1
    const = profile.histogram(spark.createDataFrame([(4,), (4,)], "v int"), "v", 3).collect()
    assert [r["n"] for r in const] == [2, 0, 0]
    box = profile.box_stats(df, "v").collect()[0]
    assert box["outliers"] == 1 and box["whisker_high"] == 8


def test_profiles(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", "", -0.0), (None, "x", 0.0)], "s string, t string, d double")
    prof = {r["column"]: r for r in profile.column_profile(df).collect()}
    assert (prof["s"]["missing"], prof["s"]["distinct_values"]) == (1, 1)
    assert prof["t"]["distinct_values"] == 2 and prof["d"]["distinct_values"] == 2
    pats = {r["pattern"]: r["rows"] for r in profile.missing_patterns(df).collect()}
    assert pats == {"t": 1, "": 1, "s": 1}
    cat = {r["column"]: r for r in profile.describe_categorical(df).collect()}
    assert (cat["s"]["top"], cat["s"]["top_freq"], cat["t"]["top"]) == ("a", 2, "")


def test_correlation_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (3.0, 5.0, None)], "x double, c double, y double")
    m = {(r["x"], r["y"]): (r["n"], r["r"]) for r in stats.correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert m[("x", "c")] == (3, None) and m[("x", "y")][0] == 2 and math.isclose(m[("x", "y")][1], 1.0)


def test_narrowing(spark):
    df = spark.createDataFrame([(127, -129, None, 2.5)], "a bigint, b bigint, c bigint, d double")
    out = {r["column"]: r["narrow_type"] for r in columns.narrow_numeric_types(df).collect()}
    assert out == {"a": "tinyint", "b": "smallint", "c": "tinyint", "d": "double"}


def test_membership_stats(spark):
    df = spark.createDataFrame([(1, True, True), (2, False, False), (3, None, False)], "id int, a boolean, b boolean")
    out = rows_of_spark(sets.membership_stats(df, [("a", F.col("a")), ("b", F.col("b"))],
                                              {"n": F.count_distinct("id")}))
    assert out == [("a", 1), ("b", 1), ("none", 1)]


def test_small_helpers(spark):
    from quarry.plans.accidents import clean_accident_columns
    df = spark.createDataFrame([("1.5", dt.date(2021, 3, 4))], "t string, d date")
    assert aggregate.any_match(df, "t", r"\.").collect()[0][0] is True
    assert aggregate.any_match(df.where("false"), "t", r"\.").collect()[0][0] is False
    parts = columns.date_parts(df, "d").collect()[0]
    assert (parts["d_year"], parts["d_month"]) == (2021, 3)
    x = spark.createDataFrame([(1.015,)], "x double").select(qf.round_value(F.col("x").cast("decimal(10,3)"), 2),
                                                               qf.round_value("x", 2, "pandas")).collect()[0]
    assert float(x[0]) == 1.02 and x[1] == 1.01
    # Made-up raw export names with the nested prefix and coordinates.
    raw = spark.createDataFrame([(1, "day", 55.7, 37.6)], "`properties.id` int, `properties.light` string, "
                                                          "`point.lat` double, `point.long` double")
    assert clean_accident_columns(raw).columns == ["id", "light", "lat", "lon"]


def _subqueries_in_plan(df) -> int:
    return df._jdf.queryExecution().analyzed().toString().count("scalar-subquery#")


def test_histogram_value_on_an_edge_is_in_the_bin_that_starts_there(spark):
    from quarry.operators.profile import histogram
    rows = histogram(spark.createDataFrame([(0,), (23,), (46,)], "v int"), "v").where("n > 0").collect()
    assert [(r.bin, r.n) for r in rows] == [(0, 1), (15, 1), (29, 1)]


def test_between_dates_includes_the_last_day_of_timestamps(spark):
    import datetime as dt

    from quarry.operators.filters import filter_between
    df = spark.sql("SELECT explode(array(timestamp'2024-01-01', timestamp'2024-01-02 23:59:59', timestamp'2024-01-03')) AS t")
    assert filter_between(df, "t", dt.date(2024, 1, 1), dt.date(2024, 1, 2)).count() == 2


def test_column_totals_of_missing_values_are_zero(spark):
    from quarry.operators.aggregate import column_totals
    df = spark.sql("SELECT CAST(NULL AS BIGINT) AS a, 2L AS b")
    assert {tuple(r) for r in column_totals(df, ["a", "b"]).collect()} == {("a", 0), ("b", 2)}


def test_uris_are_tagged_as_given(monkeypatch, tmp_path):
    from quarry.session import input_tag
    before = input_tag("hdfs://cluster/data")
    monkeypatch.chdir(tmp_path)
    assert input_tag("hdfs://cluster/data") == before


def listed(df):
    return [tuple(r) for r in df.collect()]


def test_histogram_between_given_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 1.9, 2.0, 10.0, 10.1, float("nan"), None)], "v double")
    assert listed(profile.histogram(df, "v", [0, 2, 5, 10])) == [(0, 0.0, 2.0, 2), (1, 2.0, 5.0, 1), (2, 5.0, 10.0, 1)]
    with pytest.raises(ValueError):
        profile.histogram(df, "v", [0, 2, 2])


def test_strict_dates_fail_on_a_bad_value(spark):
    df = spark.createDataFrame([(1, "5.3.2020"), (2, None), (3, "31.2.2020")], "id int, t string")
    strict = df.select("id", qf.parse_date("t", "d.M.yyyy", strict=True))
    assert listed(strict.where("id < 3")) == [(1, dt.date(2020, 3, 5)), (2, None)]
    with pytest.raises(Exception, match="not a date: 31.2.2020"):
        strict.collect()


def test_aggregates_with_missing_keys(spark, values):
    total = {"n": F.count("*"), "total": F.sum("v")}
    assert listed(aggregate.global_aggregate(values, total)) == [(5, 16.0)]
    assert sorted(listed(aggregate.group_aggregate(values, ["g"], total)), key=repr) == [
        ("a", 2, 3.0), ("b", 2, 13.0), (None, 1, None)]
    assert aggregate.group_aggregate(values, ["g"], total, dropna=True).count() == 2
    assert listed(aggregate.having(values, ["g"], total, F.col("total") > 5)) == [("b", 2, 13.0)]
    assert listed(aggregate.distinct_values(values, "g")) == [(None,), ("a",), ("b",)]
    assert listed(aggregate.distinct_values(values, "g", limit=2)) == [(None,), ("a",)]
    assert sorted(listed(aggregate.column_match_counts(values, ["v"], lambda c: c > 2))) == [("v", 2)]
    dates = spark.createDataFrame([(dt.date(2024, 2, 3),), (dt.date(2024, 2, 9),), (None,)], "d date")
    assert listed(aggregate.period_aggregate(dates, "d", "month", {"n": F.count("*")})) == [(dt.date(2024, 2, 1), 2)]


def test_correlation_and_patterns(spark):
    df = spark.createDataFrame([(1, 2.0, "room 12"), (2, 4.0, "room x"), (3, 6.0, None), (4, None, "")],
                               "x int, y double, t string")
    (n, r), = listed(stats.pearson(df, "x", "y"))
    assert n == 3 and math.isclose(r, 1.0)
    assert listed(df.select(qf.extract_pattern("t", r"room (\w+)", "int"))) == [(12,), (None,), (None,), (None,)]
