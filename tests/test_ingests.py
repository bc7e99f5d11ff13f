"""Types found from values, and nested records as tables."""

from __future__ import annotations

import pytest

from quarry.operators.columns import flatten_structs
from quarry.plans import accidents
from quarry.sources.csv import cast_to_types, column_types


def types_of(spark, values):
    text = spark.createDataFrame([(v,) for v in values], "c string").repartition(3)
    row = column_types(text).first()
    return row.type, row.filled, row.missing


@pytest.mark.parametrize("values, kind", [
    (["1", "-2", None, "0009"], "bigint"), ([str(2**63 - 1), str(-2**63)], "bigint"), (["1", str(2**63)], "double"),
    (["1", "2.5", "-3e-7", ".5", "7."], "double"), (["1", "2", "x"], "string"), (["1", " 2"], "string"),
    (["1.5", "NaN"], "string"), (["1", "٣"], "string"), (["--1"], "string"), ([None, None], "string"), (["1", "-"], "string")])
def test_one_value_decides(spark, values, kind):
    assert types_of(spark, values) == (kind, sum(v is not None for v in values), values.count(None))


def test_types_of_files(spark, tmp_path):
    """The deviating field is in the last of several files; text with separators and line breaks is unchanged."""
    source, out = tmp_path / "csv", tmp_path / "out"
    source.mkdir()
    for i in range(4):
        last = "n/a" if i == 3 else "7"
        (source / f"{i}.csv").write_text(f'id,dotted.name,code,note\n{i},{i}.5,{last},"a, ""b""\n c"\n{i + 10},,3,\n')
    types = accidents.ingest_typed_csv(spark, str(source), str(out))
    assert [tuple(r) for r in types.orderBy("position").collect()] == [
        (1, "id", "bigint", 8, 0), (2, "dotted.name", "double", 4, 4), (3, "code", "string", 8, 0), (4, "note", "string", 4, 4)]
    table = spark.read.parquet(str(out / "accidents.parquet"))
    assert [t for _, t in table.dtypes] == ["bigint", "double", "string", "string"]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [(i, i + 0.5, "n/a" if i == 3 else "7", 'a, "b"\n c') for i in range(4)] + [(i + 10, None, "3", None) for i in range(4)],
        key=str)
    assert cast_to_types(table.where("false").select("id"), types).count() == 0


def test_nested_records(spark, tmp_path):
    person = lambda role, years: (role, years)
    rows = [(1, ("[1, 2]",), ("rain", (5.0, 6.0), [person("driver", 3.0), person(None, None)])),
            (2, ("[0, 0]",), ("dry", None, [])), (3, None, ("dry", (1.0, None), None)), (4, ("x",), None)]
    records = spark.createDataFrame(rows + rows[:2], "id long, geometry struct<coordinates:string>, properties struct<weather:string, "
                                    "point:struct<lat:double, lon:double>, participants:array<struct<role:string, years:double>>>")
    people = accidents.ingest_export(records, str(tmp_path))
    assert people.columns == ["id", "participant_seq", "role", "years"]
    assert sorted(map(tuple, people.collect()), key=str) == [(1, 1, "driver", 3.0), (1, 2, None, None)]
    table = spark.read.parquet(str(tmp_path / "accidents.parquet"))
    assert table.columns == ["id", "coordinates", "weather", "lat", "lon"]
    assert sorted(map(tuple, table.collect())) == [
        (1, "[1, 2]", "rain", 5.0, 6.0), (2, "[0, 0]", "dry", None, None), (3, None, "dry", 1.0, None), (4, "x", None, None, None)]


def test_copies_of_records_are_dropped_after_dealing_them_out(spark, tmp_path):
    """No task sorts all records of the file it reads, and records known to be unique are not sorted at all."""
    spark.sql("SELECT id, struct('x' AS coordinates) AS geometry, struct('dry' AS weather, array(struct('driver' AS role)) "
              "AS participants) AS properties FROM range(9)").write.parquet(str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    for table in accidents.flatten_export(records):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
    for table in accidents.flatten_export(records, unique=True):
        assert "Aggregate" not in table._jdf.queryExecution().executedPlan().toString() and table.count() == 9


def test_fields_with_one_name_are_refused(spark):
    with pytest.raises(ValueError, match="id"):
        flatten_structs(spark.sql("SELECT 1 AS id, struct(2 AS id) AS inner"))
