"""Headed CSV files with quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType


def string_schema(columns: list[str]) -> StructType:
    """A schema reading every listed column as text."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None,
             empty_as_null: bool = True, na_values: tuple[str, ...] = ()) -> DataFrame:
    """Read headed CSV text with quoted fields, keeping padding and Unicode.

    Fields may hold the separator, quotes or line breaks when quoted, so the
    reader runs in multi-line mode.  Without a schema every column is read as
    text; type inference is left out on purpose, because it costs a second
    pass over the files.  Empty fields (quoted or not) and ``na_values`` become
    NULL.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("quote", '"').option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    nulls = set(na_values) | ({""} if empty_as_null else set())
    if not nulls:
        return df
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(c.isin(*sorted(nulls)), F.lit(None).cast("string")).otherwise(c)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


#: Types from narrow to wide; what a narrow one can hold, every wider one can.
TYPES = ("bigint", "double", "string")
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def column_types(text: DataFrame) -> DataFrame:
    """The narrowest type that holds all values of each text column.

    One row per column: ``position`` from 1, ``column``, ``type`` (``bigint``,
    ``double`` or ``string``), and how many fields are ``filled`` and ``missing``.  A
    column without values is ``string``.

    Every value has a place in ``TYPES``, and a column takes the widest one found.  So
    parts of the input combine in any order, one pass over the files is enough, and a
    single deviating field decides wherever it is.
    """
    figures = []
    for position, name in enumerate(text.columns, 1):
        c = F.col(f"`{name}`")
        width = F.when(c.rlike(INTEGER) & c.try_cast("bigint").isNotNull(), 0).when(c.rlike(DECIMAL), 1).otherwise(2)
        figures.append(F.struct(
            F.lit(position).alias("position"), F.lit(name).alias("column"),
            F.coalesce(F.max(F.when(c.isNotNull(), width)), F.lit(2)).alias("width"),
            F.count(c).alias("filled"), F.count_if(c.isNull()).alias("missing")).alias(f"c{position}"))
    found = text.agg(*figures).select(F.inline(F.array(*[f"c{i}" for i in range(1, len(figures) + 1)])))
    return found.select("position", "column", F.element_at(F.array(*map(F.lit, TYPES)), F.col("width") + 1).alias("type"),
                        "filled", "missing")


def cast_to_types(text: DataFrame, types: DataFrame) -> DataFrame:
    """``text`` with every column cast to its type in ``types``, as ``column_types`` gives them."""
    wanted = {row.column: row.type for row in types.collect()}
    return text.select(*[F.col(f"`{c}`").cast(wanted[c]).alias(c) for c in text.columns])
