"""Builders of reference SQL shared by several analyses."""

from __future__ import annotations


def profile_sql(table_name: str, columns: list[tuple[str, str]]) -> str:
    """Reference SQL of a column profile of ``table_name`` with ``(column, type)`` pairs."""
    parts = []
    for i, (c, t) in enumerate(columns):
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS \"column\", '{t}' AS type, count(*) AS rows, "
            f"count(*) - count(\"{c}\") AS missing, (count(*) - count(\"{c}\")) / count(*) AS missing_share, "
            f"count(DISTINCT \"{c}\") AS distinct_values FROM {table_name}")
    return ("SELECT \"column\", type, rows, missing, missing_share, distinct_values FROM (\n"
            + "\nUNION ALL ".join(parts) + "\n) ORDER BY missing DESC, pos")
