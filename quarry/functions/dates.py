"""Date parsing and calendar arithmetic that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _within_years(d: Column, valid_years: tuple[int, int] | None) -> Column:
    if valid_years is None:
        return d
    low, high = valid_years
    return F.when(F.year(d).between(low, high), d)


def parse_date(c: Column | str, fmt: str | None = None,
               valid_years: tuple[int, int] | None = None, strict: bool = False) -> Column:
    """Parse text to a date; text that is not a real calendar date gives NULL, or fails the query if ``strict``.

    Use ``'d.M.yyyy'`` for day.month.year with or without zero padding.
    ``valid_years`` (inclusive) turns dates outside that range into NULL.
    """
    text = _col(c).cast("string")
    parsed = F.try_to_date(text, fmt or "yyyy-MM-dd")
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a date: "), text)).cast("date")
        parsed = F.when(parsed.isNull() & text.isNotNull(), bad).otherwise(parsed)
    return _within_years(parsed, valid_years)


def parse_timestamp_ntz(c: Column | str, fmt: str = "yyyy-MM-dd",
                        valid_years: tuple[int, int] | None = None) -> Column:
    """Parse a date text into a time-zone-free timestamp at midnight."""
    return parse_date(c, fmt, valid_years).cast("timestamp_ntz")


def month_start(d: Column | str | None = None, year: Column | str | None = None,
                month: Column | str | None = None) -> Column:
    """First day of the month, from a date or from year and month parts."""
    if d is not None:
        return F.trunc(_col(d), "month")
    return F.make_date(_col(year), _col(month), F.lit(1))


def date_span(start: Column | str, end: Column | str, unit: str = "day") -> Column:
    """Whole days from ``start`` to ``end``, or years as days / 365."""
    days = F.datediff(_col(end), _col(start))
    if unit == "day":
        return days
    if unit == "year":
        return days / F.lit(365.0)
    raise ValueError(f"unknown unit {unit!r}")


def age_years(start: Column | str, as_of: Column | str | None = None) -> Column:
    """Completed calendar years from ``start`` to ``as_of`` (default today)."""
    end = F.current_date() if as_of is None else (F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of)
    return F.timestamp_diff("YEAR", _col(start), end).cast("int")


def midpoint_timestamp(start: Column | str, end: Column | str) -> Column:
    """``start + (end - start) / 2`` at second precision; NULL if either is missing."""
    s, e = _col(start), _col(end)
    half = F.timestamp_diff("SECOND", s, e) / F.lit(2)
    return F.timestamp_add("SECOND", F.floor(half), s)
