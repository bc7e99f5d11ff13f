"""Text cleaning and parsing expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# Java regular expressions; (?U) makes \s match every Unicode white space
# character (no-break spaces included), as Python's str.strip does.
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"
UNICODE_SPACE = r"(?U)\s+"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str, chars: str | None = None) -> Column:
    """Trim Unicode white space (or the given characters) from both ends.

    Spark's ``trim`` removes only the ASCII space; this removes tabs,
    no-break spaces and other white space as well.
    """
    if chars is not None:
        return F.btrim(_col(c), F.lit(chars))
    return F.regexp_replace(_col(c), UNICODE_EDGE_SPACE, "")


def remove_whitespace(c: Column | str) -> Column:
    """Delete every Unicode white space character, such as thousands gaps."""
    return F.regexp_replace(_col(c), UNICODE_SPACE, "")


def parse_number(c: Column | str, thousands: str | None = None, dtype: str = "double",
                 drop_all_space: bool = False) -> Column:
    """Parse number text; anything that is not a plain decimal becomes NULL.

    ``thousands`` is removed first, then white space at both ends (or all of
    it with ``drop_all_space``).  The text must then look like a decimal
    number before it is cast, so Spark-specific forms such as ``'1d'`` do not
    parse.  Integer types are reached through a decimal, so ``'12.0'`` gives
    12 rather than NULL; a fraction is truncated.
    """
    text = _col(c).cast("string")
    if thousands:
        text = F.replace(text, F.lit(thousands), F.lit(""))
    text = remove_whitespace(text) if drop_all_space else strip_text(text)
    valid = text.rlike(DECIMAL_TEXT)
    if dtype in ("bigint", "int", "smallint", "tinyint", "long", "integer"):
        value = text.try_cast("decimal(38,6)").try_cast(dtype)
    else:
        value = text.try_cast(dtype)
    return F.when(valid, value)


def extract_pattern(c: Column | str, regex: str, dtype: str = "string", group: int = 1) -> Column:
    """The first capture group of ``regex``, cast to ``dtype``; NULL when absent."""
    found = F.nullif(F.regexp_extract(_col(c), regex, group), F.lit(""))
    return found if dtype == "string" else found.try_cast(dtype)


def contains_any(c: Column | str, keywords: Iterable[str], lower: bool = True) -> Column:
    """True when the (Unicode lower-cased) text contains any keyword.

    Keywords are lower-cased too, so the case of both sides never matters.
    """
    text = F.lower(_col(c)) if lower else _col(c)
    cond = None
    for k in keywords:
        term = text.contains(k.lower() if lower else k)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)
