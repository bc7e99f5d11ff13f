"""Column expressions: every function here returns a ``Column``.

They are built from Spark's own SQL functions, so they run inside
whole-stage code generation with no Python evaluation per row.
"""

from quarry.functions.text import (contains_any, extract_pattern, parse_number, remove_whitespace,
                                   strip_text)
from quarry.functions.dates import (age_years, date_span, midpoint_timestamp, month_start,
                                    parse_date, parse_timestamp_ntz)
from quarry.functions.numeric import ratio, round_half_up, round_like_pandas, round_value
from quarry.functions.labels import (classify_by_keywords, first_true_label, indicator_not_equal,
                                     label_by_rules, not_equal_or_missing)
from quarry.functions.stats import student_t_p_value

__all__ = [
    "contains_any", "extract_pattern", "parse_number", "remove_whitespace", "strip_text",
    "age_years", "date_span", "midpoint_timestamp", "month_start", "parse_date", "parse_timestamp_ntz",
    "ratio", "round_half_up", "round_like_pandas", "round_value",
    "classify_by_keywords", "first_true_label", "indicator_not_equal", "label_by_rules",
    "not_equal_or_missing", "student_t_p_value",
]
