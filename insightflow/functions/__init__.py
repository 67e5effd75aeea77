"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""

from insightflow.functions.columns import (
    band,
    composite_label,
    days_since,
    is_missing,
    map_values,
    normalize_key,
    parse_currency,
    parse_decimal_comma,
    parse_number,
    parse_thousands,
    round_half_up,
    strip_punctuation,
)

__all__ = [
    "band",
    "composite_label",
    "days_since",
    "is_missing",
    "map_values",
    "normalize_key",
    "parse_currency",
    "parse_decimal_comma",
    "parse_number",
    "parse_thousands",
    "round_half_up",
    "strip_punctuation",
]
