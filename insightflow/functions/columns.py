"""Scalar column functions: key normalisation, number parsing, day counts, bands and rounding."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ColumnLike = Column | str

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Anything else (such as "..", "n/a", "1d" or "NaN") is not a number.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: ColumnLike) -> Column:
    """Trims Unicode white space (tabs and no-break spaces included) from both ends and lower-cases."""
    return F.lower(F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def strip_punctuation(c: ColumnLike, chars: str = ".,") -> Column:
    """Removes every occurrence of each of the given characters."""
    return F.translate(_col(c), chars, "")


def parse_number(c: ColumnLike) -> Column:
    """Reads text as a double; text that is not a plain decimal number gives NULL, never an error."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(DoubleType()))


def parse_decimal_comma(c: ColumnLike) -> Column:
    """``0,912`` becomes 0.912; text that is not a number (such as ``..``) becomes NULL."""
    return parse_number(F.translate(_col(c), ",", "."))


def parse_thousands(c: ColumnLike) -> Column:
    """``12,345`` becomes 12345; text that is not a number (such as ``n/a``) becomes NULL."""
    return parse_number(F.translate(_col(c), ",", ""))


def parse_currency(c: ColumnLike, symbol: str = "$") -> Column:
    """Removes the currency symbol only, so ``$15`` is 15 and ``$1,250`` is NULL."""
    return parse_number(F.translate(_col(c), symbol, ""))


def is_missing(c: ColumnLike, data_type=None) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def days_since(c: ColumnLike, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole days from the UTC calendar day of a timestamp (or a date) to ``as_of``.

    ``as_of`` defaults to the current date. The day of a timestamp is taken in UTC from its epoch
    value, so the result does not depend on the session time zone.
    """
    if as_of is None:
        ref = F.unix_date(F.current_date())
    elif isinstance(as_of, Column):
        ref = F.unix_date(as_of)
    else:
        ref = F.unix_date(F.lit(str(as_of)).cast("date"))
    col = _col(c)
    day = F.floor(F.unix_micros(col.cast("timestamp")) / F.lit(86_400_000_000))
    return (ref - day).cast("int")


def round_half_up(c: ColumnLike, digits: int = 2) -> Column:
    """Rounds half away from zero (37.125 gives 37.13).

    Exact for decimal input; a double is first turned into a decimal of enough digits so that the
    rounding is the decimal one.
    """
    col = _col(c)
    return F.round(col.cast("decimal(38,10)"), digits).cast("double")


def band(c: ColumnLike, bands: Sequence[tuple[float, float, str]], default: str) -> Column:
    """Names the first inclusive range ``lo <= c <= hi`` that holds the value, else ``default``.

    NULL falls in no range and so gets the default.
    """
    col = _col(c)
    expr = None
    for lo, hi, name in bands:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def map_values(c: ColumnLike, mapping: Mapping[str, object], lower: bool = True, strict: bool = True) -> Column:
    """Looks text up in a literal map (lower-cased first); unmapped text raises when ``strict``."""
    col = _col(c)
    key = F.lower(col) if lower else col
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    if not strict:
        return found
    return F.when(key.isNull(), F.lit(None)).when(found.isNull(), F.raise_error(F.concat(F.lit("unmapped value: "), key))).otherwise(found)


def composite_label(*cols: ColumnLike, sep: str = " ", missing: str = "NA") -> Column:
    """Joins values with a separator, printing a missing value as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(missing)) for c in cols])


def scaled_sum(c: ColumnLike, scale: int = 0) -> Column:
    """Exact sum of ``c · 10^scale`` as a decimal integer (values must have at most ``scale`` decimals)."""
    return F.sum(F.round(_col(c).cast("decimal(38,10)") * F.lit(10 ** scale)).cast("decimal(38,0)"))


def half_up_mean(sum_col: str, count_col: str, digits: int = 2, scale: int = 0) -> Column:
    """Mean rounded half away from zero from an exact scaled sum and a count, with integer division only.

    ``sum_col`` holds ``scaled_sum(x, scale)``; NULL when the count is 0.
    """
    unit = 10 ** scale
    num = f"(2 * abs({sum_col}) * {10 ** digits} + {count_col} * {unit})"
    den = f"(2 * {count_col} * {unit})"
    expr = f"CASE WHEN {count_col} > 0 THEN sign({sum_col}) * ({num} div {den}) / {10 ** digits} END"
    return F.expr(expr).cast("double")
