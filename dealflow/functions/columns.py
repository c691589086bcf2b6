"""Reusable column expressions. Every function returns a JVM-side ``Column``."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_id(c: str | Column) -> Column:
    """Ids and categories: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def norm_lower(c: str | Column) -> Column:
    """Emails and units: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def normalize_text(c: str | Column, case: str | None = None) -> Column:
    """Trim, then upper- or lower-case when ``case`` says so."""
    if case == "upper":
        return norm_id(c)
    if case == "lower":
        return norm_lower(c)
    return F.trim(col(c))


def canonicalize(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map trimmed, upper-cased variants to one spelling; unknown values stay trimmed."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), norm_id(c)), F.trim(col(c)))


def canonical_division(c: str | Column) -> Column:
    return canonicalize(c, config.DIVISION_CANONICAL)


def parse_date(c: str | Column, fmt: str = config.DATE_FORMAT) -> Column:
    """Text to date in exactly ``yyyy-MM-dd``; anything else, impossible days included, is NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, fmt))


def to_int(c: str | Column) -> Column:
    """Integer from any numeric input, rounding half away from zero (``1.0`` gives 1)."""
    return F.round(col(c).cast("double")).cast("int")


def cast_with_default(c: str | Column, dtype: str, default) -> Column:
    base = to_int(c) if dtype == "int" else col(c).cast(dtype)
    return F.coalesce(base, F.lit(default).cast(dtype))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Floating division that is NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def fiscal_quarter_end(d: str | Column) -> Column:
    """1 in the last 14 days of March, June, September or December, else 0 (NULL too)."""
    d = col(d)
    hit = F.month(d).isin(3, 6, 9, 12) & (d >= F.date_sub(F.last_day(d), 13))
    return F.when(hit, 1).otherwise(0)


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the natural key; NULL stays NULL."""
    return F.md5(col(c).cast("string"))


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` of a date; NULL stays NULL."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def days_between(end: str | Column, start: str | Column) -> Column:
    return F.datediff(col(end), col(start))


def as_of_lit(as_of: _dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))


def probability_band(p: str | Column, high: float = config.BAND_HIGH,
                     medium: float = config.BAND_MEDIUM) -> Column:
    """HIGH at >= 0.70, MEDIUM at >= 0.40, else LOW; NULL and NaN stay NULL."""
    p = col(p)
    p = F.when(~F.isnan(p), p)
    return F.when(p >= high, "HIGH").when(p >= medium, "MEDIUM").when(p.isNotNull(), "LOW")


def model_version_number(v: str | Column) -> Column:
    """Numeric part of a version label such as ``v12``, for ordering."""
    return F.regexp_extract(col(v), r"([0-9]+)", 1).try_cast("long")


def code_of(c: str | Column, codes: Mapping[str, int]) -> Column:
    """Fixed integer code of an exact value, -1 when unknown or NULL."""
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(c)), F.lit(-1)).cast("int")
