"""Column expressions used by the cleansing and reporting jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that names a day: four-digit year, two-digit month, two-digit day.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Integer text: white space, an optional minus sign and ASCII digits, white space.
INTEGER_TEXT_PATTERN = r"^\s*(-?[0-9]+)\s*$"
# Number text: sign, digits, fraction and exponent, with white space around.
NUMBER_TEXT_PATTERN = r"^\s*([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\s*$"

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: str | Column) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` and names a real day, else NULL."""
    t = col_(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    return F.when(t.rlike(DAY_TEXT_PATTERN), F.to_date(parsed)).otherwise(F.lit(None).cast("date"))


def midnight_utc(day: str | Column) -> Column:
    """TIMESTAMP of 00:00 UTC on a DATE, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_(day)).cast("long") * F.lit(86400))


def parse_day_timestamp(text: str | Column) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` day text; NULL for any other text."""
    return midnight_utc(parse_day(text))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar DATE of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(day: str | Column) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(col_(day), "month")


def trim_space(text: str | Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(col_(text), r"^\s+|\s+$", "")


def strict_int(text: str | Column, kind: str = "int") -> Column:
    """An integer of this type for text that is, after trimming, an optional minus and digits in its range."""
    digits = F.regexp_extract(col_(text), INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(kind)).otherwise(F.lit(None).cast(kind))


def whole_number(text: str | Column) -> Column:
    """An INT for number text of any notation whose value is whole and in range, else NULL; ``3.0`` is 3, ``1e2`` is 100.

    Works on the digits, so no value is rounded to a whole one.
    """
    sign, whole, fraction, exponent = (F.regexp_extract(col_(text), NUMBER_TEXT_PATTERN, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    without_zeros = F.regexp_replace(digits, "0+$", "")
    significant = F.regexp_replace(without_zeros, "^0+", "")
    # Zeros to add to the significant digits; below none, the value has a fraction.
    zeros = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")).cast("long") - F.length(fraction) + F.length(digits) - F.length(without_zeros)
    value = F.concat(F.when(sign == "-", "-").otherwise(""), significant, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("int")
    return F.when(whole == "", None).when(significant == "", 0).when(zeros.between(0, 9), value)


def email_domain(email: str | Column) -> Column:
    """Text between the first '@' and the next '@' (or the end); NULL without '@'."""
    return F.get(F.split(col_(email), "@"), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def normalized_domain(email: str | Column) -> Column:
    """Domain of a trimmed, lower-cased e-mail; NULL when missing or empty."""
    d = email_domain(F.lower(trim_space(email)))
    return F.when(d != "", d)


def is_blank(text: str | Column) -> Column:
    """TRUE for empty text or text of only spaces, tabs and line breaks."""
    return col_(text).rlike(r"^[ \t\n\r]*$")


def email_issue(email: str | Column) -> Column:
    """First problem of an e-mail address, checked in a fixed order, or 'ok'."""
    e = col_(email)
    trimmed = trim_space(e)
    parts = F.size(F.split(e, "@", -1))
    local = F.get(F.split(e, "@", -1), 0)
    domain = F.get(F.split(e, "@", -1), 1)
    return (
        F.when(e.isNull(), "null")
        .when(trimmed == "", "empty")
        .when(trimmed != e, "padded")
        .when(~e.contains("@"), "no_at")
        .when(parts > 2, "many_at")
        .when(local == "", "empty_local")
        .when(domain == "", "empty_domain")
        .when(e != F.lower(e), "upper_case")
        .otherwise("ok")
    )


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """TRUE when any pair of columns differs, NULLs being equal to each other."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out
