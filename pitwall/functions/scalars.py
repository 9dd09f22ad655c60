"""Column expressions that clean feed values and format labels.

Every function takes and returns a :class:`~pyspark.sql.Column`, so the work stays inside the
JVM and whole-stage code generation. They are safe under ANSI mode: unreadable input becomes
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.schemas import POINTS, SECONDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds(c: str | Column) -> Column:
    """Double seconds to ``decimal(9,3)``; NULL when null, NaN, zero or out of range.

    The feed writes NaN for many missing numbers, so every numeric rule treats NaN as NULL.
    """
    c = _col(c)
    return F.when(~F.isnan(c) & (c != 0), c.try_cast(SECONDS))


def whole_number(c: str | Column, zero_is_null: bool = True) -> Column:
    """Double to int; NULL when null or NaN and, when ``zero_is_null``, when zero."""
    c = _col(c)
    keep = ~F.isnan(c)
    if zero_is_null:
        keep = keep & (c != 0)
    return F.when(keep, c.try_cast("int"))


def points(c: str | Column) -> Column:
    """Championship points with two decimals; NULL when null or NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast(POINTS))


def number_text(c: str | Column) -> Column:
    """Text such as ``' 7 '`` or ``'7.0'`` read as a whole number; NULL, empty or unreadable gives 0."""
    v = F.trim(_col(c)).try_cast("double")
    return F.coalesce(F.when(~F.isnan(v), v.try_cast("int")), F.lit(0))


def team_key(name: str | Column) -> Column:
    """Team key: spaces to underscores, upper case, first 10 characters; NULL or empty gives NULL."""
    n = _col(name)
    return F.when(n != "", F.substring(F.upper(F.replace(n, F.lit(" "), F.lit("_"))), 1, 10))


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included (``trim`` keeps them)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


# Canonical compounds, in the order their names are searched for in a raw compound text; the
# second value is the stored name.
COMPOUND_RULES = [
    ("SOFT", "SOFT"),
    ("MEDIUM", "MEDIUM"),
    ("HARD", "HARD"),
    ("INTER", "INTERMEDIATE"),
    ("WET", "WET"),
]


def normalize_compound(raw: str | Column) -> Column:
    """Canonical compound name of a raw compound text.

    NULL or empty gives NULL. Otherwise the text is stripped and upper-cased, and the first
    canonical name it contains wins; failing all, its first 10 characters are kept.
    """
    r = _col(raw)
    s = F.upper(strip_space(r))
    out = F.substring(s, 1, 10)
    for needle, name in reversed(COMPOUND_RULES):
        out = F.when(s.contains(needle), F.lit(name)).otherwise(out)
    return F.when(r.isNotNull() & (r != ""), out)


# Chart colour of each canonical compound; anything else is drawn gray.
COMPOUND_COLORS = {
    "SOFT": "red",
    "MEDIUM": "yellow",
    "HARD": "white",
    "INTERMEDIATE": "green",
    "WET": "blue",
}


def compound_color(c: str | Column) -> Column:
    c = _col(c)
    out = F.lit("gray")
    for name, color in COMPOUND_COLORS.items():
        out = F.when(c == name, F.lit(color)).otherwise(out)
    return out


def none_text(c: str | Column) -> Column:
    """The text, or ``None`` for NULL, as a Python format string would print it."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def name_label(driver_name: str | Column, compound: str | Column) -> Column:
    """``driver - compound`` label shown on charts and highlight rows."""
    return F.concat(none_text(driver_name), F.lit(" - "), none_text(compound))


def iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date; NULL for another format or an impossible calendar day."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def lap_ms(c: str | Column) -> Column:
    """Lap time in ``decimal(9,3)`` seconds as whole milliseconds (exact)."""
    return (_col(c) * 1000).cast("bigint")


def mean_seconds_from_ms(ms_sum: Column, n: Column) -> Column:
    """Mean seconds from an exact millisecond sum and a count; NULL when there are no values.

    Summing exact integers keeps the mean independent of summation order.
    """
    return F.when(n > 0, ms_sum.cast("double") / (n * 1000))


def stddev_seconds_from_ms(ms_sum: Column, ms_sq_sum: Column, n: Column) -> Column:
    """Sample standard deviation in seconds from exact millisecond power sums; NULL below 2."""
    num = n.cast("decimal(38,0)") * ms_sq_sum - ms_sum.cast("decimal(38,0)") * ms_sum
    var_ms = num.cast("double") / (n.cast("double") * (n - 1))
    return F.when(n > 1, F.sqrt(F.greatest(var_ms, F.lit(0.0))) / 1000)
