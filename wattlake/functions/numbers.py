"""Reading numbers from text cells and message fields.

Spark's string-to-double cast accepts Java literal suffixes such as `1d` and `2f`,
so numeric text is recognised with an explicit pattern first: an optional sign,
digits with an optional fraction (or a bare fraction) and an optional exponent.
Integers are truncated toward zero on the text itself, whatever its number of
digits: `3.7` and `3.99999999999` give 3, `-3.7` gives -3 and `1.2e3` gives 1200.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings that a double cast accepts; numeric, but not storable.
NON_FINITE_PATTERN = r"^[+-]?(nan|inf|infinity)$"

# Cells that mean "no value" in exported CSV files, compared case-insensitively.
MISSING_MARKERS = ["", "nan", "n/a", "na", "null"]


def is_decimal_text(text: Column) -> Column:
    return F.trim(text).rlike(DECIMAL_PATTERN)


def is_non_finite_text(text: Column) -> Column:
    return F.lower(F.trim(text)).rlike(NON_FINITE_PATTERN)


def _point_moved(number: Column) -> Column:
    """The whole part of decimal text with an exponent; null if it has very many digits."""

    def parts(x: Column) -> Column:
        sign, whole, fraction, exponent = (F.regexp_extract(x, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE](.*)$", i) for i in range(1, 5))
        # An exponent beyond the range of INT moves the point out of any text.
        shift = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -(1 << 30)).otherwise(1 << 30))
        return F.struct(sign.alias("sign"), F.concat(whole, fraction).alias("digits"), (F.length(whole) + shift).alias("point"))

    def cut(p: Column) -> Column:
        nothing = (p["point"] <= 0) | p["digits"].rlike("^0*$")
        padded = F.rpad(F.substring(p["digits"], F.lit(1), p["point"]), p["point"], F.lit("0"))
        return F.when(nothing, "0").when(p["point"] <= F.length(p["digits"]) + 38, F.concat(p["sign"], padded))

    # An array of one element holds a value for use in several places.
    return F.transform(F.transform(F.array(number), parts), cut)[0]


def truncated_long(text: Column) -> Column:
    """Decimal text truncated toward zero as BIGINT; null if too large.

    A fraction is cut from the text, so it is never rounded up, however long.  An exponent
    moves the point within the digits first.
    """
    number = F.trim(text)
    whole_digit = F.regexp_replace(number, r"^([+-]?)(?=\.)", "$10")  # `.5` is `0.5`
    cut = F.when(number.rlike("^[+-]?[0-9.]+[eE]"), _point_moved(number)).otherwise(F.regexp_replace(whole_digit, r"\.[0-9]*$", ""))
    return cut.try_cast("decimal(38,0)").try_cast("long")


def text_double(text: Column) -> Column:
    """Decimal or non-finite text as DOUBLE (`1e400` reads as infinity)."""
    return F.trim(text).try_cast("double")


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_missing_cell(text: Column) -> Column:
    return text.isNull() | F.lower(F.trim(text)).isin(MISSING_MARKERS)
