"""Text, number and date column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters treated as surrounding white space when normalising codes.
WHITESPACE = " \t\r\n"


def normalize_code(c: Column) -> Column:
    """Upper-case and strip surrounding spaces and tabs; inner text is kept."""
    return F.upper(F.btrim(c, F.lit(WHITESPACE)))


def fold_case(c: Column) -> Column:
    """Lower-case, for case-insensitive ordering."""
    return F.lower(c)


def label(a: Column, b: Column) -> Column:
    """Join two values with a space; null when either side is null."""
    return F.concat(a, F.lit(" "), b)


def as_text(c: Column) -> Column:
    """Plain decimal text of a value."""
    return c.cast("string")


def text_length(c: Column) -> Column:
    """Length in characters (code points)."""
    return F.char_length(c)


def text_to_decimal(c: Column) -> Column:
    """Trimmed text read as an exact decimal; anything that is not a number is null.

    A decimal parse rejects ``NaN`` and infinities as well as empty text,
    ``NA`` and letters, so one cast does all the checking.
    """
    return F.btrim(c.cast("string"), F.lit(WHITESPACE)).try_cast("decimal(38,10)")


def whole(d: Column) -> Column:
    """Integer of a number with a zero fraction in the int range, else null."""
    return F.when(F.floor(d) == d, d.try_cast("int"))


def to_number(c: Column) -> Column:
    """Read text as a decimal number (as a double); non-numbers are null.

    Surrounding white space is removed first.  Empty text, ``NA``, letters,
    ``NaN`` and infinities all give null.
    """
    return text_to_decimal(c).cast("double")


def to_whole_number(c: Column) -> Column:
    """Integer from number text by dropping a zero fraction (``'832.0'`` -> 832).

    Text with a non-zero fraction or outside the int range is null.
    """
    return whole(text_to_decimal(c))


def parse_us_date(c: Column) -> Column:
    """Month/day/year text to a date, padded or not; impossible dates are null.

    ``4/7/1961`` and ``04/07/1961`` are the same day; ``02/30/1977``,
    ``13/05/1984`` and empty text give null.
    """
    t = F.btrim(c, F.lit(WHITESPACE))
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "M/d/yyyy"))


def yes_no_boolean(c: Column) -> Column:
    """``Yes`` true and ``No`` false, ignoring case and surrounding space.

    Null and any other text give null; ``No`` is never true.
    """
    t = F.lower(F.btrim(c, F.lit(WHITESPACE)))
    return F.when(t == "yes", F.lit(True)).when(t == "no", F.lit(False))


def currency_label(c: Column) -> Column:
    """Dollar text with thousands separators and no cents, rounded half up; a minus sign stands first."""
    dollars = F.round(c, 0)
    return F.when(c.isNotNull(), F.concat(F.when(dollars < 0, "-$").otherwise("$"), F.format_number(F.abs(dollars), 0)))


def percent_label(c: Column, digits: int = 1) -> Column:
    """A share as percent text, for example ``36.7%``, rounded half up."""
    return F.when(c.isNotNull(), F.concat(F.format_number(F.round(c * 100, digits), digits), F.lit("%")))


def zip_label(c: Column) -> Column:
    """Postcode text with leading zeros up to five digits; longer codes stay whole."""
    code = c.cast("string")
    return F.lpad(code, F.greatest(F.length(code), F.lit(5)), F.lit("0"))
