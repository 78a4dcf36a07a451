"""Column expressions for text fields: trimming, blanks and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a raw field is trimmed of: every code point from U+0000 to U+0020
# (control characters and the space), the set Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# White space stripped before number text is parsed: space, tab, line feed,
# carriage return, form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\v"

# A plain decimal number: optional sign, digits with at most one decimal point
# (at least one digit), optional exponent.  Or an infinity spelled inf or
# infinity in any case, with an optional sign.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"

# An integer literal: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters U+0000 to U+0020 (tabs, spaces, controls).

    Spark's ``trim`` removes spaces only; raw district fields carry tabs too.
    Other characters (no-break space, accents, letter case) are kept.
    """
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing ASCII white space."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def blank_to_zero(c: Column | str) -> Column:
    """Replace an empty string with ``"0"``; anything else passes through."""
    c = _col(c)
    return F.when(c == "", F.lit("0")).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    """Make the exactly empty string missing; white space and other text stay."""
    return F.nullif(_col(c), F.lit(""))


def strip_trailing_commas(c: Column | str) -> Column:
    """Remove every comma at the very end of the text."""
    return F.regexp_replace(_col(c), r",+\z", "")


def is_number_text(c: Column | str) -> Column:
    """True when the text, trimmed of white space, is a plain decimal number or an infinity."""
    t = trim_whitespace(c)
    return t.rlike(DECIMAL_NUMBER_PATTERN) | t.rlike(INFINITY_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Read number text as a double; anything that is not a plain number is null.

    ``try_cast`` alone would accept Java forms such as ``1d``, ``1f`` and
    ``NaN``; the pattern guard rejects them, and also rejects thousands
    separators, units, hexadecimal and the empty string.
    """
    t = trim_whitespace(c)
    return F.when(is_number_text(c), t.try_cast("double"))

