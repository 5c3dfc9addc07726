"""Text cleaning and parsing as native Column expressions.

Every parser validates its input with an anchored pattern before casting, so a value
either parses exactly or becomes NULL (``on_error="null"``) or fails the job
(``on_error="raise"``). Everything stays inside whole-stage code generation: no UDFs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction (or a bare fraction).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number with an optional sign.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A whole number followed by a point and zeros only, as in "120.0" or "100.00".
FLOAT_WRITTEN_COUNT = r"^([+-]?[0-9]+)(\.0+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guard(valid: Column, value: Column, raw: Column, on_error: str, what: str) -> Column:
    """Return ``value`` where ``valid``; otherwise NULL, or fail the task when raising."""
    if on_error == "null":
        return F.when(valid, value)
    if on_error == "raise":
        failure = F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw))
        return F.when(raw.isNull() | valid, value).otherwise(failure)
    raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")


# White space removed around values: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(c) -> Column:
    """Remove white space (space, tab, line breaks) at both ends of a string."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for NULL or a string that is empty after removing surrounding white space."""
    c = _col(c)
    return c.isNull() | (strip_space(c) == "")


def parse_decimal(c, precision: int = 18, scale: int = 4, thousands: str | None = None,
                  on_error: str = "null") -> Column:
    """Parse a number written with a decimal comma (``4,1234``) or point (``4.1234``).

    Every comma becomes a point, surrounding white space is ignored, and the result must be
    a plain decimal, rounded half-up to ``scale`` places. ``1.234,56`` has two points after
    the swap and is rejected unless ``thousands="."`` is given, which drops every point
    before the swap (and so also reads ``12.5`` as 125).
    """
    raw = _col(c)
    text = strip_space(raw)
    if thousands is not None:
        text = F.translate(text, thousands, "")
    text = F.translate(text, ",", ".")
    dtype = f"decimal({precision},{scale})"
    value = text.try_cast(dtype)
    valid = text.rlike(PLAIN_DECIMAL) & value.isNotNull()
    return _guard(valid, value, raw, on_error, "decimal")


def parse_whole(c, dtype: str = "bigint", trim: bool = True, on_error: str = "null") -> Column:
    """Parse a whole number (``17000001260``); fractions, exponents and blanks are rejected."""
    raw = _col(c)
    text = strip_space(raw) if trim else raw
    value = text.try_cast(dtype)
    valid = text.rlike(WHOLE_NUMBER) & value.isNotNull()
    return _guard(valid, value, raw, on_error, dtype)


def parse_count(c, on_error: str = "null") -> Column:
    """Parse a count written as a float, dropping a final fraction made only of zeros.

    ``120.0``, ``120.00`` and ``120`` give 120; ``10.05``, blanks and other text give NULL.
    """
    raw = _col(c)
    whole = F.regexp_extract(raw, FLOAT_WRITTEN_COUNT, 1)
    value = whole.try_cast("bigint")
    valid = raw.rlike(FLOAT_WRITTEN_COUNT) & value.isNotNull()
    return _guard(valid, value, raw, on_error, "count")


def strip_chars(c, chars: str = "[]") -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def split_item(c, n: int, sep: str = ",") -> Column:
    """The ``n``-th piece (from 0) of ``c`` split on the literal ``sep``; NULL when absent."""
    return F.get(F.split(_col(c), re.escape(sep), -1), n)


def zero_pad(c, width: int = 2) -> Column:
    """Left-pad with zeros up to ``width``; longer values are kept whole (``lpad`` would cut)."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def char_length(c) -> Column:
    """Length in Unicode code points, counting leading and trailing spaces."""
    return F.char_length(_col(c))
