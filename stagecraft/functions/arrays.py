"""Array and nested-field expressions, working on the real array (never on its text form)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def array_text(c, sep: str = ", ") -> Column:
    """Join the non-NULL elements in array order; an empty array gives ``''``, NULL gives NULL."""
    return F.array_join(_col(c).cast("array<string>"), sep)


def first_element(c) -> Column:
    """The first element by position; NULL for an empty or NULL array."""
    return F.get(_col(c), 0)


def pluck(c, *path: str) -> Column:
    """Take one nested field from every element of an array of structs.

    The result has one element per input element (NULL where a struct on the path is NULL),
    so the row count and array length never change. Field access on an array of structs
    is a generated-code expression, where ``transform`` with a lambda would make the whole
    projection fall back to interpreted evaluation.
    """
    x = _col(c)
    for name in path:
        x = x.getField(name)
    return x


def spread(c, n: int = 3) -> list[Column]:
    """The first ``n`` elements of an array as separate columns (NULL where missing)."""
    arr = _col(c)
    return [F.get(arr, i) for i in range(n)]


def bracketed_text(c, null_text: str = "null") -> Column:
    """Render an array as ``[a, b, null]``: elements joined by ``', '`` inside brackets."""
    return F.concat(F.lit("["), F.array_join(_col(c).cast("array<string>"), ", ", null_text), F.lit("]"))
