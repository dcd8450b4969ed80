"""Parsing of the raw, text-typed temperature field.

Stations send every measurement as text. ``M`` (exactly that, case and
blanks matter) or an empty field means "missing"; anything else must be a
plain integer literal: an optional minus sign followed by digits, with no
blanks, plus sign or decimal point. A value that is neither is a data
error and fails the job instead of being skipped or silently coerced
(Spark's own string-to-int cast would trim blanks, which is too lenient).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token stations use for a missing measurement.
MISSING_TOKEN = "M"

# Whole-string integer literal; \A and \z anchor at the true ends of the
# text, so a trailing newline does not slip through as it would with $.
INTEGER_LITERAL = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True where the measurement is null or exactly ``M``."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TOKEN))


def is_integer_text(c: Column | str) -> Column:
    """True where the text is an integer literal (null stays null)."""
    return _col(c).rlike(INTEGER_LITERAL)


def checked_integer_text(c: Column | str, what: str = "tavg") -> Column:
    """Return the text unchanged, failing the job if it is not an integer literal."""
    c = _col(c)
    return F.when(is_integer_text(c), c).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), c, F.lit("'")))
    )


def usable_temperature(c: Column | str, what: str = "tavg") -> Column:
    """Integer temperature, null where missing, job failure where malformed."""
    c = _col(c)
    return (
        F.when(is_missing_text(c), F.lit(None).cast("int"))
        .when(is_integer_text(c), c.cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), c, F.lit("'")))
        )
    )
