"""Parsing of the raw, text-typed rain and snow amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts that stand for no measurable amount: a trace, and a missing value.
NO_AMOUNT = ("T", "M")
NUMBER_LITERAL = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def measured_amount(name: str) -> Column:
    """Inches in column ``name``; 0 for a trace or a missing value, job failure for other text.

    Blanks around the text don't matter.
    """
    text = F.trim(F.col(name))
    return (
        F.when(text.isNull() | text.isin(*NO_AMOUNT), F.lit(0.0))
        .when(text.rlike(NUMBER_LITERAL), text.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not a number: '"), text, F.lit("'"))))
    )
