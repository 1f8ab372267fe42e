"""Reading numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faena.functions.text import utrim

# A plain decimal: optional sign, digits, optional dot and fraction digits.
# Decimal commas, 'nan', 'inf', exponents and empty text do not qualify.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_decimal(col: Column | str) -> Column:
    """Double of a trimmed plain-decimal text, else NULL (never an error)."""
    text = utrim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.cast("double"))


def must_be_decimal(col: Column | str, what: str = "value") -> Column:
    """Condition that holds for a plain-decimal text; any other text stops the job with an error.

    Filter by it: a filter runs even if no later step reads the column.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.coalesce(utrim(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False)), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"),
                               F.coalesce(c, F.lit("NULL")), F.lit("'"))).cast("boolean"))
