"""Period labels: day-first week labels and ``YYYY-MM`` month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faena.functions.text import utrim

# A week label is a day-first date: one or two digit day and month, four digit year.
WEEK_LABEL_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
WEEK_LABEL_FORMAT = "d/M/yyyy"
# A month label is a four digit year, a dash and a two digit month.
MONTH_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}$"
MONTH_LABEL_FORMAT = "yyyy-MM"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_week(col: Column | str) -> Column:
    """Date of a day-first week label; impossible dates and other text give NULL.

    Surrounding white space is ignored, so ``3/2/2025`` and `` 03/02/2025``
    give the same date; ``31/02/2024`` gives NULL.
    """
    text = utrim(_c(col))
    return F.when(text.rlike(WEEK_LABEL_PATTERN), F.try_to_date(text, WEEK_LABEL_FORMAT))


def parse_month(col: Column | str) -> Column:
    """First day of the month named by a trimmed ``YYYY-MM`` label, else NULL."""
    text = utrim(_c(col))
    return F.when(text.rlike(MONTH_LABEL_PATTERN), F.try_to_date(text, MONTH_LABEL_FORMAT))


def month_of(col: Column | str) -> Column:
    """First day of the month holding a date."""
    return F.trunc(_c(col), "month")


def month_label(col: Column | str) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(_c(col), "yyyy-MM")


def is_monday(col: Column | str) -> Column:
    """Whether a date falls on a Monday (NULL for a NULL date)."""
    return F.dayofweek(_c(col)) == F.lit(2)
