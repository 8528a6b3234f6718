"""Month parsing and calendar fields as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month text is accepted when its first seven characters read YYYY-MM.
MONTH_PREFIX = r"^[0-9]{4}-[0-9]{2}"


def parse_month(c: Column | str) -> Column:
    """First day of the month named by ``YYYY-MM`` or ``YYYY-MM-DD`` text; null otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(F.concat(F.substring(c, 1, 7), F.lit("-01")), "yyyy-MM-dd")
    return F.when(c.rlike(MONTH_PREFIX), parsed)


def file_month(source_file: Column | str) -> Column:
    """Month of the ``YYYY-MM/`` folder a source file sits in."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return parse_month(F.regexp_extract(c, r"^([0-9]{4}-[0-9]{2})/", 1))


def month_name(d: Column) -> Column:
    """Full English month name, unpadded ('January')."""
    return F.date_format(d, "MMMM")


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(d)


def category_flag(c: Column | str, value: str = "burglary") -> Column:
    """1 when the lower-cased text equals ``value`` (no trimming), else 0; null gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((F.lower(c) == F.lit(value)).cast("long"), F.lit(0).cast("long"))
