"""Date expressions shared by the series, calendar and ingest operators.

All are JVM-side column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates on or before this value are the source systems' "no date" sentinel.
SENTINEL_DATE = "1900-01-01"
# Open-ended interval end used by holding intervals.
OPEN_END_DATE = "9999-12-31"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def friday_label(d: str | Column) -> Column:
    """Friday of the Monday-to-Sunday week holding ``d``.

    ``weekday`` is 0 for Monday, so Saturday and Sunday map back to the
    Friday before them.
    """
    d = col_(d)
    return F.date_add(d, F.lit(4) - F.weekday(d))


def sunday_weekday(d: str | Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(col_(d)) - 1


def sunday_week_number(d: str | Column) -> Column:
    """Sunday-first week of the year, 0-53; days before the first Sunday are week 0."""
    d = col_(d)
    return F.floor((F.dayofyear(d) + 6 - sunday_weekday(d)) / 7).cast("int")


def iso_week_key(d: str | Column) -> Column:
    """ISO week-numbering year and two-digit ISO week, e.g. ``2020-53``."""
    d = col_(d)
    return F.format_string("%04d-%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def sentinel_to_null(d: str | Column, inclusive: bool = True) -> Column:
    """Null for sentinel dates (on or before 1900-01-01, or strictly before with ``inclusive=False``)."""
    d = col_(d)
    limit = F.lit(SENTINEL_DATE).cast("date")
    bad = (d <= limit) if inclusive else (d < limit)
    return F.when(bad, F.lit(None).cast("date")).otherwise(d)


def iso_text(d: str | Column) -> Column:
    return F.date_format(col_(d), "yyyy-MM-dd")


def parse_date_text(text: str | Column) -> Column:
    """Parse year, month and day written with any non-digit separators or none.

    Accepts ``2016/7/15``, ``2016-07-15``, ``2016.07.15``, ``20160715`` and an
    integer ``20160715``; anything that is not a valid calendar date gives null.
    """
    t = F.trim(col_(text).cast("string"))
    separated = F.regexp_extract(t, r"^(\d{4})\D+(\d{1,2})\D+(\d{1,2})(\D.*)?$", 0) != ""
    y = F.when(separated, F.regexp_extract(t, r"^(\d{4})\D+(\d{1,2})\D+(\d{1,2})", 1)) \
        .otherwise(F.regexp_extract(t, r"^(\d{4})(\d{2})(\d{2})$", 1))
    m = F.when(separated, F.regexp_extract(t, r"^(\d{4})\D+(\d{1,2})\D+(\d{1,2})", 2)) \
        .otherwise(F.regexp_extract(t, r"^(\d{4})(\d{2})(\d{2})$", 2))
    dd = F.when(separated, F.regexp_extract(t, r"^(\d{4})\D+(\d{1,2})\D+(\d{1,2})", 3)) \
        .otherwise(F.regexp_extract(t, r"^(\d{4})(\d{2})(\d{2})$", 3))
    ok = (y != "") & (m != "") & (dd != "")
    return F.when(ok, F.try_to_date(F.concat_ws("-", y, m, dd), "yyyy-M-d"))
