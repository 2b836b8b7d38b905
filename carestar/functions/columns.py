"""Column expressions used across dimensions, fact, reports and audits.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.sources.schemas import HOURS

UNKNOWN_KEY = -1

# The curated encounter types, matched exactly (case and spaces count).
ENCOUNTER_TYPES = ("Outpatient", "Inpatient", "ER")
INPATIENT = "Inpatient"
EMERGENCY = "ER"
DENIED = "Denied"


def ntz(value) -> Column:
    """A zone-less timestamp literal: the wall-clock value as written, never
    shifted by the Python process's or the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def c(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def date_key(col) -> Column:
    """yyyyMMdd as an integer; the time of day is dropped, no zone shift."""
    return F.date_format(c(col), "yyyyMMdd").cast("int")


def date_key_or_unknown(col) -> Column:
    """date_key with -1 for a missing date."""
    return F.coalesce(date_key(col), F.lit(UNKNOWN_KEY))


def full_name(first, last) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(c(first), F.lit(" "), c(last))


def month_start(ts) -> Column:
    """The first day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(c(ts)), "month")


def stay_hours(start, end) -> Column:
    """Exact hours from start to end, rounded half away from zero to 2 places."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})").cast("decimal(20,0)")
    return F.round(micros / F.lit(3600000000).cast("decimal(20,0)"), 2).cast(HOURS)


def completed_years(birth_date, at) -> Column:
    """Whole years from a birth date to a timestamp; a year completes on the
    birthday, and 29 February completes on 1 March in common years."""
    return F.expr(f"timestampdiff(YEAR, cast({birth_date} as timestamp_ntz), {at})").cast("smallint")


def whole_days(start, end) -> Column:
    """Whole days elapsed from start to end, any part day dropped."""
    return F.expr(f"timestampdiff(DAY, {start}, {end})").cast("int")


def is_payable(status) -> Column:
    """A claim counts unless its status is NULL or exactly 'Denied'."""
    return c(status).isNotNull() & (c(status) != F.lit(DENIED))


def is_type(col, name) -> Column:
    """Exact encounter-type match, never NULL for a non-null type."""
    return c(col) == F.lit(name)
