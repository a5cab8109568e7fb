"""Column expressions shared by the analytics.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A place is "classified" when position_text is nothing but ASCII digits.
# \z (not $) so that a trailing line break does not sneak through.
CLASSIFIED_PATTERN = r"^[0-9]+\z"

# The dashboard counts an entry as finished when its status contains one of
# these texts, ignoring case; everything else, NULL included, is a DNF.
FINISHED_TEXTS = ("finished", "x lap")

UNKNOWN_DRIVER = "Unknown Driver"
UNKNOWN_TEAM = "Unknown Team"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_classified(position_text: str | Column = "position_text") -> Column:
    """True when the place text is all ASCII digits; NULL text is not classified."""
    return F.coalesce(col_of(position_text).rlike(CLASSIFIED_PATTERN), F.lit(False))


def is_finished(status: str | Column = "status", texts=FINISHED_TEXTS) -> Column:
    """The dashboard's finishing rule: status contains a finishing text, any case."""
    low = F.lower(col_of(status))
    hit = F.lit(False)
    for t in texts:
        hit = hit | low.contains(t.lower())
    return F.coalesce(hit, F.lit(False))


def count_if(predicate: Column) -> Column:
    """Rows for which ``predicate`` is true; 0 (not NULL) for an empty group."""
    return F.count(F.when(predicate, F.lit(1)))


def full_name(forename: str | Column = "forename", surname: str | Column = "surname") -> Column:
    """'<forename> <surname>', NULL when either part is NULL (then the caller fills)."""
    return F.concat(col_of(forename), F.lit(" "), col_of(surname))


def driver_label(forename="forename", surname="surname") -> Column:
    """Display name of a driver as the dashboard shows it; namesakes share it."""
    return F.coalesce(full_name(forename, surname), F.lit(UNKNOWN_DRIVER))


def team_label(name: str | Column = "name") -> Column:
    return F.coalesce(col_of(name), F.lit(UNKNOWN_TEAM))


def race_key(season: str | Column, round_: str | Column) -> Column:
    """Synthetic race key of a feed: season * 100 + round."""
    return col_of(season) * 100 + col_of(round_)


def result_key(season: str | Column, round_: str | Column, position: str | Column) -> Column:
    """Synthetic result key '<season>_<round>_<position>' from the raw strings."""
    return F.concat_ws("_", col_of(season), col_of(round_), col_of(position))


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double")) * 100.0


def coerce_numeric(value: str | Column) -> Column:
    """To double; text that is not a number and NaN both become NULL."""
    as_double = col_of(value).try_cast("double")
    return F.nanvl(as_double, F.lit(None).cast("double"))


def points_or_zero(points: str | Column = "points") -> Column:
    """The dashboard's points: a number, with NULL, NaN and junk counted as 0."""
    return F.coalesce(coerce_numeric(points), F.lit(0.0))


def round_half_even(value: str | Column, digits: int) -> Column:
    """Round for display: half to even on the shortest decimal form of the double.

    Going through the decimal text of the double (not its binary value) makes
    0.35 round to 0.4 and 12.25 to 12.2, as a reader of the printed number expects.
    """
    as_text = col_of(value).cast("string")
    return F.bround(as_text.cast("decimal(38,18)"), digits).cast("double")


def strict_int(raw: str | Column, field: str) -> Column:
    """Cast a payload string to int; text that is not an integer fails the job."""
    raw = col_of(raw)
    parsed = raw.try_cast("int")
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"field {field} is not an integer: "), raw))).otherwise(parsed)


def strict_double(raw: str | Column, field: str) -> Column:
    raw = col_of(raw)
    parsed = raw.try_cast("double")
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"field {field} is not a number: "), raw))).otherwise(parsed)


def strict_date(raw: str | Column, field: str) -> Column:
    raw = col_of(raw)
    parsed = F.try_to_date(raw, "yyyy-MM-dd")
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"field {field} is not a date: "), raw))).otherwise(parsed)


def require(value: Column, message: str) -> Column:
    """Pass ``value`` through, failing the job when it is NULL."""
    return F.when(value.isNull(), F.raise_error(F.lit(message))).otherwise(value)
