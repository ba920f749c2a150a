"""Date and TIMESTAMP_NTZ expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DOTTED_DATE = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
_SLASHED_DATE = r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z"


def parse_iso_date(text: ColumnLike) -> Column:
    """Strictly parse a yyyy-MM-dd date, returning null if invalid. A plain cast is far more lenient."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_mixed_format_date(text: ColumnLike) -> Column:
    """Strictly parse a yyyy-MM-dd, dd.MM.yyyy or yyyy/MM/dd date, returning null if invalid."""
    normalized = F.regexp_replace(text, _DOTTED_DATE, "$3-$2-$1")
    return parse_iso_date(F.regexp_replace(normalized, _SLASHED_DATE, "$1-$2-$3"))


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def as_date(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnLike) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return F.trunc(as_date(timestamp), "week")


def month_start(timestamp: ColumnLike) -> Column:
    return F.trunc(as_date(timestamp), "month")


def month_index(timestamp: ColumnLike) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    return month_index(end) - month_index(start)


def calendar_weeks_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the week boundaries crossed: Sunday 23:00 to Monday 01:00 counts as one week."""
    return (F.datediff(week_start(end), week_start(start)) / 7).cast("int")


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Count elapsed 24-hour periods, rounded down: two hours later is 0 and one hour earlier is -1."""
    start_date = as_date(start)
    time_of_day = as_column(start) - start_date.cast("timestamp_ntz")
    return F.datediff(as_date(as_column(end) - time_of_day), start_date).cast("bigint")
