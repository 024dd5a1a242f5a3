"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from coppice.functions.columns import quote

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({quote(timestamp_col)})"
    midnight_micros = f"{micros} - pmod({micros}, {_MICROS_PER_DAY})"
    return expr(f"date_from_unix_date(int(({midnight_micros}) div {_MICROS_PER_DAY}))")


def utc_week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its UTC week."""
    return trunc(utc_day(timestamp_col), "week")
