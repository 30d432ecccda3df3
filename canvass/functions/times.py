"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
DAY_US = 24 * 60 * MINUTE_US


def get_period_index(micros: str, length_us: int) -> Column:
    """Return the index, counted from the Unix epoch, of the period containing `micros`."""
    return F.expr(f"(({micros}) - pmod({micros}, {length_us})) DIV {length_us}")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        get_period_index(f"unix_micros({timestamp})", DAY_US).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of `day` in UTC."""
    return F.lit(datetime.combine(day, time(tzinfo=UTC)))
