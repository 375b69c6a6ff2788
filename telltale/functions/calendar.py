"""UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``"week"`` (Monday) or ``"month"``."""
    utc_date = date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
    return trunc(utc_date, period)
