"""Column expressions for dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, when


def parse_compact_date(name: str = "date") -> Column:
    """Parse a yyyyMMdd column as a date, returning null unless it is a valid date of exactly eight digits."""
    date_str = col(name)
    iso_date = concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return when(date_str.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def time_slot(name: str, minutes: int) -> Column:
    """Floor a TIMESTAMP_NTZ column to a fixed interval of `minutes`, regardless of the session time zone."""
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    interval = f"INTERVAL '{minutes}' MINUTE"
    return expr(f"{origin} + {interval} * ((`{name}` - {origin}) DIV {interval})")
