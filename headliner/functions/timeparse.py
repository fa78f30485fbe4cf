"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The click log's time text: month/day/year hour:minute:second AM|PM, with
# one- or two-digit month, day and hour.
US_TIME_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)\z"


def parse_us_time(text: Column) -> Column:
    """Parse ``M/D/YYYY h:mm:ss AM|PM`` as a UTC instant; anything else gives null."""
    parts = F.split(text, "[/: ]")  # month, day, year, hour, minute, second, half of the day

    def part(i: int) -> Column:
        return F.get(parts, F.lit(i)).try_cast("int")

    matched = F.regexp_like(text, F.lit(US_TIME_PATTERN))
    hour12 = part(3)
    hour = hour12 % 12 + F.when(F.get(parts, F.lit(6)) == "PM", 12).otherwise(0)
    ts = F.try_make_timestamp(part(2), part(0), part(1), hour, part(4), part(5).cast("decimal(8,6)"), F.lit("UTC"))
    valid = F.coalesce(matched, F.lit(False)) & (hour12 >= 1) & (hour12 <= 12) & (part(5) <= 59)
    return F.when(valid, ts)


def ntz_as_utc(col: Column) -> Column:
    """Read a zone-less timestamp as a UTC instant, whatever the session zone."""
    return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
                            F.date_part(F.lit("SECOND"), col), F.lit("UTC"))
