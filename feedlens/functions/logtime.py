"""Reading the local time and zone offset written in a log line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/Mon/year:hour:minutes:seconds, one space, zone offset (+hhmm or -hhmm).
LOG_TIME_SHAPE = r"^\d{1,2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{2}:\d{2} [+\-]\d{4}$"
LOG_TIME_FORMAT = "d/MMM/yyyy:H:mm:ss Z"


def log_time_utc(date_time: Column) -> Column:
    """The UTC instant of a log time such as ``14/May/2026:9:05:00 -0800``.

    One- or two-digit day and hour, month names in any case. Text of another shape, or an
    impossible date or time, gives null.
    """
    month_fixed = F.concat(
        F.regexp_extract(date_time, r"^(\d{1,2}/)", 1),
        F.initcap(F.regexp_extract(date_time, r"^\d{1,2}/([A-Za-z]{3})", 1)),
        F.regexp_extract(date_time, r"^\d{1,2}/[A-Za-z]{3}(/.*)$", 1),
    )
    return F.when(
        date_time.rlike(LOG_TIME_SHAPE),
        F.try_to_timestamp(month_fixed, F.lit(LOG_TIME_FORMAT)),
    )
