"""Time parsing, 5 s bucket labels and plant wall-clock conversions.

All jobs run with the session zone set to UTC, so a ``timestamp`` column
holds UTC instants and a ``timestamp_ntz`` column cast to ``timestamp``
keeps its wall-clock digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosewise.settings import PLANT_TIME_ZONE, STEP_SEC

US = 1_000_000

# Accepted gateway time text: date, 'T' or space, time, optional fraction,
# optional UTC designator.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$"
#: Text of the accepted shape sorts by time.
EARLIEST_READABLE = "2000"

# Accepted request time forms, in order of preference.
REQUEST_FORMS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$", "yyyy/MM/dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}$", "yyyy.MM.dd HH:mm:ss"),
)
BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_feed_time(text: str | Column) -> Column:
    """Gateway time text to a UTC instant; NULL when unreadable or before 2000.

    The text must have the accepted shape; Spark's string-to-timestamp cast
    then reads it (the 'T' or space, the fraction and the UTC designator are
    all within what the cast accepts, and a text without designator is read
    in the session zone, UTC). Impossible dates give NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(FEED_TIME_PATTERN) & (t >= F.lit(EARLIEST_READABLE)), t.try_cast("timestamp"))


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp or timestamp_ntz column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def bucket_end_micros(us: Column, step_sec: int = STEP_SEC) -> Column:
    """Smallest multiple of the step at or after the time: right-closed buckets."""
    step = F.lit(step_sec * US)
    return us + F.pmod(-us, step)


def bucket_label(ts: str | Column, step_sec: int = STEP_SEC) -> Column:
    """Label T of the bucket (T - step, T] holding the instant."""
    return F.timestamp_micros(bucket_end_micros(micros(ts), step_sec))


def from_micros(us: Column, ntz: bool = False) -> Column:
    ts = F.timestamp_micros(us)
    return ts.cast("timestamp_ntz") if ntz else ts


def wall_to_utc(wall: str | Column, zone: str = PLANT_TIME_ZONE) -> Column:
    """Plant wall-clock time (timestamp_ntz) to the UTC instant."""
    c = F.col(wall) if isinstance(wall, str) else wall
    return F.to_utc_timestamp(c.cast("timestamp"), zone)


def utc_to_wall(ts: str | Column, zone: str = PLANT_TIME_ZONE) -> Column:
    """UTC instant to plant wall-clock time (timestamp_ntz)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(c, zone).cast("timestamp_ntz")


def format_seconds(ts: str | Column) -> Column:
    """Time as text to the second: YYYY-MM-DD HH:MM:SS."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def clean_request_text(run_date: str | Column, run_time: str | Column) -> Column:
    """Date and time typed by an operator, joined and with white space tidied."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    t = F.col(run_time) if isinstance(run_time, str) else run_time
    s = F.concat_ws(" ", d, t)
    s = F.regexp_replace(s, "[\u00a0\u2007\u202f]", " ")  # no-break spaces
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def parse_request_time(text: Column) -> Column:
    """Cleaned request text to a wall-clock timestamp_ntz; NULL when invalid.

    The first fitting form wins; a bare date means the last microsecond of
    that day; a bare clock time, junk or an impossible date is invalid.
    """
    out = F.lit(None).cast("timestamp")
    for pattern, fmt in reversed(REQUEST_FORMS):
        out = F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt))).otherwise(out)
    day = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    end_of_day = F.timestamp_micros(F.unix_micros(day) + F.lit(86_400 * US - 1))
    out = F.when(text.rlike(BARE_DATE), end_of_day).otherwise(out)
    return out.cast("timestamp_ntz")
