"""Time parsing and 12-hour batch keys as column expressions.

Posts carry their creation time as text such as ``Sun Mar 02 11:59:59 +0000
2025``.  The weekday is never checked (a pattern with ``EEE`` would reject
wrong weekdays), so the text is first matched against the shape of the format
and then parsed from the month on.  All keys are UTC; the jobs pin the session
time zone to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of 'EEE MMM dd HH:mm:ss Z yyyy': weekday, month, day, time, offset, year.
CREATED_AT_SHAPE = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}) ([+-]\d{4}) (\d{4})\z"

#: Key format of an hour or a batch: '20250302_11'.
KEY_FORMAT = "yyyyMMdd_HH"

TWELVE_HOURS = 12 * 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(created_at) -> Column:
    """The UTC instant of a creation-time string, honouring its offset; null if unparseable."""
    c = _col(created_at)
    shaped = c.rlike(CREATED_AT_SHAPE)
    body = F.concat_ws(" ", F.regexp_extract(c, CREATED_AT_SHAPE, 1),
                       F.regexp_extract(c, CREATED_AT_SHAPE, 2),
                       F.regexp_extract(c, CREATED_AT_SHAPE, 3))
    return F.when(shaped, F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss Z yyyy")))


def parse_wall_clock(created_at) -> Column:
    """The creation time as its written wall-clock reading, offset dropped.

    The live poller compares times this way: '10:00:00 +0100' counts as
    10:00:00.
    """
    c = _col(created_at)
    shaped = c.rlike(CREATED_AT_SHAPE)
    body = F.concat_ws(" ", F.regexp_extract(c, CREATED_AT_SHAPE, 1),
                       F.regexp_extract(c, CREATED_AT_SHAPE, 3))
    return F.when(shaped, F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss yyyy")))


def hour_key(ts) -> Column:
    """The key of a timestamp's own UTC hour, e.g. '20250302_11'."""
    return F.date_format(_col(ts), KEY_FORMAT)


def time_bucket(ts, begin: dt.datetime, width_seconds: int = TWELVE_HOURS) -> Column:
    """Start of the tumbling bucket [start, start + width) holding ts, anchored at begin.

    Also defined before begin: start = begin + floor((ts - begin) / width) * width.
    """
    b = int(_utc(begin).timestamp())
    secs = F.unix_seconds(_col(ts))
    k = F.floor((secs - F.lit(b)) / F.lit(width_seconds))
    return F.timestamp_seconds(F.lit(b) + k * F.lit(width_seconds))


def batch_key(ts, begin: dt.datetime, width_seconds: int = TWELVE_HOURS) -> Column:
    """The 'yyyyMMdd_HH' key of the bucket holding ts."""
    return hour_key(time_bucket(ts, begin, width_seconds))


def utc(text: str) -> dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _utc(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for a UTC datetime, independent of the session zone."""
    return F.timestamp_seconds(F.lit(int(_utc(value).timestamp())))
