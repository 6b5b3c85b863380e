"""Calendar days of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp.

    ``to_date`` would use the session time zone; this counts whole days
    since the epoch from the instant itself, so every session agrees.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def last_day_start(df: DataFrame, ts: str) -> Column:
    """First instant of the UTC day of the latest ``ts``, as a literal.

    Comparing the timestamp itself with a literal lets the filter reach the
    file reader, which then skips the row groups of other days.  Null if
    there are no rows.
    """
    latest = df.agg(F.max(F.unix_micros(ts))).first()[0]
    start = None if latest is None else latest - latest % _MICROS_PER_DAY
    return F.timestamp_micros(F.lit(start).cast("bigint"))
