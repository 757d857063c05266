"""Time handling. Event times are UTC wall-clock values kept as ``timestamp_ntz``.

Everything here is independent of ``spark.sql.session.timeZone``: ``to_date`` and
``trunc`` on a ``timestamp_ntz``/``date`` and ``convert_timezone`` never consult it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ts(text) -> Column:
    """Parse UTC text ``YYYY-MM-DD HH:MM:SS[.ffffff]`` to ``timestamp_ntz``; NULL if unparsable."""
    return _col(text).try_cast("timestamp_ntz")


# Strict shape of an event time: date, time, optional fraction of up to nine digits.
STRICT_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def strict_utc_ts(text) -> Column:
    """Like :func:`utc_ts` but NULL unless the text has exactly the documented shape."""
    c = _col(text)
    return F.when(c.rlike(STRICT_UTC_PATTERN), utc_ts(c))


def local_time(ts, timezone) -> Column:
    """UTC ``timestamp_ntz`` to wall-clock time in an IANA zone (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), _col(timezone), _col(ts))


def day_of(ts) -> Column:
    """UTC calendar day of a ``timestamp_ntz``."""
    return F.to_date(_col(ts))


def month_start(ts) -> Column:
    """First day of the UTC month, as ``date``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts) -> Column:
    """Monday starting the UTC week, as ``date``."""
    return F.trunc(F.to_date(_col(ts)), "week")


def parse_day(value) -> _dt.date:
    """Accept a ``date`` or ``YYYY-MM-DD`` text for job parameters."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip())


def window_bounds(end_date, depth: int) -> tuple[_dt.date, _dt.date]:
    """Inclusive ``[end - depth + 1, end]`` landing-day window."""
    end = parse_day(end_date)
    depth = int(depth)
    if depth < 1:
        raise ValueError(f"depth must be at least 1, got {depth}")
    return end - _dt.timedelta(days=depth - 1), end
