"""Local wall-clock times and instants.

Job times arrive as local wall-clock ``timestamp_ntz`` values; readings carry
UTC epoch milliseconds. These helpers convert between the two through the
named zone, independent of the session time zone. A wall-clock time that
falls in a skipped hour is read with the offset before the change (02:30 on a
spring-forward night is read at +01:00 in Central Europe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Rome"

#: Local midnight is a multiple of this in every zone, so all of a quarter hour lies on one local day.
QUARTER_MS = 15 * 60 * 1000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(ms: str | Column) -> Column:
    """UTC epoch milliseconds to a timestamp (an instant)."""
    return F.timestamp_millis(_col(ms))


def local_to_instant(wall: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """A local wall-clock ``timestamp_ntz`` in ``zone`` as an instant."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), _col(wall)).cast("timestamp")


def instant_to_local(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """An instant as the local wall-clock ``timestamp_ntz`` of ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def local_date(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The local calendar date of an instant."""
    return F.to_date(instant_to_local(ts, zone))


def local_midnight(day: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The instant of local midnight at the start of ``day``."""
    return local_to_instant(_col(day).cast("timestamp_ntz"), zone)


def local_date_of_millis(ms: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    return local_date(millis_to_ts(ms), zone)


def quarter_of(ms: str | Column) -> Column:
    """The number of the quarter hour of UTC epoch milliseconds: far cheaper than a local date for each reading."""
    return F.floor(_col(ms) / F.lit(QUARTER_MS))


def local_date_of_quarter(quarter: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The local calendar date of a :func:`quarter_of`."""
    return local_date_of_millis(_col(quarter) * QUARTER_MS, zone)


def wall_clock(text: str, ) -> Column:
    """A literal local wall-clock time such as ``'2024-03-31 00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def instant_millis(text: str) -> Column:
    """A literal UTC instant such as ``'2024-03-31 00:00'`` in epoch milliseconds."""
    return F.unix_millis(F.convert_timezone(F.lit("UTC"), F.current_timezone(),
                                            F.lit(text).cast("timestamp_ntz")).cast("timestamp"))
