"""Event-time expressions for live requests, in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def _request_epoch_seconds() -> Column:
    return unix_seconds(coalesce("received_at", "logged_at"))


def request_day() -> Column:
    """Return the UTC date of ``received_at``, falling back to ``logged_at``."""
    return date_from_unix_date(
        floor(_request_epoch_seconds() / _SECONDS_PER_DAY).cast("int")
    )


def request_hour() -> Column:
    """Truncate ``received_at`` to the UTC hour, falling back to ``logged_at``."""
    return timestamp_seconds(
        floor(_request_epoch_seconds() / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
