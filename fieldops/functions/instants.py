"""Time parameters as columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp column; a time without a zone is UTC, whatever the zone of
    the machine that plans the query."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
