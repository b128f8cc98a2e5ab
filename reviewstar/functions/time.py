"""Calendar helpers on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value (NULL when out of the date range)."""
    days = F.floor(_c(seconds) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def year_month(seconds: Column | str) -> Column:
    """Unpadded 'year.month' text of the UTC month, e.g. '2014.1' or '2014.10'.

    Kept as text on purpose: as a number January and October would collide.
    """
    d = epoch_date(seconds)
    return F.concat(F.year(d).cast("string"), F.lit("."), F.month(d).cast("string"))


def review_instant(seconds: Column | str) -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00 UTC."""
    return F.timestamp_seconds(_c(seconds))
