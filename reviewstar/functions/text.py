"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace in the Unicode sense (tabs, no-break spaces,
# ideographic spaces ...) plus the four ASCII separator controls that Python's
# str.strip also removes. Spark's trim() only removes ASCII spaces.
WHITESPACE_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove all leading and trailing whitespace; NULL stays NULL."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, WHITESPACE_EDGES, "")
