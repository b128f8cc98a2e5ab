"""Deterministic surrogate keys.

A random UUID changes on every evaluation, so two plans that build the same
dimension would disagree on its keys. A digest of the natural key gives the
same key in every build, on every executor and on every retry, and lets a
bridge table compute a dimension key without joining the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(*cols: str | Column) -> Column:
    """JSON text of the key columns with NULLs written out, so NULL and 'null' differ."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def surrogate_key(*cols: str | Column) -> Column:
    """Hex MD5 digest of the natural key."""
    return F.md5(natural_key(*cols))


def name_key(col: str | Column) -> Column:
    """Surrogate key of a single string (for example a category name)."""
    return F.md5(F.col(col) if isinstance(col, str) else col)
