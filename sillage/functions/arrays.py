"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_member(array: Column, element) -> Column:
    """True when the array holds the element (null equals null); false for empty or null arrays.

    Unlike ``array_contains``, never returns null.
    """
    value = element if isinstance(element, Column) else F.lit(element)
    return F.coalesce(F.exists(array, lambda x: x.eqNullSafe(value)), F.lit(False))
