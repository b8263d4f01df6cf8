"""Column expressions for judging exam scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes(points: Column, minimum: Column) -> Column:
    """True when the points are strictly above the minimum; a null score or minimum fails."""
    return F.coalesce(points > minimum, F.lit(False))


def percentage(points: Column, maximum: Column) -> Column:
    """``points / maximum * 100`` in double precision, dividing first.

    Neither rounded nor capped; null when the maximum is zero or either side is null.
    """
    return F.try_divide(points.cast("double"), maximum.cast("double")) * F.lit(100.0)
