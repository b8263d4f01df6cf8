"""Ordering and single-key lookups."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(table: DataFrame, *keys: str) -> DataFrame:
    """Rows in ascending order of ``keys``; strings compare by their UTF-8 bytes."""
    return table.orderBy(*keys)


def lookup_by_key(table: DataFrame, key: str, value: Any) -> DataFrame:
    """The rows whose ``key`` equals ``value`` exactly; an absent key gives no row."""
    return table.where(F.col(key) == F.lit(value))
