"""Batch writers for word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.sources.files import COUNTS_CSV_OPTIONS


def _sorted_parts(counts: DataFrame, single_part: bool) -> DataFrame:
    # One part is sorted after all rows have met in it: merging sorted parts
    # would not promise their order.
    return counts.repartition(1).sortWithinPartitions("word") if single_part else counts.orderBy("word")


def write_counts_csv(counts: DataFrame, path: str, single_part: bool = True) -> None:
    """Save ``word, count`` rows ascending by word as headerless CSV.

    Fields are quoted with doubled inner quotes where needed and never trimmed,
    so words with commas, quotes, tabs or edge spaces and the empty word read
    back unchanged.  An existing ``path`` is an error and is left untouched.
    ``single_part`` writes exactly one part file.
    """
    out = _sorted_parts(counts.select("word", "count"), single_part)
    out.write.mode("errorifexists").options(**COUNTS_CSV_OPTIONS).csv(path)


def write_counts_text(counts: DataFrame, path: str, single_part: bool = True) -> None:
    """Save ``word, count`` rows ascending by word as ``(word,count)`` text lines.

    Words are written as they are, unquoted.  An existing ``path`` is an error.
    """
    ordered = _sorted_parts(counts.select("word", "count"), single_part)
    lines = ordered.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))
    lines.write.mode("errorifexists").text(path)
