"""Running a stream to the end of its available input and reading back what it wrote.

These serve backfills and checks: the same streaming plan that runs forever
in production is run with the ``availableNow`` trigger over everything that
has landed, and its sink is then read as an ordinary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystream.session import scratch_dir
from tallystream.sinks.results import read_result
from tallystream.sinks.streams import append_to_parquet, changes_to_table


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the ``availableNow`` or ``once`` trigger to finish.

    Raises the query's own error if it failed.
    """
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def merged_result(spark: SparkSession, result: DataFrame, keys: list[str], label: str = "merged") -> DataFrame:
    """Run an aggregate without a watermark over all available input; return its final result table."""
    base = scratch_dir(spark, label)
    run_to_end(changes_to_table(result, f"{base}/out", keys, f"{base}/checkpoint", "availableNow"))
    return read_result(spark, f"{base}/out")


def appended_result(spark: SparkSession, rows: DataFrame, label: str = "append") -> DataFrame:
    """Run an append-mode stream over all available input; return every row it emitted."""
    base = scratch_dir(spark, label)
    run_to_end(append_to_parquet(rows, f"{base}/out", f"{base}/checkpoint", "availableNow"))
    return spark.read.schema(rows.schema).parquet(f"{base}/out")
