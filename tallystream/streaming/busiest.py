"""The most edited articles of an endless feed, in memory that does not grow with the number of titles.

A summary holds at most ``1 / error`` titles with a count each.  When one more comes in, the
smallest count is taken off all of them and those left with none are dropped.  A count is then
never too high, and too low by at most ``error`` of all edits, whatever the order of the edits.
This also holds for summaries that are added up and cut down again, so each task summarizes
its own records and only summaries are moved.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.edits import filter_article_edits, parse_edit_events
from tallystream.sinks.results import replace_result
from tallystream.sinks.streams import with_trigger
from tallystream.streaming.jobs import topic_records

SUMMARY = "title string, edits long"   # the row without a title counts all edits
KEPT_SUMMARIES = 3


def cut_down(counts: dict[str, int], size: int) -> dict[str, int]:
    """At most ``size`` counts, each less the largest count that has no place."""
    if len(counts) <= size:
        return counts
    excess = sorted(counts.values(), reverse=True)[size]
    return {title: count - excess for title, count in counts.items() if count > excess}


def _summarize(size: int):
    """For ``mapInArrow``: the summary of a task's titles."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts, total = Counter(cut_down(counts, size)), total + len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([None, *counts], pa.string()), pa.array([total, *counts.values()], pa.int64())],
                                         names=["title", "edits"])
    return summarize


def add_to_summary(titles: DataFrame, summary: DataFrame, size: int) -> DataFrame:
    """The summary of all titles so far, from that of the earlier ones and the new titles."""
    parts = titles.mapInArrow(_summarize(size), SUMMARY).union(summary)
    # The total is the largest count, or as large, so it is among these; what is left out counts less than the rest.
    largest = parts.groupBy("title").agg(F.sum("edits").alias("edits")).orderBy(F.col("edits").desc(), F.col("title").asc_nulls_first())
    counts = {row.title: row.edits for row in largest.limit(size + 2).collect()}
    total = counts.pop(None, 0)
    return titles.sparkSession.createDataFrame([(None, total), *cut_down(counts, size).items()], SUMMARY)


def busiest_titles(summary: DataFrame, share: float, error: float) -> DataFrame:
    """``title``, ``edits`` and ``all_edits`` of every title that may have ``share`` of all edits."""
    total = summary.where("title IS NULL").agg(F.coalesce(F.sum("edits"), F.lit(0))).first()[0]
    least = math.ceil((Fraction(str(share)) - Fraction(str(error))) * total)
    return summary.where(F.col("title").isNotNull() & (F.col("edits") >= least)).select(
        "title", "edits", F.lit(total).cast("long").alias("all_edits"))


def busiest_titles_job(spark: SparkSession, servers: str | None, subscribe_type: str, topics: str, checkpoint: str,
                       output: str, share: float = 0.01, error: float = 0.001, trigger: str | None = None,
                       **source) -> StreamingQuery:
    """After every trigger, save the titles with at least ``share`` of all article edits so far to ``output``.

    None of them has less than ``share - error``.  Read them with ``read_result``.  ``source`` takes all settings
    of ``topic_records``, such as those that read a backlog in bounded batches.
    """
    if not 0 < error < share <= 1:
        raise ValueError("the error must be above 0 and below the share")
    size = math.ceil(1 / Fraction(str(error)))

    def path(batch_id: int) -> str:
        return f"{checkpoint}/summaries/{batch_id % KEPT_SUMMARIES}"

    def add(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(SUMMARY).parquet(path(batch_id - 1)) if batch_id else spark.createDataFrame([], SUMMARY)
        add_to_summary(batch, before, size).coalesce(1).write.mode("overwrite").parquet(path(batch_id))
        replace_result(busiest_titles(spark.read.schema(SUMMARY).parquet(path(batch_id)), share, error), output)

    edits = parse_edit_events(topic_records(spark, servers, subscribe_type, topics, **source))
    writer = filter_article_edits(edits).select("title").writeStream.foreachBatch(add)
    return with_trigger(writer.option("checkpointLocation", f"{checkpoint}/stream"), trigger).start()
