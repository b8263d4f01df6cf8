"""Word counts of a watched folder per interval or sliding window, handed to user code with their time.

A file counts at the time it was last modified.  A window is handed over once, in order,
as soon as the clock has passed its end; a heartbeat stream sees to it that this also happens
when no file arrives.  Each micro-batch first stores its counts and what it is about to hand
over under the checkpoint location, so that a batch repeated after a failure hands over the
same rows with the same times, and a restart goes on from there.

A file found only after a window that should have held it was handed over counts in the next one.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.windows import (interval_word_counts, sliding_word_counts,
                                           sliding_word_counts_with_zeros)
from tallystream.sinks.streams import parts_in_order, with_trigger, write_partitions
from tallystream.sources.streams import read_text_stream

WindowHandler = Callable[[DataFrame, datetime], None]
COUNTS = "word string, window_start timestamp, window_end timestamp, count long"
FRESH = {"handed": None, "slides": None, "last_counted": None, "open": {}}


def _micros(spark: SparkSession, duration: str) -> int:
    return spark.range(1).select(F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {duration}"))).first()[0]


def _at(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def with_heartbeat(lines: DataFrame) -> DataFrame:
    """The same stream with a null row each second, so that there are micro-batches without new files too."""
    beats = lines.sparkSession.readStream.format("rate").load()
    return lines.union(beats.select(*[F.lit(None).cast(kind).alias(name) for name, kind in lines.dtypes]))


class WindowLedger:
    """What was counted and handed over so far, one entry for each micro-batch, in tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str, count: Callable[[DataFrame], DataFrame], length: str, slide: str,
                 delay: str, zeros: bool, idle: bool):
        self.spark, self.path, self.count = spark, path, count
        self.length_text, self.slide_text, self.zeros, self.idle = length, slide, zeros, idle
        self.length, self.slide, self.delay = (_micros(spark, d) for d in (length, slide, delay))

    def entry(self, batch_id: int) -> dict | None:
        try:
            return json.loads(self.spark.read.text(f"{self.path}/entries/{batch_id}").first()[0])
        except AnalysisException:  # no such entry yet
            return None

    def _counts(self, batches: list[str]) -> DataFrame:
        return self.spark.read.schema(COUNTS).parquet(*[f"{self.path}/counts/{b}" for b in batches])

    def slides_path(self, batch_id: int) -> str:
        return f"{self.path}/slides/{batch_id}"

    def slides(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(COUNTS + ", ends long").parquet(self.slides_path(batch_id))

    def advance(self, lines: DataFrame, batch_id: int) -> dict:
        """Add a micro-batch's counts, and store the rows of all windows that have ended since the last one."""
        entry = self.entry(batch_id - 1) or FRESH
        handed, opened = entry["handed"], dict(entry["open"])
        if handed is not None:
            lines = lines.withColumn("timestamp", F.greatest("timestamp", _at(handed)))
        self.count(lines).select("word", "window_start", "window_end", "count").write.mode("overwrite").parquet(
            f"{self.path}/counts/{batch_id}")
        last = self._counts([batch_id]).agg(F.max(F.unix_micros("window_end"))).first()[0]
        if last is not None:
            opened[str(batch_id)] = last
        counted = max((t for t in (last, entry["last_counted"]) if t is not None), default=None)
        # The end of the last window that has passed.
        until = (time.time_ns() // 1000 - self.delay - self.length) // self.slide * self.slide + self.length
        if not self.idle:
            until = min(until, counted or until)
        new = {**entry, "last_counted": counted, "open": {b: end for b, end in opened.items() if end > until}}
        if counted is not None and (handed is None or until > handed):
            due = self._due(opened, entry, until)
            write_partitions(due.withColumn("ends", F.unix_micros("window_end")), self.slides_path(batch_id), "ends", replace_all=True)
            new |= {"handed": until, "slides": batch_id}
        self.spark.createDataFrame([(json.dumps(new),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.path}/entries/{batch_id}")
        return new

    def _due(self, opened: dict[str, int], entry: dict, until: int) -> DataFrame:
        ended = F.col("window_end") <= _at(until)
        if entry["handed"] is not None:
            ended &= F.col("window_end") > _at(entry["handed"])
        due = (self._counts(list(opened)) if opened else self.spark.createDataFrame([], COUNTS)).where(ended)
        due = due.groupBy("word", "window_start", "window_end").agg(F.sum("count").alias("count"))
        if not self.zeros:
            return due
        if entry["slides"] is not None:  # every word so far is in the slide before
            before = self.slides(entry["slides"]).where(F.col("ends") == entry["handed"])
            due = due.union(before.select(due.columns))
        filled = sliding_word_counts_with_zeros(due, self.slide_text, self.length_text,
                                                datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=until))
        return filled if entry["handed"] is None else filled.where(F.col("window_end") > _at(entry["handed"]))


def _hand_over(lines: DataFrame, ledger: WindowLedger, handler: WindowHandler, checkpoint: str,
               trigger: str | None) -> StreamingQuery:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        entry = ledger.entry(batch_id) or ledger.advance(batch.where("value IS NOT NULL"), batch_id)
        if entry["slides"] != batch_id:
            return
        for end, counts in parts_in_order(ledger.spark, ledger.slides_path(batch_id), "word string, count long", "ends", "word"):
            handler(counts, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=end))

    writer = with_heartbeat(lines).writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{checkpoint}/stream")
    return with_trigger(writer, trigger).start()


def timed_folder_counts_job(spark: SparkSession, watch_dir: str, handler: WindowHandler, checkpoint: str,
                            interval: str = "1 second", delim: str = " ", delay: str = "0 seconds",
                            trigger: str | None = "1 second") -> StreamingQuery:
    """Hand ``handler`` the word counts of the files that arrived in each interval, and the interval's end.

    Counts are in order of the word.  Intervals are aligned to the epoch in UTC and counted on their own; one
    without words is left out.  ``delay`` is how long files may take to show up in ``watch_dir``.
    """
    ledger = WindowLedger(spark, f"{checkpoint}/windows", lambda lines: interval_word_counts(lines, delim, interval),
                          interval, interval, delay, zeros=False, idle=False)
    return _hand_over(read_text_stream(spark, watch_dir, with_time=True), ledger, handler, checkpoint, trigger)


def sliding_word_counts_job(spark: SparkSession, watch_dir: str, handler: WindowHandler, checkpoint: str,
                            length: str = "4 seconds", slide: str = "2 seconds", stop_words: DataFrame | None = None,
                            delay: str = "0 seconds", idle: bool = True, trigger: str | None = "1 second") -> StreamingQuery:
    """Hand ``handler`` the normalized word counts of the last ``length``, every ``slide``, and the slide's end.

    A word once counted is in every later slide, with 0 when its files are too old.  With ``idle`` slides go on
    after all words have aged out; without, they pause until a new file has come, and then catch up.
    """
    ledger = WindowLedger(spark, f"{checkpoint}/windows",
                          lambda lines: sliding_word_counts(lines, stop_words, length, slide),
                          length, slide, delay, zeros=True, idle=idle)
    return _hand_over(read_text_stream(spark, watch_dir, with_time=True), ledger, handler, checkpoint, trigger)
