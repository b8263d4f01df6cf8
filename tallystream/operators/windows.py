"""Event-time windowed word counts: tumbling, finalized (watermarked) and sliding.

Messages are a DataFrame with a text ``value`` and a ``timestamp`` column, as
produced by ``decode_messages``.  Windows are aligned to the epoch in UTC and
flattened to ``window_start`` / ``window_end``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.text import WHITESPACE, normalize_token, split_drop_trailing, split_keep_trailing
from tallystream.operators.words import remove_stop_words


def _flatten(counts: DataFrame, *cols: str) -> DataFrame:
    return counts.select(cols[0], F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), *cols[1:])


def tumbling_word_counts(messages: DataFrame, delim: str = " ", window: str = "1 minute",
                         watermark: str | None = None, value: str = "value",
                         time: str = "timestamp") -> DataFrame:
    """Count of every split piece per word and tumbling window, as ``wc``.

    Every piece of the split counts, trailing empty ones too; a null message
    gives nothing.  Without a watermark every record counts however late.
    With one, records older than the watermark are dropped and append mode
    emits each window once, when the watermark passes its end.
    """
    if watermark:
        messages = messages.withWatermark(time, watermark)
    tokens = messages.select(F.explode(split_keep_trailing(value, delim)).alias("word"), F.col(time))
    counts = (tokens.groupBy(F.window(time, window).alias("window"), F.col("word"))
              .agg(F.count(F.lit(1)).alias("wc")))
    return _flatten(counts, "word", "wc")


def finalized_word_counts(messages: DataFrame, delim: str = " ", window: str = "1 minute",
                          delay: str = "30 seconds", value: str = "value",
                          time: str = "timestamp") -> DataFrame:
    """Tumbling counts under a watermark ``delay``; write in append mode to get closed windows only."""
    return tumbling_word_counts(messages, delim, window, delay, value, time)


def interval_word_counts(messages: DataFrame, delim: str = " ", interval: str = "1 hour", value: str = "value",
                         time: str = "timestamp") -> DataFrame:
    """Counts of tokens exactly as written, less trailing empty ones, per interval."""
    tokens = messages.select(F.explode(split_drop_trailing(value, delim)).alias("word"), F.col(time))
    counts = tokens.groupBy(F.window(time, interval).alias("window"), F.col("word")).agg(F.count(F.lit(1)).alias("count"))
    return _flatten(counts, "word", "count")


def sliding_word_counts(messages: DataFrame, stop_words: DataFrame | Iterable[str] | None = None,
                        length: str = "4 hours", slide: str = "2 hours", value: str = "value",
                        time: str = "timestamp") -> DataFrame:
    """Counts of normalized words, less stop words, per sliding window of ``length`` every ``slide``.

    A token counts in every window that contains its time.
    """
    normalized = F.transform(split_drop_trailing(value, WHITESPACE), normalize_token)
    tokens = remove_stop_words(messages.select(F.explode(normalized).alias("word"), F.col(time)), stop_words)
    counts = (tokens.groupBy(F.window(time, length, slide).alias("window"), F.col("word"))
              .agg(F.count(F.lit(1)).alias("count")))
    return _flatten(counts, "word", "count")


def sliding_word_counts_with_zeros(counts: DataFrame, slide: str = "2 hours",
                                   length: str = "4 hours", horizon=None) -> DataFrame:
    """Sliding counts where a word, once seen, has a row in every later window up to ``horizon``.

    ``counts`` are the rows of ``sliding_word_counts``.  ``horizon`` is the last
    window end to report and defaults to the largest window end in ``counts``.
    Missing windows get count 0.  Only the counts are shuffled: each row then fills the
    gap up to the next window of its word.
    """
    if horizon is None:
        # The largest window end, carried as epoch microseconds so that no
        # time-zone conversion happens on its way through Python.
        horizon_micros = counts.agg(F.max(F.unix_micros("window_end"))).first()[0]
        if horizon_micros is None:
            return counts.select("word", "window_start", "window_end", "count")
        horizon = F.timestamp_micros(F.lit(horizon_micros))
    else:
        horizon = F.lit(horizon)
    step = F.expr(f"INTERVAL {slide}")
    following = F.lead("window_end").over(Window.partitionBy("word").orderBy("window_end"))
    known = (counts.where(F.col("window_end") <= horizon)
             .select("word", "count", F.col("window_end").alias("own_end"),
                     F.coalesce(following - step, horizon).alias("last_end")))
    filled = known.select("word", "count", F.posexplode(F.sequence("own_end", "last_end", step))
                          .alias("gap", "window_end"))
    return filled.select("word", (F.col("window_end") - F.expr(f"INTERVAL {length}")).alias("window_start"),
                         "window_end", F.when(F.col("gap") == 0, F.col("count")).otherwise(0).alias("count"))
