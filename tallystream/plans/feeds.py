"""Windowed word-count queries over a folder holding the recorded ``word_feed`` topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import edits, windows
from tallystream.schemas import TOPIC_RECORD
from tallystream.session import scratch_dir
from tallystream.sinks.results import read_result, replace_result
from tallystream.sinks.streams import stream_to_json as save_stream_json
from tallystream.sources.tables import load_table
from tallystream.sources.topics import read_topic_archive
from tallystream.streaming import jobs
from tallystream.streaming.runs import appended_result, merged_result, run_to_end

WORD_FEED = "word_feed"
# A pattern, because a stream opens plain paths only if they are folders, and the table
# may be one file or a folder of part files.
WORD_FEED_FILE = f"{WORD_FEED}.parque[t]"
# Every topic recorded in the archive file.
ALL_TOPICS = ".*"

# Layout of the finalized counts as written to JSON.
WINDOWED_COUNT_JSON = "word string, win struct<start:timestamp,end:timestamp>, wc bigint"


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_topic_archive(spark, tables_dir, "subscribePattern", ALL_TOPICS,
                                 file_glob=WORD_FEED_FILE)
    return edits.decode_messages(records)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edits.decode_messages(load_table(spark, tables_dir, WORD_FEED))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded message as UTF-8 text with its record time."""
    return _messages(spark, tables_dir)


def tumbling_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-minute word counts over the replayed stream, late records included."""
    return merged_result(spark, windows.tumbling_word_counts(_message_stream(spark, tables_dir)),
                         ["word", "window_start", "window_end"], "tumbling")


def finalized_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute word counts under a 30 s watermark: closed windows only, each emitted once."""
    return appended_result(spark, windows.finalized_word_counts(_message_stream(spark, tables_dir)),
                           "finalized")


def stream_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalized per-minute word counts appended to JSON files, read back."""
    base = scratch_dir(spark, "json-sink")
    counts = windows.finalized_word_counts(_message_stream(spark, tables_dir))
    run_to_end(save_stream_json(counts, f"{base}/out", f"{base}/checkpoint", "availableNow"))
    return spark.read.schema(WINDOWED_COUNT_JSON).json(f"{base}/out")


def feed_word_count_console_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic word-count job over the replayed feed; its final complete result."""
    base = scratch_dir(spark, "feed-console")
    run_to_end(jobs.feed_word_count_console_job(
        spark, None, "subscribePattern", ALL_TOPICS, f"{base}/checkpoint",
        archive=tables_dir, archive_glob=WORD_FEED_FILE, trigger="availableNow",
        output=f"{base}/out"))
    return read_result(spark, f"{base}/out")


def feed_word_count_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finalized-window JSON job over the replayed feed, its files read back."""
    base = scratch_dir(spark, "feed-json")
    run_to_end(jobs.feed_word_count_json_job(
        spark, None, "subscribePattern", ALL_TOPICS, f"{base}/checkpoint", f"{base}/out",
        archive=tables_dir, archive_glob=WORD_FEED_FILE, trigger="availableNow"))
    return spark.read.schema(WINDOWED_COUNT_JSON).json(f"{base}/out")


def for_each_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trigger's whole windowed count handed to a handler that keeps the latest one."""
    base = scratch_dir(spark, "snapshots")

    def keep_latest(snapshot: DataFrame, batch_id: int, time: datetime) -> None:
        replace_result(snapshot.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{base}/latest")

    run_to_end(jobs.for_each_snapshot(_message_stream(spark, tables_dir), keep_latest,
                                      f"{base}/checkpoint", trigger="availableNow"))
    return read_result(spark, f"{base}/latest")


def sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized word counts less stop words per 4-hour window every 2 hours."""
    stop = load_table(spark, tables_dir, "stop_words").select("word")
    return windows.sliding_word_counts(_messages(spark, tables_dir), stop)


def sliding_word_counts_with_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding counts with a zero row for every later window a word is absent from, up to the last window."""
    counts = sliding_word_counts(spark, tables_dir)
    stored = f"{scratch_dir(spark, 'sliding')}/counts"
    counts.write.parquet(stored)
    return windows.sliding_word_counts_with_zeros(spark.read.parquet(stored))


def read_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every recorded topic replayed as a stream by pattern subscription, as stored."""
    records = read_topic_archive(spark, tables_dir, "subscribePattern", ALL_TOPICS,
                                 file_glob="*_feed.parque[t]")
    return appended_result(spark, records, "topic-replay").select(*TOPIC_RECORD.fieldNames())


# DuckDB restatements of the queries above, over views named after the tables.
# Messages: payload decoded as UTF-8, record time in epoch microseconds.
MESSAGES_SQL = r"""
WITH messages AS (
  SELECT decode(value) AS value, "timestamp" AS ts, epoch_us("timestamp") AS us FROM word_feed
)
"""

DECODED_MESSAGES_SQL = MESSAGES_SQL + 'SELECT value, ts AS "timestamp" FROM messages'

# Every space-split piece per word and epoch-aligned minute.
MINUTE_WORD_COUNTS_SQL = MESSAGES_SQL + r""", counts AS (
  SELECT word, to_timestamp(m * 60) AS window_start, to_timestamp((m + 1) * 60) AS window_end, count(*) AS wc
  FROM (SELECT unnest(string_split(value, ' ')) AS word, us // 60000000 AS m FROM messages WHERE value IS NOT NULL)
  GROUP BY ALL
)
"""

TUMBLING_WORD_COUNTS_SQL = MINUTE_WORD_COUNTS_SQL + "SELECT * FROM counts"

# Closed minutes only: the window ends at least 30 s before the latest record.
FINALIZED_WORD_COUNTS_SQL = MINUTE_WORD_COUNTS_SQL + """
SELECT * FROM counts
WHERE window_end <= (SELECT max(ts) FROM messages) - INTERVAL 30 SECOND
"""

FINALIZED_WORD_COUNTS_JSON_SQL = MINUTE_WORD_COUNTS_SQL + """
SELECT word, {'start': window_start, 'end': window_end} AS win, wc FROM counts
WHERE window_end <= (SELECT max(ts) FROM messages) - INTERVAL 30 SECOND
"""

# Normalized words less stop words in both 4-hour windows (2-hour slide) that hold their time.
SLIDING_COUNTS_SQL = MESSAGES_SQL + r""", raw AS (
  SELECT unnest(CASE WHEN value <> '' AND regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                                '[ \t\n\x0B\f\r]') END) AS word, us
  FROM messages WHERE value IS NOT NULL
), normalized AS (
  SELECT regexp_replace(lower(replace(regexp_replace(regexp_replace(word, '^,?\.?', ''), '\.?,?$', ''),
                                      'İ', 'i' || chr(775))),
                        '([\pL\pM])σ([^\pL\pM]|$)', '\1ς\2', 'g') AS word, us
  FROM raw
), kept AS (
  SELECT word, us // 7200000000 AS slot FROM normalized
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
), counts AS (
  SELECT word, slot + k AS end_slot, count(*) AS count
  FROM kept, (VALUES (1), (2)) AS ks(k)
  GROUP BY ALL
)
"""

SLIDING_WORD_COUNTS_SQL = SLIDING_COUNTS_SQL + """
SELECT word, to_timestamp((end_slot - 2) * 7200) AS window_start, to_timestamp(end_slot * 7200) AS window_end,
       count FROM counts
"""

SLIDING_WORD_COUNTS_WITH_ZEROS_SQL = SLIDING_COUNTS_SQL + """, grid AS (
  SELECT word, unnest(generate_series(min(end_slot), (SELECT max(end_slot) FROM counts))) AS end_slot
  FROM counts GROUP BY word
)
SELECT g.word, to_timestamp((g.end_slot - 2) * 7200) AS window_start, to_timestamp(g.end_slot * 7200) AS window_end,
       coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c ON g.word = c.word AND g.end_slot = c.end_slot
"""
