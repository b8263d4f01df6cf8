"""Edit-activity queries over a folder holding the recorded ``edit_feed`` topic.

Streaming queries replay the recorded topic through the same streaming plan a
live broker would feed, run it over everything recorded, and return what the
sink holds at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import edits
from tallystream.session import scratch_dir
from tallystream.sinks.results import read_result
from tallystream.sources.tables import load_table
from tallystream.sources.topics import read_topic_archive
from tallystream.streaming import busiest, jobs
from tallystream.streaming.runs import appended_result, merged_result, run_to_end

EDIT_FEED = "edit_feed"
# A pattern, because a stream opens plain paths only if they are folders, and the table
# may be one file or a folder of part files.
EDIT_FEED_FILE = f"{EDIT_FEED}.parque[t]"
# Every topic recorded in the archive file.
ALL_TOPICS = ".*"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edits.parse_edit_events(load_table(spark, tables_dir, EDIT_FEED))


def _edit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_topic_archive(spark, tables_dir, "subscribePattern", ALL_TOPICS,
                                 file_glob=EDIT_FEED_FILE)
    return edits.parse_edit_events(records)


def parse_edit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded payload parsed into the thirteen edit fields."""
    return _parsed(spark, tables_dir)


def filter_article_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed edits of articles only (no colon in the title)."""
    return edits.filter_article_edits(_parsed(spark, tables_dir))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed edits with their event time as a timestamp."""
    return edits.with_event_time(_parsed(spark, tables_dir))


def encode_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled edit encoded back to one JSON string."""
    titled = _parsed(spark, tables_dir).where("title IS NOT NULL")
    return edits.encode_json_events(titled)


def edit_bytes_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bytes per article title and minute over the replayed stream, late edits included."""
    return merged_result(spark, edits.edit_bytes_by_title(_edit_stream(spark, tables_dir)),
                         ["title", "window_start", "window_end"], "edit-bytes-title")


def edit_bytes_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bytes per user and minute of article edits over the replayed stream."""
    return merged_result(spark, edits.edit_bytes_by_user(_edit_stream(spark, tables_dir)),
                         ["user", "window_start", "window_end"], "edit-bytes-user")


def order_edits_by_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-title minute totals, largest absolute change first."""
    return edits.order_edits_by_magnitude(edit_bytes_by_title(spark, tables_dir))


def finalized_edit_bytes_by_title(spark: SparkSession, tables_dir: str,
                                  delay: str = "30 seconds") -> DataFrame:
    """Per-title minute totals under a watermark: only closed windows, each emitted once."""
    totals = edits.edit_bytes_by_title(_edit_stream(spark, tables_dir), watermark=delay)
    return appended_result(spark, totals, "edit-bytes-final")


def edit_activity_by_title_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit-activity job over the replayed topic; its final ordered result."""
    base = scratch_dir(spark, "edit-activity")
    query = jobs.edit_activity_by_title_job(
        spark, None, "subscribePattern", ALL_TOPICS, f"{base}/checkpoint",
        archive=tables_dir, archive_glob=EDIT_FEED_FILE, trigger="availableNow",
        output=f"{base}/out")
    run_to_end(query)
    totals = read_result(spark, f"{base}/out")
    return edits.order_edits_by_magnitude(totals)


def busiest_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The titles with at least one in a hundred article edits of the replayed topic."""
    base = scratch_dir(spark, "busiest")
    run_to_end(busiest.busiest_titles_job(
        spark, None, "subscribePattern", ALL_TOPICS, f"{base}/checkpoint", f"{base}/out",
        archive=tables_dir, archive_glob=EDIT_FEED_FILE, trigger="availableNow"))
    return read_result(spark, f"{base}/out")


def publish_json_events(spark: SparkSession, tables_dir: str, topic: str = "article-edits") -> DataFrame:
    """Every record of the replayed stream published as a keyless JSON record to a record archive."""
    base = scratch_dir(spark, "publish")
    events = _edit_stream(spark, tables_dir)
    run_to_end(jobs.edit_feed_publish_job(events, topic, f"{base}/checkpoint",
                                          archive_out=f"{base}/topic", trigger="availableNow"))
    return read_topic_archive(spark, f"{base}/topic", "subscribe", topic, stream=False).select(
        "topic", "key", "value")


def edit_feed_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edit notice published once; returns the topic read back and parsed again."""
    return edits.parse_edit_events(publish_json_events(spark, tables_dir, topic="encyclo-edits-out"))



def bot_edit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: article edits, bot edits and bot share, over the recorded feed."""
    return edits.bot_edit_share(_parsed(spark, tables_dir))


def edit_bytes_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, the three article titles with the largest absolute net change."""
    totals = edits.edit_bytes_by_title(_parsed(spark, tables_dir))
    return edits.top_titles_per_window(totals)

# DuckDB restatements of the queries above, over views named after the tables.
# Payloads parsed field by field; a field of another JSON type, or a payload
# that is not a JSON object, gives null.  The record stays beside its fields as r.
PARSED_EDITS_SQL = r"""
WITH payloads AS (
  SELECT r, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM (SELECT decode(value) AS v, edit_feed AS r FROM edit_feed)
), parsed AS (
  SELECT r, j,
    CASE WHEN json_type(j, '$.botEdit') = 'BOOLEAN' THEN CAST(json_extract(j, '$.botEdit') AS BOOLEAN) END AS botEdit,
    CASE WHEN json_type(j, '$.byteDiff') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.byteDiff') AS BIGINT) END AS byteDiff,
    CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN json_extract_string(j, '$.channel') END AS channel,
    CASE WHEN json_type(j, '$.diffUrl') = 'VARCHAR' THEN json_extract_string(j, '$.diffUrl') END AS diffUrl,
    CASE WHEN json_type(j, '$.minor') = 'BOOLEAN' THEN CAST(json_extract(j, '$.minor') AS BOOLEAN) END AS minor,
    CASE WHEN json_type(j, '$.special') = 'BOOLEAN' THEN CAST(json_extract(j, '$.special') AS BOOLEAN) END AS special,
    CASE WHEN json_type(j, '$.state') = 'ARRAY' THEN CAST(json_extract(j, '$.state') AS VARCHAR[]) END AS state,
    CASE WHEN json_type(j, '$.summary') = 'VARCHAR' THEN json_extract_string(j, '$.summary') END AS summary,
    CASE WHEN json_type(j, '$.talk') = 'BOOLEAN' THEN CAST(json_extract(j, '$.talk') AS BOOLEAN) END AS talk,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
    CASE WHEN json_type(j, '$.unPatrolled') = 'BOOLEAN' THEN CAST(json_extract(j, '$.unPatrolled') AS BOOLEAN) END AS unPatrolled,
    CASE WHEN json_type(j, '$.user') = 'VARCHAR' THEN json_extract_string(j, '$.user') END AS "user"
  FROM payloads
)
"""

PARSE_EDIT_EVENTS_SQL = PARSED_EDITS_SQL + "SELECT * EXCLUDE (r, j) FROM parsed"

FILTER_ARTICLE_EDITS_SQL = PARSED_EDITS_SQL + "SELECT * EXCLUDE (r, j) FROM parsed WHERE title IS NOT NULL AND NOT contains(title, ':')"

WITH_EVENT_TIME_SQL = PARSED_EDITS_SQL + """
SELECT title, "user", byteDiff, "timestamp", make_timestamptz("timestamp" * 1000) AS event_time FROM parsed
"""

# Signed byte sums of article edits per epoch-aligned minute and key.
EDIT_BYTES_BY_TITLE_SQL = PARSED_EDITS_SQL + """
SELECT to_timestamp(("timestamp" // 60000) * 60) AS window_start,
       to_timestamp(("timestamp" // 60000 + 1) * 60) AS window_end,
       title, CAST(sum(byteDiff) AS BIGINT) AS byte_diff
FROM parsed
WHERE title IS NOT NULL AND NOT contains(title, ':') AND byteDiff IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""

EDIT_BYTES_BY_USER_SQL = PARSED_EDITS_SQL + """
SELECT to_timestamp(("timestamp" // 60000) * 60) AS window_start,
       to_timestamp(("timestamp" // 60000 + 1) * 60) AS window_end,
       "user", CAST(sum(byteDiff) AS BIGINT) AS byte_diff
FROM parsed
WHERE title IS NOT NULL AND NOT contains(title, ':') AND "user" IS NOT NULL
  AND byteDiff IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""

EDITS_BY_MAGNITUDE_SQL = f"""
SELECT * FROM ({EDIT_BYTES_BY_TITLE_SQL}) totals
ORDER BY abs(byte_diff) DESC, window_start, title
"""

# Closed minutes only: the window ends at least 30 s before the latest kept event.
FINALIZED_EDIT_BYTES_SQL = PARSED_EDITS_SQL + """, kept AS (
  SELECT title, byteDiff, "timestamp" FROM parsed
  WHERE title IS NOT NULL AND NOT contains(title, ':') AND byteDiff IS NOT NULL AND "timestamp" IS NOT NULL
), totals AS (
  SELECT to_timestamp(("timestamp" // 60000) * 60) AS window_start,
         to_timestamp(("timestamp" // 60000 + 1) * 60) AS window_end,
         title, CAST(sum(byteDiff) AS BIGINT) AS byte_diff
  FROM kept GROUP BY ALL
)
SELECT * FROM totals
WHERE window_end <= (SELECT make_timestamptz(max("timestamp") * 1000) FROM kept) - INTERVAL 30 SECOND
"""

BOT_EDIT_SHARE_SQL = PARSED_EDITS_SQL + """
SELECT to_timestamp(("timestamp" // 60000) * 60) AS window_start,
       to_timestamp(("timestamp" // 60000 + 1) * 60) AS window_end,
       count(*) AS edits, count(*) FILTER (WHERE coalesce(botEdit, false)) AS bot_edits,
       count(*) FILTER (WHERE coalesce(botEdit, false)) / count(*) AS bot_share
FROM parsed
WHERE title IS NOT NULL AND NOT contains(title, ':') AND byteDiff IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""

TOP_TITLES_SQL = f"""
SELECT window_start, window_end, rank, title, byte_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY abs(byte_diff) DESC, title) AS rank
  FROM ({EDIT_BYTES_BY_TITLE_SQL}) totals
) WHERE rank <= 3
"""
