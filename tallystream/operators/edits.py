"""Edit-event operators: decode topic records, parse JSON events, sum byte changes per minute.

Every operator works on batch and streaming DataFrames.  Grouped sums are
plain aggregates with partial aggregation before the shuffle, so one very busy
title costs its reducer one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.events import decode_utf8, event_time, json_object, to_json_object, typed_field
from tallystream.schemas import EDIT_EVENT

EDIT_FIELDS = [f.name for f in EDIT_EVENT.fields]


def decode_messages(records: DataFrame) -> DataFrame:
    """Topic records as text messages: ``value`` decoded as UTF-8 and the record's ``timestamp``."""
    return records.select(decode_utf8(F.col("value")).alias("value"), F.col("timestamp"))


def read_edit_records(records: DataFrame, col: str = "value") -> DataFrame:
    """Records with their payload read: all own columns, then ``edit`` and ``reason``.

    ``edit`` holds the thirteen fields, each null if it is missing or of another JSON type.
    ``reason`` says why a record can't be used: ``unparseable``, ``no title``,
    ``no byteDiff`` or ``no timestamp``, the first that applies; null for a usable one.
    """
    text = F.col(col)
    if dict(records.dtypes).get(col) == "binary":
        text = decode_utf8(text)
    # One generated row per record: filters on the fields then can't move below the
    # parsing, where it would run a second time.
    parsed = records.select("*", F.explode(F.array(json_object(text, EDIT_EVENT))).alias("_json"))
    fields = F.struct(*[typed_field(F.col("_json"), field) for field in EDIT_EVENT.fields])
    reason = F.when(F.col("_json").isNull(), "unparseable")
    for needed in ("title", "byteDiff", "timestamp"):
        reason = reason.when(F.col("edit")[needed].isNull(), f"no {needed}")
    return parsed.select(*records.columns, fields.alias("edit"), "_json").select(
        *records.columns, "edit", reason.alias("reason"))


def parse_edit_events(messages: DataFrame, col: str = "value") -> DataFrame:
    """One row per message with the thirteen edit fields; a payload that isn't one JSON object gives nulls."""
    return read_edit_records(messages, col).select("edit.*")


def usable_edits(records: DataFrame) -> DataFrame:
    """Each usable edit event once: its thirteen fields and ``event_time``.

    Events equal in all fields are one event that was sent again, however much later.  In a
    stream the state holds a digest of each event, not the event.
    """
    edits = read_edit_records(records).where("reason IS NULL").select("edit.*")
    digest = F.unhex(F.sha2(to_json_object(*EDIT_FIELDS), 256))
    return (edits.withColumn("_digest", digest).dropDuplicates(["_digest"])
            .select(*EDIT_FIELDS, event_time(F.col("timestamp")).alias("event_time")))


def unusable_records(records: DataFrame) -> DataFrame:
    """Records that hold no usable edit: where they came from, the reason, and the payload as text."""
    return (read_edit_records(records).where("reason IS NOT NULL")
            .select("topic", "partition", "offset", "reason", decode_utf8(F.col("value")).alias("payload")))


def filter_article_edits(edits: DataFrame) -> DataFrame:
    """Edits of articles only: the title is present and has no colon anywhere."""
    return edits.where(F.col("title").isNotNull() & ~F.col("title").contains(":"))


def with_event_time(edits: DataFrame) -> DataFrame:
    """Title, user, byte change and epoch milliseconds, plus ``event_time`` as a timestamp."""
    return edits.select("title", "user", "byteDiff", "timestamp",
                        event_time(F.col("timestamp")).alias("event_time"))


def edit_bytes_by(edits: DataFrame, key: str = "title", window: str = "1 minute",
                  watermark: str | None = None) -> DataFrame:
    """Signed sum of ``byteDiff`` per ``key`` and event-time window over article edits.

    Rows lacking the key, the byte change or the time are left out.  With a
    ``watermark`` delay, events older than the watermark are dropped and, in
    append mode, each window is emitted once when it closes; without one the
    running result keeps every late event.
    """
    kept = (filter_article_edits(edits)
            .where(F.col(key).isNotNull() & F.col("byteDiff").isNotNull()
                   & F.col("timestamp").isNotNull())
            .select(F.col(key), F.col("byteDiff"), event_time(F.col("timestamp")).alias("event_time")))
    if watermark:
        kept = kept.withWatermark("event_time", watermark)
    sums = (kept.groupBy(F.window("event_time", window).alias("window"), F.col(key))
            .agg(F.sum("byteDiff").alias("byte_diff")))
    return sums.select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), key, "byte_diff")


def edit_bytes_by_title(edits: DataFrame, window: str = "1 minute",
                        watermark: str | None = None) -> DataFrame:
    """Net bytes changed per article title and minute."""
    return edit_bytes_by(edits, "title", window, watermark)


def edit_bytes_by_user(edits: DataFrame, window: str = "1 minute",
                       watermark: str | None = None) -> DataFrame:
    """Net bytes changed per user and minute, over article edits."""
    return edit_bytes_by(edits, "user", window, watermark)


def order_edits_by_magnitude(totals: DataFrame, key: str = "title") -> DataFrame:
    """Largest absolute change first, then by window start and key."""
    return totals.orderBy(F.abs(F.col("byte_diff")).desc(), F.col("window_start"), F.col(key))


def encode_json_events(edits: DataFrame) -> DataFrame:
    """Each edit as one JSON object string in ``value``; null fields are left out."""
    return edits.select(to_json_object(*EDIT_FIELDS).alias("value"))


def bot_edit_share(edits: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per event-time window: article edits, edits flagged as bot edits, and the bot share.

    Kept rows are those ``edit_bytes_by`` keeps; an edit without the bot flag
    counts as a human edit.
    """
    kept = (filter_article_edits(edits)
            .where(F.col("byteDiff").isNotNull() & F.col("timestamp").isNotNull())
            .select(F.coalesce(F.col("botEdit"), F.lit(False)).alias("bot"),
                    event_time(F.col("timestamp")).alias("event_time")))
    counts = (kept.groupBy(F.window("event_time", window).alias("window"))
              .agg(F.count(F.lit(1)).alias("edits"), F.count_if("bot").alias("bot_edits")))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "edits", "bot_edits", (F.col("bot_edits") / F.col("edits")).alias("bot_share"))


def top_titles_per_window(totals: DataFrame, k: int = 3, key: str = "title") -> DataFrame:
    """The ``k`` keys with the largest absolute change in each window, ranked from 1.

    Ties on the absolute change are broken by key in byte order.  ``totals``
    are rows of ``edit_bytes_by``; each window's group holds one row per key
    active in that window, already summed, so the ranking sort stays small.
    """
    order = Window.partitionBy("window_start").orderBy(F.abs(F.col("byte_diff")).desc(), F.col(key))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("window_start", "window_end", "rank", key, "byte_diff")
