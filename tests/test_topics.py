import datetime
import os

import pytest

from tallystream.operators import edits
from tallystream.schemas import EDIT_EVENT, TOPIC_RECORD
from tallystream.sources.topics import check_subscribe_type, read_topic_archive, topic_options
from tallystream.streaming import jobs
from tallystream.streaming.runs import run_to_end

UTC = datetime.timezone.utc


def record_archive(spark, folder):
    # Records of three made-up topics in the layout a topic reader returns.
    rows = [("words", 0, 0, "a b"), ("words", 1, 0, "b"), ("words-old", 0, 0, "x"), ("edits", 0, 0, "{}")]
    spark.createDataFrame(
        [(t, p, o, datetime.datetime(2026, 5, 4, 0, 0, 30, tzinfo=UTC), 0, None, bytearray(v.encode()))
         for t, p, o, v in rows], TOPIC_RECORD).coalesce(1).write.parquet(folder)


def test_only_three_subscription_modes_are_accepted():
    for mode in ("assign", "subscribe", "subscribePattern"):
        assert check_subscribe_type(mode) == mode
    with pytest.raises(ValueError):
        check_subscribe_type("subscribeAll")


def test_archive_replay_selects_like_a_subscription(spark, scratch):
    folder = os.path.join(scratch, "topics")
    record_archive(spark, folder)

    def topics(mode, spec):
        return sorted((r.topic, r.partition) for r in
                      read_topic_archive(spark, folder, mode, spec, stream=False).collect())

    assert topics("subscribe", "words,edits") == [("edits", 0), ("words", 0), ("words", 1)]
    assert topics("subscribePattern", "words.*") == [("words", 0), ("words", 1), ("words-old", 0)]
    assert topics("assign", '{"words": [1], "edits": [0]}') == [("edits", 0), ("words", 1)]


def test_console_job_runs_over_a_replayed_topic(spark, scratch):
    folder = os.path.join(scratch, "topics")
    record_archive(spark, folder)
    query = jobs.feed_word_count_console_job(spark, None, "subscribe", "words", None,
                                             archive=folder, trigger="availableNow")
    run_to_end(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) > 0
    with pytest.raises(ValueError):
        jobs.feed_word_count_console_job(spark, None, "everything", "words", None, archive=folder)


def test_published_events_read_back_as_keyless_json_records(spark, scratch):
    events = spark.createDataFrame(
        [(False, 12, "#en", "u", False, False, [], "fix", False, 1_000, "Page", True, "me")], EDIT_EVENT)
    src = os.path.join(scratch, "events")
    events.write.parquet(src)
    stream = spark.readStream.schema(EDIT_EVENT).parquet(src)
    out = os.path.join(scratch, "published")
    run_to_end(jobs.edit_feed_publish_job(stream, "article-edits", os.path.join(scratch, "ck"),
                                          archive_out=out, trigger="availableNow"))
    records = read_topic_archive(spark, out, "subscribe", "article-edits", stream=False)
    row = records.collect()[0]
    assert row.key is None and row.topic == "article-edits"
    assert [tuple(r) for r in edits.parse_edit_events(records).collect()] == [tuple(events.first())]


def test_client_settings_get_a_prefix_and_source_settings_do_not():
    got = topic_options("broker:9092", "subscribe", "edits", client_options={"security.protocol": "SSL"},
                        source_options={"maxOffsetsPerTrigger": "1000"})
    assert got == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "edits", "startingOffsets": "latest",
                   "kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000"}


def test_a_backlog_is_read_in_bounded_batches(spark, scratch):
    folder = os.path.join(scratch, "topics")
    record_archive(spark, f"{scratch}/one-file")
    spark.read.parquet(f"{scratch}/one-file").repartition(3).write.parquet(folder)
    query = jobs.feed_word_count_console_job(spark, None, "subscribe", "words", None, archive=folder,
                                             max_files_per_trigger=1, trigger="availableNow")
    run_to_end(query)
    assert len({p["batchId"] for p in query.recentProgress}) >= 3
