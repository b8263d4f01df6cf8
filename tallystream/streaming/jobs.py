"""Long-running streaming jobs and the micro-batch handlers they are built from.

Each job takes its source, sink and checkpoint locations as arguments and
returns the started ``StreamingQuery``.  Topic jobs read from a broker by
default; given ``archive``, they replay recorded topic records from that
folder instead, with the same subscription rules.  All settings of
``topic_records`` can be passed to them by name, such as ``client_options`` for
the broker's client, or ``source_options={"maxOffsetsPerTrigger": "1000000"}`` to
read a backlog in bounded batches.
"""

from __future__ import annotations

from datetime import datetime, timezone
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.text import split_drop_trailing
from tallystream.operators.edits import (
    decode_messages,
    edit_bytes_by_title,
    order_edits_by_magnitude,
    parse_edit_events,
    unusable_records,
    usable_edits,
)
from tallystream.operators.windows import finalized_word_counts, tumbling_word_counts
from tallystream.operators.words import count_tokens, tokenize, word_count
from tallystream.session import scratch_dir
from tallystream.sinks.streams import (
    append_to_parquet,
    changes_to_table,
    for_each_result,
    parts_in_order,
    publish_json_events,
    publish_to_archive,
    stream_to_console,
    stream_to_json,
    with_trigger,
    write_partition,
    write_partitions,
)
from tallystream.sources.topics import check_subscribe_type, read_topic_archive, read_topic_stream
from tallystream.streaming.batches import FileBatches

BatchHandler = Callable[[DataFrame, int, datetime], None]


def topic_records(spark: SparkSession, servers: str | None, subscribe_type: str, topics: str,
                  archive: str | None = None, starting_offsets: str = "earliest",
                  client_options: dict[str, str] | None = None,
                  max_files_per_trigger: int | None = None,
                  archive_glob: str | None = None,
                  source_options: dict[str, str] | None = None) -> DataFrame:
    """Topic-record stream from a broker, or replayed from a record archive folder.

    ``archive_glob`` narrows the archive to matching file names.
    """
    check_subscribe_type(subscribe_type)
    if archive:
        return read_topic_archive(spark, archive, subscribe_type, topics, file_glob=archive_glob,
                                  max_files_per_trigger=max_files_per_trigger)
    return read_topic_stream(spark, servers, subscribe_type, topics, starting_offsets, client_options,
                             source_options)


def feed_word_count_console_job(spark: SparkSession, servers: str | None, subscribe_type: str,
                                topics: str, checkpoint: str | None, delim: str = " ",
                                trigger: str | None = None, output: str | None = None,
                                **source) -> StreamingQuery:
    """Running word counts per one-minute window of a message topic, printed whole every trigger.

    Late records always count (no watermark), so the state keeps every window.
    With ``output`` the counts that changed are merged into a table instead,
    which ``read_result`` reads.
    """
    messages = decode_messages(topic_records(spark, servers, subscribe_type, topics, **source))
    counts = tumbling_word_counts(messages, delim)
    if output:
        return changes_to_table(counts, output, ["word", "window_start", "window_end"], checkpoint, trigger)
    return stream_to_console(counts.orderBy("window_start", "word"), checkpoint, "complete", trigger)


def feed_word_count_json_job(spark: SparkSession, servers: str | None, subscribe_type: str,
                             topics: str, checkpoint: str, output_path: str, delim: str = " ",
                             delay: str = "30 seconds", trigger: str | None = None, **source) -> StreamingQuery:
    """Word counts per one-minute window under a watermark, each closed window appended once as JSON.

    State is bounded: a window's state is dropped once the watermark passes it.
    """
    messages = decode_messages(topic_records(spark, servers, subscribe_type, topics, **source))
    return stream_to_json(finalized_word_counts(messages, delim, delay=delay), output_path,
                          checkpoint, trigger)


def for_each_snapshot(messages: DataFrame, handler: BatchHandler, checkpoint: str | None = None,
                      delim: str = " ", trigger: str | None = None) -> StreamingQuery:
    """Hand ``handler`` the whole running windowed word count, sorted by word, the batch id and time, every trigger."""
    return for_each_result(tumbling_word_counts(messages, delim), handler, checkpoint,
                           "complete", trigger, order_by=["word", "window_start"])


def _batch_counts(lines: DataFrame, delim: str) -> DataFrame:
    tokens = lines.select("batch_id", F.explode(split_drop_trailing("value", delim)).alias("word"))
    return tokens.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))


def for_each_batch_counts(lines: DataFrame | FileBatches, handler: BatchHandler, checkpoint: str | None = None,
                          delim: str = " ", trigger: str | None = None) -> StreamingQuery:
    """Hand ``handler`` the sorted word counts of each batch on its own, with the batch id and time (UTC).

    The batches are the micro-batches of a stream of lines, or the numbered batches of a folder.
    Nothing carries over between batches: each is counted on its own, so no streaming state is kept.
    """
    if isinstance(lines, FileBatches):
        kept = scratch_dir(lines.spark, "batch-counts")

        def count_batches(batches: DataFrame, numbers: range, micro_batch: int) -> None:
            # Counted together; then each batch is read from its own folder.
            write_partitions(_batch_counts(batches, delim), kept, replace_all=True)
            for number, counts in parts_in_order(lines.spark, kept, "word string, count long", "batch_id", "word", numbers):
                handler(counts, number, datetime.now(timezone.utc))

        return lines.for_each(count_batches, checkpoint, trigger)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        handler(word_count(batch, delim), batch_id, datetime.now(timezone.utc))

    writer = lines.writeStream.foreachBatch(count_batch)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def write_batch_counts(lines: DataFrame | FileBatches, path: str, checkpoint: str, delim: str = " ",
                       trigger: str | None = None) -> StreamingQuery:
    """Save each batch's word counts under ``path/batch_id=N``.

    The batches are the micro-batches of a stream of lines, or the numbered batches of a folder.
    A batch replayed after a failure overwrites its own partition, so the
    folder never holds a batch twice.
    """
    if isinstance(lines, FileBatches):
        return lines.for_each(lambda batches, numbers, micro_batch: write_partitions(_batch_counts(batches, delim), path),
                              checkpoint, trigger)

    def save(batch: DataFrame, batch_id: int) -> None:
        # Order inside the saved files carries no meaning, so the batch is not sorted.
        write_partition(count_tokens(tokenize(batch, delim)), path, batch_id)

    writer = lines.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def directory_word_count_job(spark: SparkSession, watch_dir: str, output_dir: str, checkpoint: str,
                             delim: str = " ", trigger: str | None = None,
                             files_per_batch: int = 1) -> StreamingQuery:
    """Watch a folder and save the word counts of every batch of new files under its batch id.

    Files already in the folder are read too, oldest first; ``files_per_batch``
    files make one batch.  Restarting on the same checkpoint resumes
    after the last committed batch.
    """
    return write_batch_counts(FileBatches(spark, watch_dir, files_per_batch), output_dir, checkpoint, delim, trigger)


def edit_activity_by_title_job(spark: SparkSession, servers: str | None, subscribe_type: str,
                               topic: str, checkpoint: str | None, window: str = "1 minute",
                               trigger: str | None = None, output: str | None = None,
                               **source) -> StreamingQuery:
    """Net bytes changed per article title and minute, largest changes first, printed every trigger.

    Payloads are parsed against the declared event schema; edits outside the
    article namespace (a colon in the title) are left out.  With ``output`` the
    sums that changed are merged into a table instead, which ``read_result`` reads.
    """
    records = topic_records(spark, servers, subscribe_type, topic, **source)
    totals = edit_bytes_by_title(parse_edit_events(records), window)
    if output:
        return changes_to_table(totals, output, ["title", "window_start", "window_end"], checkpoint, trigger)
    return stream_to_console(order_edits_by_magnitude(totals), checkpoint, "complete", trigger)


def finalized_edit_bytes_job(spark: SparkSession, servers: str | None, subscribe_type: str,
                             topic: str, checkpoint: str, output_path: str,
                             delay: str = "30 seconds", window: str = "1 minute",
                             trigger: str | None = None, **source) -> StreamingQuery:
    """Net bytes per article title and minute under a watermark; each closed window appended once to Parquet."""
    records = topic_records(spark, servers, subscribe_type, topic, **source)
    totals = edit_bytes_by_title(parse_edit_events(records), window, watermark=delay)
    return append_to_parquet(totals, output_path, checkpoint, trigger)


def edit_feed_publish_job(events: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                          archive_out: str | None = None, trigger: str | None = "5 seconds",
                          client_options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish a stream of edit notices every ``trigger`` interval as keyless JSON records.

    ``events`` holds the edit fields (any receiver that yields them).  Records
    go to the broker topic, or, with ``archive_out``, to a topic-record archive.
    """
    if archive_out:
        return publish_to_archive(events, archive_out, topic, checkpoint, trigger)
    return publish_json_events(events, topic, servers, checkpoint, client_options, trigger)


def edit_feed_ingest_job(spark: SparkSession, servers: str | None, subscribe_type: str, topics: str,
                         checkpoint: str, events_path: str, unusable_path: str,
                         trigger: str | None = None, **source) -> tuple[StreamingQuery, StreamingQuery]:
    """Land a topic of edits as a typed table that holds each event once, and set unusable records aside.

    Returns two running queries, one per table.  Each keeps its progress under
    ``checkpoint``, so a restart neither loses nor repeats an event.  An event that is sent
    again is recognized however late, so the state grows by one digest per event.
    """
    records = topic_records(spark, servers, subscribe_type, topics, **source)
    return (append_to_parquet(usable_edits(records), events_path, f"{checkpoint}/events", trigger),
            append_to_parquet(unusable_records(records), unusable_path, f"{checkpoint}/unusable", trigger))


def edit_dead_letter_job(spark: SparkSession, servers: str | None, subscribe_type: str, topics: str,
                         dead_letter_topic: str, checkpoint: str,
                         client_options: dict[str, str] | None = None,
                         archive_out: str | None = None, trigger: str | None = None, **source) -> StreamingQuery:
    """Publish each unusable edit record, with its origin and the reason, to a dead-letter topic.

    With ``archive_out`` the records go to a topic-record archive instead of the broker.
    """
    letters = unusable_records(topic_records(spark, servers, subscribe_type, topics,
                                             client_options=client_options, **source))
    if archive_out:
        return publish_to_archive(letters, archive_out, dead_letter_topic, checkpoint, trigger)
    return publish_json_events(letters, dead_letter_topic, servers, checkpoint, client_options, trigger)
