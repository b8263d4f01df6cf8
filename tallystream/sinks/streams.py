"""Stream sinks.  Each starts a query and returns its ``StreamingQuery``.

``trigger`` is ``None`` (next micro-batch as soon as the last ends),
``"availableNow"`` (process what is there, then stop), ``"once"``, or a
processing-time interval such as ``"5 seconds"``.  Every sink keeps its
progress in ``checkpoint``, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from datetime import datetime, timezone
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallystream.sinks.results import merge_result, replace_result

# Print every row of the result table, not only the first twenty.
ALL_ROWS = 2**31 - 1
# Rows that one task sorts in no time.
SMALL_PART = 200_000


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    if trigger is None:
        return writer
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def _checkpointed(writer: DataStreamWriter, checkpoint: str | None) -> DataStreamWriter:
    return writer.option("checkpointLocation", checkpoint) if checkpoint else writer


def stream_to_console(result: DataFrame, checkpoint: str | None = None, mode: str = "complete",
                      trigger: str | None = None, num_rows: int = ALL_ROWS) -> StreamingQuery:
    """Print the result table each trigger with untruncated cells.

    Without a checkpoint location each start begins afresh.
    """
    writer = (result.writeStream.outputMode(mode).format("console")
              .option("truncate", "false").option("numRows", str(num_rows)))
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def as_window_struct(counts: DataFrame, name: str = "win") -> DataFrame:
    """Fold ``window_start`` / ``window_end`` back into one struct column ``name``."""
    others = [c for c in counts.columns if c not in ("window_start", "window_end")]
    first, rest = others[0], others[1:]
    return counts.select(first, F.struct(F.col("window_start").alias("start"),
                                         F.col("window_end").alias("end")).alias(name), *rest)


def stream_to_json(counts: DataFrame, path: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Append each finalized window once to JSON files under ``path``.

    Rows carry their window as a ``win`` struct of start and end.  The file
    sink's log and the checkpoint make a restart write no row twice.
    """
    writer = (as_window_struct(counts).writeStream.outputMode("append").format("json")
              .option("path", path))
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def append_to_parquet(rows: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Append each micro-batch's new rows to Parquet files under ``path`` exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def snapshot_to_table(result: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Replace the table at ``path`` with the complete result after every trigger.

    Read it with ``read_result``, which gives the last whole result even after a write has failed.
    """
    writer = result.writeStream.outputMode("complete").foreachBatch(lambda rows, batch_id: replace_result(rows, path))
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def changes_to_table(result: DataFrame, path: str, keys: list[str], checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Merge the rows of an aggregate that a trigger changed into the table at ``path``, by their ``keys``.

    What a trigger writes depends on what changed, not on the size of the table.  Read it with
    ``read_result``.  A query that starts without a checkpoint starts the table afresh too.
    """
    def merge(changed: DataFrame, batch_id: int) -> None:
        merge_result(changed, path, keys, afresh=batch_id == 0)

    writer = result.writeStream.outputMode("update").foreachBatch(merge)
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def for_each_result(result: DataFrame, handler: Callable[[DataFrame, int, datetime], None],
                    checkpoint: str | None = None, mode: str = "complete",
                    trigger: str | None = None, order_by: list[str] | None = None) -> StreamingQuery:
    """Hand ``handler`` the result of every trigger, sorted by ``order_by``, with its batch id and time (UTC)."""
    def call(batch: DataFrame, batch_id: int) -> None:
        handler(batch.orderBy(*order_by) if order_by else batch, batch_id, datetime.now(timezone.utc))

    writer = result.writeStream.outputMode(mode).foreachBatch(call)
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def write_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=N``, replacing an earlier write of that batch."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def write_partitions(rows: DataFrame, path: str, part: str = "batch_id", replace_all: bool = False) -> None:
    """Write rows under a folder for each value of ``part``, replacing earlier writes of these values, or of all.

    A small part is one file.
    """
    mode = "static" if replace_all else "dynamic"
    (rows.hint("rebalance", F.col(part)).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(part).parquet(path))


def parts_in_order(spark: SparkSession, path: str, schema: str, part: str, order: str,
                   values: Iterable[int] | None = None) -> Iterator[tuple[int, DataFrame]]:
    """Each of ``values`` (or all that were written) with its rows from ``write_partitions``, sorted by ``order``.

    A part reads nothing but its own folder.  A small one is sorted where it is read, without a shuffle.
    """
    sizes = dict(spark.read.schema(f"{part} long").parquet(path).groupBy(part).count().collect())
    for value in sorted(sizes) if values is None else values:
        if value in sizes:
            rows = spark.read.schema(schema).parquet(f"{path}/{part}={value}")
            yield value, (rows.coalesce(1) if sizes[value] <= SMALL_PART else rows).orderBy(order)
        else:
            yield value, spark.createDataFrame([], schema)


def _json_records(rows: DataFrame) -> DataFrame:
    """Each row, whatever its columns, as one JSON object string; null fields are left out."""
    return rows.select(F.to_json(F.struct("*")).alias("value"))


def publish_json_events(events: DataFrame, topic: str, servers: str, checkpoint: str,
                        client_options: dict[str, str] | None = None,
                        trigger: str | None = None) -> StreamingQuery:
    """Publish each event of a stream to ``topic`` as a keyless JSON string.

    Needs the Kafka connector on the classpath; ``client_options`` get the
    ``kafka.`` prefix.
    """
    writer = (_json_records(events).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for key, value in (client_options or {}).items():
        writer = writer.option(key if key.startswith("kafka.") else f"kafka.{key}", value)
    return with_trigger(_checkpointed(writer, checkpoint), trigger).start()


def publish_to_archive(events: DataFrame, path: str, topic: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Record each event of a stream as a keyless JSON topic record in a Parquet archive.

    The archive holds the topic-record columns a broker would return for the
    published message (topic, key, value, timestamp), so it can be replayed
    with ``read_topic_archive``.
    """
    records = _json_records(events).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"))
    return append_to_parquet(records, path, checkpoint, trigger)
