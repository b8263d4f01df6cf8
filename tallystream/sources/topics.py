"""Message-topic sources: a live broker, or an archive of recorded topic records.

Both return DataFrames in the topic-record layout (topic, partition, offset,
timestamp, timestampType, key, value), so everything downstream is the same
whichever source feeds it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.schemas import TOPIC_RECORD

# The three ways a reader may name its topics.
SUBSCRIBE_TYPES = ("assign", "subscribe", "subscribePattern")


def check_subscribe_type(subscribe_type: str) -> str:
    """Return ``subscribe_type`` if it is assign, subscribe or subscribePattern, else raise."""
    if subscribe_type not in SUBSCRIBE_TYPES:
        raise ValueError(f"subscription mode must be one of {', '.join(SUBSCRIBE_TYPES)}, "
                         f"not {subscribe_type!r}")
    return subscribe_type


def topic_options(servers: str, subscribe_type: str, topics: str, starting_offsets: str = "latest",
                  client_options: dict[str, str] | None = None,
                  source_options: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the Kafka source; client settings get the ``kafka.`` prefix that it expects."""
    client = {key if key.startswith("kafka.") else f"kafka.{key}": value
              for key, value in (client_options or {}).items()}
    return {"kafka.bootstrap.servers": servers, check_subscribe_type(subscribe_type): topics,
            "startingOffsets": starting_offsets, **client, **(source_options or {})}


def read_topic_stream(spark: SparkSession, servers: str, subscribe_type: str, topics: str,
                      starting_offsets: str = "latest",
                      client_options: dict[str, str] | None = None,
                      source_options: dict[str, str] | None = None) -> DataFrame:
    """Stream records of a broker's topics by assignment, subscription or pattern.

    ``client_options`` go to the client, ``source_options`` to Spark's source, such as
    ``maxOffsetsPerTrigger``, which bounds a micro-batch when a backlog is read.  Reading
    starts at ``starting_offsets`` (latest by default).  Needs the Kafka connector on the
    classpath.
    """
    return spark.readStream.format("kafka").options(**topic_options(
        servers, subscribe_type, topics, starting_offsets, client_options, source_options)).load()


def subscription_filter(subscribe_type: str, topics: str):
    """Column predicate selecting the records a subscription would receive."""
    check_subscribe_type(subscribe_type)
    if subscribe_type == "subscribe":
        return F.col("topic").isin([t.strip() for t in topics.split(",") if t.strip()])
    if subscribe_type == "subscribePattern":
        return F.col("topic").rlike(f"^(?:{topics})$")
    assignment = json.loads(topics)
    predicate = F.lit(False)
    for topic, partitions in assignment.items():
        predicate = predicate | ((F.col("topic") == topic) & F.col("partition").isin(list(partitions)))
    return predicate


def read_topic_archive(spark: SparkSession, path: str, subscribe_type: str, topics: str,
                       stream: bool = True, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay recorded topic records (Parquet in topic-record layout) from ``path``.

    The subscription selects records exactly as a broker subscription would.
    As a stream, files already in the folder are read first and files added
    later arrive in later micro-batches; ``file_glob`` picks files of ``path``,
    or whole folders of part files, by their name; ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(TOPIC_RECORD)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(f"{path.rstrip('/')}/{file_glob}" if file_glob else path)
    return records.where(subscription_filter(subscribe_type, topics))
