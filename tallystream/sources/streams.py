"""Streaming readers for watched folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How old a file in a watched folder may be, relative to the newest one,
# before the folder stream ignores and forgets it; large, so that no landed file is skipped.
MAX_FILE_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_by_few_tasks(spark: SparkSession) -> None:
    """Let each task of this session look up many files, where Spark would start a task for each of up to 10,000.

    A stream reads this setting of its session again in every micro-batch, so it stays.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > few:
        spark.conf.set(LISTING_TASKS, str(few))


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     with_path: bool = False, max_file_age: str = MAX_FILE_AGE,
                     with_time: bool = False) -> DataFrame:
    """Stream the lines of files as they appear under ``path``, sub-folders included.

    Files already present are read first, oldest modification time first.
    Each file is read once, even across restarts on one checkpoint.  With
    ``max_files_per_trigger`` = 1 every micro-batch holds exactly one file.

    The stream remembers the name of each file that is younger than ``max_file_age``
    (such as ``"30d"``).  Set it where a folder is watched for long and files never arrive
    later than that; by default none is forgotten.  ``with_time`` adds the time at which the
    line's file was last modified, as ``timestamp``.
    """
    _list_by_few_tasks(spark)
    reader = (spark.readStream
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", max_file_age)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(path)
    extra = [F.col("_metadata.file_path").alias("path")] if with_path else []
    times = [F.col("_metadata.file_modification_time").alias("timestamp")] if with_time else []
    return lines.select(*extra, "value", *times) if extra or times else lines
