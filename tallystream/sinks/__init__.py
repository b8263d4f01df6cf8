"""Writers: word-count files and stream sinks."""

from tallystream.sinks.files import write_counts_csv, write_counts_text
from tallystream.sinks.results import read_result
from tallystream.sinks.streams import (
    append_to_parquet,
    as_window_struct,
    for_each_result,
    publish_json_events,
    publish_to_archive,
    changes_to_table,
    snapshot_to_table,
    stream_to_console,
    stream_to_json,
    with_trigger,
    write_partition,
)

__all__ = [
    "write_counts_csv", "write_counts_text", "append_to_parquet", "as_window_struct",
    "for_each_result", "publish_json_events", "publish_to_archive", "snapshot_to_table",
    "changes_to_table", "read_result",
    "stream_to_console", "stream_to_json", "with_trigger", "write_partition",
]
