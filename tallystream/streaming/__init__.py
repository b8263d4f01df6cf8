"""Structured Streaming jobs: topic word counts, folder word counts and edit activity."""

from tallystream.streaming.busiest import busiest_titles_job
from tallystream.streaming.jobs import (
    directory_word_count_job,
    edit_activity_by_title_job,
    edit_feed_publish_job,
    feed_word_count_console_job,
    feed_word_count_json_job,
    finalized_edit_bytes_job,
    for_each_batch_counts,
    for_each_snapshot,
    topic_records,
    write_batch_counts,
)
from tallystream.streaming.runs import run_to_end
from tallystream.streaming.slides import sliding_word_counts_job, timed_folder_counts_job

__all__ = [
    "directory_word_count_job", "edit_activity_by_title_job", "edit_feed_publish_job",
    "feed_word_count_console_job", "feed_word_count_json_job", "finalized_edit_bytes_job",
    "for_each_snapshot", "topic_records",
    "run_to_end", "busiest_titles_job", "sliding_word_counts_job", "timed_folder_counts_job",
]
