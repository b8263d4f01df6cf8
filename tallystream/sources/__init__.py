"""Readers: text folders, typed CSV, saved counts, topic streams and Parquet tables."""
from tallystream.sources.streams import read_text_stream
from tallystream.sources.tables import load_table
from tallystream.sources.topics import check_subscribe_type, read_topic_archive, read_topic_stream

__all__ = [
    
     "read_text_stream", "load_table",
    "check_subscribe_type", "read_topic_archive", "read_topic_stream",
]
