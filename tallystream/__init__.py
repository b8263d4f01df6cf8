"""tallystream: word counts, exam pass reports and edit-activity streams on Spark.

Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL expressions, so the same transform serves a batch read and a
Structured Streaming read, and Catalyst plans the work.

Modules:

- ``functions``: column expressions (tokenizing, pass marks, JSON events).
- ``operators``: DataFrame transforms (word counts, exam reports, edit sums,
  time windows, ordering and lookups).
- ``sources`` / ``sinks``: readers and writers for text, CSV, JSON, topic
  records and stream outputs.
- ``streaming``: long-running jobs and micro-batch handlers.
- ``plans``: ready-made queries over a folder of Parquet tables.
"""

from tallystream.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
