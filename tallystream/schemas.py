"""Declared schemas of every record the jobs read or write.

Nothing is inferred: CSV and JSON inputs bind to these types, by position for
CSV and by key name for JSON.
"""

from pyspark.sql import types as T

# One exam sat by one student; student_id repeats once per exam.
EXAM_RESULT = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("student_name", T.StringType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("exam_date", T.DateType()),
    T.StructField("exam_points", T.IntegerType()),
])

# Course catalogue: a pass needs strictly more points than mark_min.
COURSE = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("mark_max", T.IntegerType()),
    T.StructField("mark_min", T.IntegerType()),
])

# Word counts as saved and loaded by the file sinks and sources.
WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])

# The thirteen fields of an edit event, under their JSON key names.
EDIT_EVENT = T.StructType([
    T.StructField("botEdit", T.BooleanType()),
    T.StructField("byteDiff", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("diffUrl", T.StringType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("special", T.BooleanType()),
    T.StructField("state", T.ArrayType(T.StringType())),
    T.StructField("summary", T.StringType()),
    T.StructField("talk", T.BooleanType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("unPatrolled", T.BooleanType()),
    T.StructField("user", T.StringType()),
])

# A message-topic record in the layout a topic reader returns.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
