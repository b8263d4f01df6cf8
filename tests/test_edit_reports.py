import datetime
import json
import os

from tallystream.operators import edits, exams, words
from tallystream.streaming import jobs
from tallystream.streaming.runs import run_to_end
from tallystream.schemas import TOPIC_RECORD

UTC = datetime.timezone.utc
MINUTE = 60_000


def records(spark, payloads):
    """Topic records of made-up edits; dicts become JSON."""
    rows = []
    for offset, payload in enumerate(payloads):
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        rows.append(("edits", 0, offset, datetime.datetime.fromtimestamp(offset, UTC), 0, None,
                     None if text is None else bytearray(text.encode())))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def edit(title, user, millis, size):
    return {"title": title, "user": user, "timestamp": millis, "byteDiff": size}


def test_only_whole_json_objects_and_fields_of_the_declared_type_are_read(spark):
    # Deliberately corrupted payloads, made up for the test.
    broken = ['{"title":"A"} junk', '{"title":"A"},{"title":"B"}', "{'title':'A'}", '["A"]', '"A"', "", None]
    rows = edits.read_edit_records(records(spark, [
        {"title": {"x": 1}, "user": 5, "byteDiff": 1.5, "minor": "true", "state": ["a", None], "summary": "s"},
        {"Title": "A", "state": [], "timestamp": 2**70},
        *broken])).select("edit.*", "reason").collect()
    assert (rows[0].title, rows[0].user, rows[0].byteDiff, rows[0].minor) == (None,) * 4
    assert (rows[0].state, rows[0].summary) == (["a", None], "s")
    assert (rows[1].title, rows[1].state, rows[1].timestamp) == (None, [], None)
    assert [r.reason for r in rows] == ["no title"] * 2 + ["unparseable"] * len(broken)
    assert all(value is None for row in rows[2:] for value in row[:-1])


def test_times_beyond_the_calendar_are_null(spark):
    frame = edits.parse_edit_events(records(spark, [edit("A", "u", 2**62, 1), edit("A", "u", 0, 1)]))
    assert [r.event_time is None for r in edits.with_event_time(frame).collect()] == [True, False]


def test_events_sent_again_after_a_restart_are_landed_once(spark, scratch):
    feed, out, aside, progress = (os.path.join(scratch, name) for name in ("feed", "out", "aside", "progress"))
    for _ in range(2):
        records(spark, [edit("A", "u", 0, 1), edit("A", "u", 0, 1), edit("A ", "u", 0, 1), "no json"]).write.mode(
            "append").parquet(feed)
        for query in jobs.edit_feed_ingest_job(spark, None, "subscribe", "edits", progress, out, aside,
                                               archive=feed, trigger="availableNow"):
            run_to_end(query)
    assert sorted(r.title for r in spark.read.parquet(out).collect()) == ["A", "A "]
    assert [r.reason for r in spark.read.parquet(aside).collect()] == ["unparseable"] * 2


def test_keywords_set_files_apart(spark):
    lines = spark.createDataFrame([("f", "b a a common"), ("g", "common the"), ("h", "the")], "path string, value string")
    got = [tuple(r) for r in words.file_keywords(lines, ["the"], per_file=2).orderBy("path", "rank").collect()]
    assert got == [("f", 1, "a", 2, 1.386294), ("f", 2, "b", 1, 0.693147), ("g", 1, "common", 1, 0.0)]


def test_transcripts_and_first_attempts_count_a_day_once(spark):
    # Students, courses and scores are made up for the test.
    results = spark.createDataFrame([
        (1, 10, "1/2/2025", 30), (1, 10, "01/02/2025", 35), (1, 10, "3/2/2025", 80), (2, 10, "1/2/2025", 50),
        (2, 99, "1/2/2025", 50), (2, 10, "31/02/2025", 50), (3, 10, "1/2/2025", None), (None, 10, "1/2/2025", 1)],
        "student_id long, course_id long, exam_date string, exam_points int")
    courses = spark.createDataFrame([(10, "Maths", 100, 40)] * 2, "course_id long, course_name string, mark_max int, mark_min int")
    lines = exams.judge_result_lines(results, courses)
    assert sorted(r.reason for r in lines.where("reason IS NOT NULL").collect()) == [
        "no date", "no points", "no student", "unknown course"]
    got = sorted(tuple(r) for r in exams.student_transcripts(lines.where("reason IS NULL"), courses).collect())
    day = datetime.date(2025, 2, 1)
    assert got == sorted([(1, 10, 100, 40, 2, 80, datetime.date(2025, 2, 3)), (2, 10, 100, 40, 1, 50, day)] * 2)
    rates = exams.first_attempt_pass_rates(results, courses).collect()
    assert [tuple(r) for r in rates] == [(10, "Maths", 3, 1, 1 / 3, 1, 80.0)] * 2
