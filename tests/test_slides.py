"""Folder counts per interval and sliding window, handed to user code."""

import os
import time

import pytest

from tallystream.streaming import slides
from tallystream.streaming.runs import run_to_end

HOUR = 3600


def land(folder, name, text, seconds):
    """A file that was last modified at the given time."""
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(text)
    os.utime(path, (seconds, seconds))


@pytest.fixture
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.mkdir(folder)
    return folder


def collector(fail_at=None):
    """A handler that keeps what it gets, in order, and can fail once."""
    handed = []

    def handler(counts, end):
        if fail_at and len(handed) == fail_at[0]:
            fail_at.clear()
            raise RuntimeError("made to fail by the test")
        handed.append((int(end.timestamp()), [tuple(row) for row in counts.collect()]))
    return handed, handler


def test_words_slide_out_with_zeros(spark, scratch, landing):
    start = int(time.time()) // HOUR * HOUR - 4 * HOUR
    land(landing, "1", "a\nb", start + 60)
    land(landing, "2", "b the\nc", start + HOUR)
    expected = [(start + HOUR, [("a", 1), ("b", 1)]), (start + 2 * HOUR, [("a", 1), ("b", 2), ("c", 1)]),
                (start + 3 * HOUR, [("a", 0), ("b", 1), ("c", 1)]), (start + 4 * HOUR, [("a", 0), ("b", 0), ("c", 0)])]
    stop = spark.createDataFrame([("the",)], "word string")

    def run(handler, name, idle=True):
        run_to_end(slides.sliding_word_counts_job(spark, landing, handler, f"{scratch}/{name}", "2 hours", "1 hour", stop,
                                                  idle=idle, trigger="availableNow"))

    handed, handler = collector(fail_at := [2])
    with pytest.raises(Exception, match="made to fail"):
        run(handler, "restarted")
    assert handed == expected[:2] and not fail_at
    run(handler, "restarted")  # the micro-batch is repeated with the same slides
    assert handed[2:6] == expected

    handed, handler = collector()
    run(handler, "pausing", idle=False)
    assert handed == expected[:3]
    land(landing, "3", "d", start + 3 * HOUR + 5)
    run(handler, "pausing", idle=False)
    assert handed[3] == (start + 4 * HOUR, [("a", 0), ("b", 0), ("c", 0), ("d", 1)])


def test_intervals_are_counted_alone(spark, scratch, landing):
    start = 1_700_000_000 // HOUR * HOUR
    land(landing, "1", "b a  \n\nB b", start)
    land(landing, "2", "b", start + HOUR - 1)
    land(landing, "3", "a", start + 3 * HOUR)
    land(landing, "4", "", start + 5 * HOUR)
    handed, handler = collector()

    def run():
        run_to_end(slides.timed_folder_counts_job(spark, landing, handler, f"{scratch}/checkpoint", "1 hour",
                                                  trigger="availableNow"))
    run()
    assert handed == [(start + HOUR, [("", 1), ("B", 1), ("a", 1), ("b", 3)]), (start + 4 * HOUR, [("a", 1)])]
    land(landing, "5", "late", start + 60)
    run()
    assert handed[2:] == [(start + 5 * HOUR, [("late", 1)])]


def test_the_clock_ends_an_interval_without_new_files(spark, scratch, landing):
    handed, handler = collector()
    query = slides.timed_folder_counts_job(spark, landing, handler, f"{scratch}/checkpoint", "3 seconds")
    try:
        land(landing, "1", "a", int(time.time()))
        deadline = time.time() + 60
        while not handed and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert [rows for _, rows in handed] == [[("a", 1)]]


def test_an_interval_reads_only_its_own_rows(spark, scratch, landing):
    for n in range(3):
        land(landing, str(n), "a b", 1_700_000_000 // HOUR * HOUR + n * HOUR)
    read = []
    run_to_end(slides.timed_folder_counts_job(spark, landing, lambda counts, end: read.append(counts.inputFiles()),
                                              f"{scratch}/checkpoint", "1 hour", trigger="availableNow"))
    assert len(read) == 3 and all(len(files) == 1 for files in read)
