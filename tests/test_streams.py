import datetime
import json
import os

from tallystream.operators import edits, windows
from tallystream.plans import edits as edit_plans
from tallystream.plans import feeds
from tallystream.schemas import EDIT_EVENT
from tallystream.sinks.results import read_result
from tallystream.sinks.streams import (append_to_parquet, changes_to_table, snapshot_to_table, stream_to_json,
                                       write_partition)
from tallystream.sources.streams import read_text_stream
from tallystream.streaming import jobs
from tallystream.streaming.runs import run_to_end

MESSAGE = "value string, timestamp timestamp"
UTC = datetime.timezone.utc


def at(seconds):
    return datetime.datetime.fromtimestamp(seconds, UTC)


def drop_file(spark, folder, name, rows):
    spark.createDataFrame([(v, at(s)) for v, s in rows], MESSAGE).coalesce(1) \
        .write.parquet(os.path.join(folder, name))


def message_stream(spark, folder):
    return (spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


# Late-data sequence: one file per trigger, one-minute windows, 30 s watermark.
LATE_FILES = [
    [("a b", 10), ("a", 50)],
    [("b", 80)],
    [("a", 55)],
    [("c", 150)],
    [("c", 160)],
    [("a", 20)],
]


def test_watermark_closes_windows_once_and_drops_late_records(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, rows in enumerate(LATE_FILES):
        drop_file(spark, src, f"f{i}", rows)
    counts = windows.finalized_word_counts(message_stream(spark, src))
    out = os.path.join(scratch, "out")
    run_to_end(append_to_parquet(counts, out, os.path.join(scratch, "ck"), "availableNow"))
    got = {(r.word, r.window_start.minute, r.wc) for r in spark.read.parquet(out).collect()}
    assert got == {("a", 0, 3), ("b", 0, 1), ("b", 1, 1)}


def test_complete_mode_counts_every_late_record(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, rows in enumerate(LATE_FILES):
        drop_file(spark, src, f"f{i}", rows)
    counts = windows.tumbling_word_counts(message_stream(spark, src))
    out = os.path.join(scratch, "out")
    run_to_end(snapshot_to_table(counts, out, os.path.join(scratch, "ck"), "availableNow"))
    got = {(r.word, r.window_start.minute, r.wc) for r in read_result(spark, out).collect()}
    assert got == {("a", 0, 4), ("b", 0, 1), ("b", 1, 1), ("c", 2, 2)}


def test_minute_boundaries_are_half_open(spark):
    df = spark.createDataFrame([("x", at(59.999)), ("x", at(60.0))], MESSAGE)
    got = sorted((r.window_start.second + 60 * r.window_start.minute, r.wc)
                 for r in windows.tumbling_word_counts(df).collect())
    assert got == [(0, 1), (60, 1)]


def test_restart_on_checkpoint_neither_loses_nor_repeats(spark, scratch):
    src, ck, out = (os.path.join(scratch, n) for n in ("src", "ck", "out"))
    drop_file(spark, src, "f0", [("a b", 10), ("a", 70)])
    counts = windows.tumbling_word_counts(message_stream(spark, src))
    run_to_end(changes_to_table(counts, out, ["word", "window_start", "window_end"], ck, "availableNow"))
    drop_file(spark, src, "f1", [("a", 15), ("b", 75)])
    counts = windows.tumbling_word_counts(message_stream(spark, src))
    run_to_end(changes_to_table(counts, out, ["word", "window_start", "window_end"], ck, "availableNow"))
    got = {(r.word, r.window_start.minute, r.wc) for r in read_result(spark, out).collect()}
    assert got == {("a", 0, 2), ("b", 0, 1), ("a", 1, 1), ("b", 1, 1)}


def test_json_sink_writes_each_closed_window_once_across_restarts(spark, scratch):
    src, ck, out = (os.path.join(scratch, n) for n in ("src", "ck", "out"))
    drop_file(spark, src, "f0", [("a", 10), ("a", 100)])
    for _ in range(2):
        counts = windows.finalized_word_counts(message_stream(spark, src))
        run_to_end(stream_to_json(counts, out, ck, "availableNow"))
    rows = spark.read.schema("word string, win struct<start:timestamp,end:timestamp>, wc bigint").json(out).collect()
    assert [(r.word, r.win.start.minute, r.win.end.minute, r.wc) for r in rows] == [("a", 0, 1, 1)]


def test_sliding_counts_with_zeros_reproduce_four_slides(spark):
    # Window 4 s, slide 2 s: a and b at 0 s, b and c at 2 s, horizon at 8 s.
    df = spark.createDataFrame([("a b", at(0)), ("b c", at(2))], MESSAGE)
    counts = windows.sliding_word_counts(df, None, length="4 seconds", slide="2 seconds")
    filled = windows.sliding_word_counts_with_zeros(counts, slide="2 seconds", length="4 seconds",
                                                    horizon=at(8))
    got = sorted((int(r.window_end.timestamp()), r.word, r["count"]) for r in filled.collect())
    assert got == [(2, "a", 1), (2, "b", 1),
                   (4, "a", 1), (4, "b", 2), (4, "c", 1),
                   (6, "a", 0), (6, "b", 1), (6, "c", 1),
                   (8, "a", 0), (8, "b", 0), (8, "c", 0)]


def test_sliding_counts_run_as_a_stream(spark, scratch):
    src = os.path.join(scratch, "src")
    drop_file(spark, src, "f0", [("The cat, the dog.", 3600)])
    stop = spark.createDataFrame([("the",)], "word string")
    counts = windows.sliding_word_counts(message_stream(spark, src), stop)
    out = os.path.join(scratch, "out")
    run_to_end(snapshot_to_table(counts, out, os.path.join(scratch, "ck"), "availableNow"))
    got = sorted((r.word, r.window_start.hour) for r in read_result(spark, out).collect())
    assert got == [("cat", 0), ("cat", 22), ("dog", 0), ("dog", 22)]


def test_edit_parsing_tolerates_bad_payloads_and_sums_signed_bytes(spark):
    good = {"botEdit": False, "byteDiff": 500, "channel": "#en", "diffUrl": "u", "minor": False,
            "special": False, "state": ["A", "B"], "summary": 'say "hi"\n', "talk": False,
            "timestamp": 59_999, "title": "Page", "unPatrolled": True, "user": "u1", "new": True}
    # Payloads below are made up for the test, including the deliberately broken ones.
    payloads = [
        json.dumps(good),
        json.dumps({**good, "byteDiff": -500, "timestamp": 30_000}),
        json.dumps({**good, "byteDiff": 7, "timestamp": 60_000}),
        json.dumps({**good, "byteDiff": "12"}),
        json.dumps({**good, "title": "Talk:Page"}),
        json.dumps({**good, "title": "Ratio 3:2 in art"}),
        json.dumps({k: v for k, v in good.items() if k != "title"}),
        '{"botEdit": false, "byteDiff": 3',
        "not json: Page",
        "",
        None,
    ]
    records = spark.createDataFrame([(None if p is None else bytearray(p.encode()), at(0)) for p in payloads],
                                    "value binary, timestamp timestamp")
    parsed = edits.parse_edit_events(records)
    rows = parsed.collect()
    assert len(rows) == len(payloads)
    assert rows[0].state == ["A", "B"] and rows[0].summary == 'say "hi"\n'
    assert rows[3].byteDiff is None and rows[3].title == "Page"
    assert all(all(v is None for v in r) for r in rows[7:])
    assert edits.filter_article_edits(parsed).count() == 4
    sums = sorted((r.window_start.minute, r.title, r.byte_diff) for r in edits.edit_bytes_by_title(parsed).collect())
    assert sums == [(0, "Page", 0), (1, "Page", 7)]


def test_a_payload_counts_only_if_all_of_it_is_one_object(spark):
    # Payloads made up for the test, most of them deliberately broken.
    whole = ['{"title":"A"}', ' {"title":"A","x":1,"x":2} ', '{"title":"A","byteDiff":"3","botEdit":1,"timestamp":1.0,"user":5}',
             '{"title":"A","byteDiff":99999999999999999999,"state":["a",1]}']
    broken = ['{"title":"A"}] rest', '{"title":"A"},{"title":"B"}', '{"title":"A"} x', '[{"title":"A"}]', '{"title":"A"},',
              "{'title':'A'}", '{"title":"A","byteDiff":NaN}', '{"title":"A"', '5', 'null', '{"title":"A"},{"_mark":1}]']
    rows = edits.parse_edit_events(spark.createDataFrame([(p,) for p in whole + broken], "value string")).collect()
    empty = dict.fromkeys(EDIT_EVENT.fieldNames())
    assert [r.asDict() for r in rows] == [empty | {"title": "A"}] * len(whole) + [empty] * len(broken)


def test_json_events_round_trip(spark):
    rows = [(False, 5, "#en", "u", True, False, ["x"], "s\\", False, 1, "T", None, "me")]
    df = spark.createDataFrame(rows, EDIT_EVENT)
    back = edits.parse_edit_events(edits.encode_json_events(df)).collect()
    assert [tuple(r) for r in back] == rows


def test_directory_job_counts_each_file_alone(spark, scratch):
    watch, out, ck = (os.path.join(scratch, n) for n in ("watch", "out", "ck"))
    os.makedirs(watch)
    for i, text in enumerate(["a a b\n", "", "b  c"]):
        path = os.path.join(watch, f"f{i}.txt")
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    run_to_end(jobs.directory_word_count_job(spark, watch, out, ck, trigger="availableNow"))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("batch_id", "word", "count").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (2, "", 1), (2, "b", 1), (2, "c", 1)]
    lines = read_text_stream(spark, watch)
    assert lines.isStreaming and lines.columns == ["value"]


def test_bot_share_counts_unflagged_edits_as_human(spark):
    rows = [(True, 5, 1_000, "A"), (False, 3, 2_000, "B"), (None, 1, 3_000, "C"), (True, 1, 61_000, "Talk:D")]
    df = spark.createDataFrame(rows, "botEdit boolean, byteDiff bigint, timestamp bigint, title string")
    got = [(r.edits, r.bot_edits, r.bot_share) for r in edits.bot_edit_share(df).collect()]
    assert got == [(3, 1, 1 / 3)]


def test_feeds_stored_as_folders_of_part_files_are_read_whole(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for feed in ("word_feed", "edit_feed"):
        spark.read.parquet(f"{source}/{feed}.parquet").repartition(3).write.parquet(f"{scratch}/{feed}.parquet")
    for query in (feeds.tumbling_word_counts, feeds.stream_to_json, edit_plans.edit_bytes_by_title):
        whole, parts = (query(spark, folder).collect() for folder in (source, scratch))
        assert whole and sorted(map(repr, whole)) == sorted(map(repr, parts))


def test_handlers_get_the_time_and_a_replayed_batch_replaces_its_rows(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w") as file:
        file.write("b a a\n")
    seen = []
    lines = read_text_stream(spark, scratch)
    run_to_end(jobs.for_each_batch_counts(
        lines, lambda counts, batch, time: seen.append(([tuple(r) for r in counts.collect()], batch, time)),
        trigger="availableNow"))
    (counts, batch, time), = seen
    assert (counts, batch) == ([("a", 2), ("b", 1)], 0)
    assert abs(datetime.datetime.now(UTC) - time) < datetime.timedelta(minutes=5)
    rows = spark.createDataFrame([("a", 1)], "word string, count long")
    for _ in range(2):
        write_partition(rows, f"{scratch}/out", 0)
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_many_files_are_counted_at_once_as_numbered_batches(spark, scratch):
    watch, out, ck = (os.path.join(scratch, n) for n in ("watch 1", "out", "ck"))
    os.makedirs(watch)

    def land(texts, start):
        for i, text in enumerate(texts, start):
            path = os.path.join(watch, f"f [{i}].txt")
            with open(path, "w") as f:
                f.write(text)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))

    def run():
        run_to_end(jobs.directory_word_count_job(spark, watch, out, ck, trigger="availableNow"))

    def counts():
        return sorted(tuple(r) for r in spark.read.parquet(out).select("batch_id", "word", "count").collect())

    land(["a a b", "", "b", "", "c"], 0)
    run()
    assert [name for name in os.listdir(f"{ck}/commits") if name.isdigit()] == ["0"]  # one micro-batch for all
    expected = [(0, "a", 2), (0, "b", 1), (2, "b", 1), (4, "c", 1)]
    assert counts() == expected
    land(["", "d"], 5)
    run()
    assert counts() == [*expected, (6, "d", 1)]
    for name in ("1", ".1.crc"):  # as if the last micro-batch had failed at its end
        os.remove(os.path.join(ck, "commits", name))
    run()
    assert counts() == [*expected, (6, "d", 1)]
