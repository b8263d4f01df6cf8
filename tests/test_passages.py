"""Copied passages against a search that compares all runs."""

import datetime
import os
import random

import pytest

from tallystream.operators.passages import copied_passages
from tallystream.plans.jobs import copied_passages_job
from tallystream.session import OPEN_COST
from tallystream.sources.tables import load_table

FILES = "path string, modified_at timestamp, content string"


def plain_search(files, length):
    seen, rows = {}, []
    for path, _, content in sorted(files, key=lambda f: (f[1], f[0].encode())):
        words = (content or "").encode().removeprefix(b"\xef\xbb\xbf").split()
        runs = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        previous = None
        for at, run in enumerate(runs):
            source = seen.get(run)
            if source and source == previous:
                rows[-1][2] += 1
            elif source:
                rows.append([path, at + 1, length, source])
            previous = source
        for run in runs:
            seen.setdefault(run, path)
    return sorted(map(tuple, rows))


def search(files, length):
    return sorted(tuple(r) for r in copied_passages(files, length).collect())


@pytest.mark.parametrize("length", [1, 2, 5])
def test_passages_of_made_up_files(spark, length):
    rng = random.Random(length)
    day = lambda n: datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)
    files = [(f"/f{i}", day(rng.randrange(4)), " ".join(rng.choice("abcdé") for _ in range(rng.randrange(40)))) for i in range(25)]
    files += [("/copy", day(5), "﻿" + files[3][2].replace(" ", "\r\n ")), ("/none", day(1), None), ("/self", day(1), "x y z x y z " * 9)]
    found = search(spark.createDataFrame(files, FILES), length)
    assert found == plain_search(files, length) and found


def test_passages_of_the_small_tables(spark):
    for folder in ("sf0.001", "odd"):
        files = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "text_files").select("path", "modified_at", "content")
        found = search(files, 20)
        assert found == plain_search([tuple(r) for r in files.collect()], 20) and found


def test_texts_are_split_into_words_once(spark, capsys):
    at = datetime.datetime(2026, 5, 4)
    files = spark.createDataFrame([("/a", at, "a b c d"), ("/a", at, "a b c d"), ("/b", at, "x a b c"), ("/none", at, None)], FILES)
    passages = copied_passages(files, 3)
    passages.explain()
    assert "MapInArrow" not in capsys.readouterr().out  # what follows reads the stored runs
    assert [tuple(r) for r in passages.collect()] == [("/b", 2, 3, "/a")]


def test_a_file_that_is_listed_twice_copies_nothing_from_itself(spark):
    at = datetime.datetime(2026, 5, 4)
    assert search(spark.createDataFrame([("/a", at, "a b c d")] * 2 + [("/empty", at, "")], FILES), 3) == []


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for n in range(60):
        with open(f"{scratch}/in/{n:02}.txt", "w") as file:
            file.write(f"{n} a b c")
    before = {name: spark.conf.get(name, None) for name in (OPEN_COST, "spark.sql.files.maxPartitionBytes")}
    spark.conf.unset(OPEN_COST)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    spark.sparkContext.setJobGroup(scratch, "passages")
    try:
        copied_passages_job(spark, f"{scratch}/in", f"{scratch}/out", 3)
        assert spark.conf.get(OPEN_COST, None) is None
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert spark.read.parquet(f"{scratch}/out").count() == 59
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 15
