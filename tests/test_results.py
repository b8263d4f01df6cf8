"""Result tables that stay readable while they are written."""

import glob

import pytest
from pyspark.sql import functions as F

from tallystream.sinks.results import merge_result, read_result, replace_result

COUNTS = "word string, minute int, wc long"


def rows(spark, path):
    return sorted((tuple(r) for r in read_result(spark, path).collect()), key=repr)


def test_a_failed_write_leaves_the_result_before(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_result(spark, scratch)
    good = [("a", 1, 2), (None, 1, 1)]
    for _ in range(4):
        replace_result(spark.createDataFrame(good, COUNTS), scratch)
        broken = spark.range(100).select(F.lit("b").alias("word"), F.lit(1).alias("minute"),
                                         F.when(F.col("id") < 99, 1).otherwise(F.raise_error(F.lit("made to fail"))).alias("wc"))
        for write in (lambda: replace_result(broken, scratch), lambda: merge_result(broken, scratch, ["word", "minute"])):
            with pytest.raises(Exception, match="made to fail"):
                write()
            assert rows(spark, scratch) == sorted(good, key=repr)


def test_merges_write_only_what_changed(spark, scratch):
    expected = {}
    for step in range(9):
        changed = [("a", step // 2, step), (None, 0, -step), (f"only {step}", 7, 1)]
        expected |= {(word, minute): wc for word, minute, wc in changed}
        for _ in range(2 if step == 3 else 1):  # a repeated merge changes nothing
            merge_result(spark.createDataFrame(changed, COUNTS).coalesce(1), scratch, ["word", "minute"], step == 0, fold_after=4)
        assert rows(spark, scratch) == sorted(((*key, wc) for key, wc in expected.items()), key=repr)
    assert all(spark.read.parquet(folder).count() == 3 for folder in glob.glob(f"{scratch}/changes/*"))
    merge_result(spark.createDataFrame([("new", 1, 1)], COUNTS), scratch, ["word", "minute"], afresh=True)
    assert rows(spark, scratch) == [("new", 1, 1)]
