import datetime
import os

import pytest
from pyspark.errors import AnalysisException

from tallystream.sinks.files import write_counts_csv, write_counts_text

ODD_WORDS = ["", "a,b", 'say "hi"', "tab\there", "(x)", " edge ", "back\\slash", "x,", "é"]


def odd_counts(spark):
    return spark.createDataFrame([(w, i + 1) for i, w in enumerate(ODD_WORDS)], "word string, count bigint")


def part_files(path):
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_saving_to_an_existing_path_fails_and_keeps_it(spark, scratch):
    out = os.path.join(scratch, "taken")
    os.makedirs(out)
    with open(os.path.join(out, "keep.txt"), "w") as f:
        f.write("mine")
    with pytest.raises(AnalysisException):
        write_counts_csv(odd_counts(spark), out)
    with pytest.raises(AnalysisException):
        write_counts_text(odd_counts(spark), out)
    assert os.listdir(out) == ["keep.txt"]
