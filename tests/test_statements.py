"""Every ready query against its DuckDB statement, on the small and the odd tables."""

import os

import pytest

from row_compare import duckdb_rows, normalized
from tallystream.plans import edits, exams, words

# Queries whose row order is part of the result.
ORDERED = [
    (exams.pass_percentage, exams.PASS_REPORT_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.sort_by_key, words.WORD_COUNT_SQL),
    (words.word_count_normalized, words.WORD_COUNT_NORMALIZED_SQL),
    (edits.order_edits_by_magnitude, edits.EDITS_BY_MAGNITUDE_SQL),
    (edits.edit_activity_by_title_job, edits.EDITS_BY_MAGNITUDE_SQL),
]


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.001"), os.path.join(base, "odd")]


@pytest.mark.parametrize("query,statement", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_ordered_query_keeps_statement_order(spark, tables_dir, query, statement):
    got = [tuple(normalized(x) for x in r) for r in query(spark, tables_dir).collect()]
    want = [tuple(normalized(x) for x in r) for r in duckdb_rows(tables_dir, statement)]
    assert got == want
