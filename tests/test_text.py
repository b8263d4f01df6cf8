import random
import re

from tallystream.functions.text import split_drop_trailing, split_lines
from tallystream.operators import words


def jvm_split(line, delim):
    """Expected split rule: every match splits; trailing empties go unless only one piece."""
    pieces = re.split(delim, line)
    if len(pieces) == 1:
        return pieces
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


# The six lines that tell the four tokenizers apart; a tab is written as \t.
SIX_LINES = ["a  b", " a ", "", "  ", "\ta b\tc", "Go, go.."]


def test_four_tokenizers_differ_as_designed(spark):
    df = lines_df(spark, SIX_LINES)
    by_line = {}
    for line in SIX_LINES:
        one = lines_df(spark, [line])
        by_line[line] = (
            [r.word for r in words.tokenize(one).collect()],
            [r.word for r in words.trim_tokens(words.tokenize(one)).collect()],
            [r.word for r in words.tokenize_keep_trailing(one).collect()],
            [r.word for r in words.remove_stop_words(words.normalize_tokens(one), None).collect()],
        )
    assert by_line["a  b"] == (["a", "", "b"], ["a", "", "b"], ["a", "", "b"], ["a", "b"])
    assert by_line[" a "] == (["", "a"], ["", "a"], ["", "a", ""], ["a"])
    assert by_line[""] == ([""], [""], [""], [])
    assert by_line["  "] == ([], [], ["", "", ""], [])
    assert by_line["\ta b\tc"] == (["\ta", "b\tc"], ["a", "b\tc"], ["\ta", "b\tc"], ["a", "b", "c"])
    assert by_line["Go, go.."] == (["Go,", "go.."], ["Go,", "go.."], ["Go,", "go.."], ["go", "go."])
    assert df.count() == 6


def test_split_matches_jvm_rule_on_random_lines(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choice("ab ,") for _ in range(rng.randint(0, 7))) for _ in range(300)]
    for delim in [" ", ",", ", ", " +", "[ ,]"]:
        got = lines_df(spark, lines).select(split_drop_trailing("value", delim).alias("p")).collect()
        assert [r.p for r in got] == [jvm_split(x, delim) for x in lines], delim


def test_split_lines_handles_terminators_and_byte_order_mark(spark):
    texts = ["\ufeffl1\r\nl2\rl3\n\nl5", "", "x\n", "\ufeff", "a\r", "\n", "a\n\r"]
    got = spark.createDataFrame([(t,) for t in texts], "c string").select(split_lines("c").alias("l")).collect()
    assert [r.l for r in got] == [["l1", "l2", "l3", "", "l5"], [], ["x"], [], ["a"], [""], ["a", ""]]


def test_normalize_lowercases_by_root_locale(spark):
    df = lines_df(spark, ["İlka ΣΟΦΟΣ ΟΔΟΣ. ,Straße.,"])
    got = [r.word for r in words.normalize_tokens(df).collect()]
    # dotted capital I gains a combining dot; a word-final capital sigma becomes final sigma
    assert got == ["i\u0307lka", "\u03c3\u03bf\u03c6\u03bf\u03c2", "\u03bf\u03b4\u03bf\u03c2", "straße"]


def test_stop_words_match_exactly_as_written(spark):
    df = lines_df(spark, ["The the AND and of a,"])
    stop = spark.createDataFrame([("the",), ("The",), ("AND",), ("of",), ("of",), ("",), (" a",)], "word string")
    kept = [r.word for r in words.remove_stop_words(words.normalize_tokens(df), stop).collect()]
    assert sorted(kept) == ["a", "and", "and"]
    assert sorted(r.word for r in words.remove_stop_words(words.normalize_tokens(df), ["the"]).collect()) == \
        ["a", "and", "and", "of"]


def test_word_count_sql_binds_delimiter_as_value(spark):
    df = lines_df(spark, ["a'b'c", "a  "])
    got = {r.word: r.wc for r in words.word_count_sql(df, delim="'", view="quoted").collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "a  ": 1}
    spaced = {r.word: r.wc for r in words.word_count_sql(df, view="spaced").collect()}
    assert spaced == {"a'b'c": 1, "a": 1, "": 2}


def test_counts_sum_to_token_rows_and_sort_by_bytes(spark):
    df = lines_df(spark, ["b a", "B a", "", "é z"])
    counts = words.word_count(df).collect()
    assert [r.word for r in counts] == ["", "B", "a", "b", "z", "é"]
    assert sum(r["count"] for r in counts) == words.tokenize(df).count()


def test_empty_input_gives_empty_counts(spark):
    df = spark.createDataFrame([], "value string")
    assert words.word_count(df).count() == 0
    assert words.word_count_normalized(df, ["the"]).count() == 0
