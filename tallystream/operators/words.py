"""Word-count operators over DataFrames of text lines.

Lines are a DataFrame with a string column (``value`` by default).  Tokens are
a DataFrame with one column ``word``, one row per occurrence.  Counting is a
plain ``groupBy``: each task pre-aggregates its own tokens before the shuffle,
so even a word that makes up a third of all tokens reaches its reducer as one
partial count per map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.text import (
    WHITESPACE,
    normalize_token,
    split_drop_trailing,
    split_keep_trailing,
    split_lines,
    trim_control,
)

# Word counts through SQL: the lines are a named view, and the delimiter and
# the view name are bound as parameters, never pasted into the text.
WORD_COUNT_SQL = """
SELECT word, count(*) AS wc
FROM (SELECT explode(split(value, :delim, -1)) AS word FROM IDENTIFIER(:view))
GROUP BY word
ORDER BY word
"""


def lines_from_texts(texts: DataFrame, content: str = "content",
                     keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per line of each whole text in ``content``, as column ``value``.

    Lines end at line feed, carriage return plus line feed, or a lone carriage
    return; a leading byte-order mark and a final terminator add nothing, and
    an empty text has no lines.  ``keep`` columns are carried along.
    """
    return texts.select(*keep, F.explode(split_lines(content)).alias("value"))


def tokenize(lines: DataFrame, delim: str = " ", col: str = "value") -> DataFrame:
    """One row per token; trailing empty tokens of a multi-piece line are dropped."""
    return lines.select(F.explode(split_drop_trailing(col, delim)).alias("word"))


def tokenize_keep_trailing(lines: DataFrame, delim: str = " ", col: str = "value") -> DataFrame:
    """One row per piece of the split, empty pieces included."""
    return lines.select(F.explode(split_keep_trailing(col, delim)).alias("word"))


def trim_tokens(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Each token stripped of characters U+0000 to U+0020 at both ends; empty results stay."""
    return tokens.select(trim_control(col).alias("word"))


def normalize_tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """Tokens split at single whitespace characters, stripped of one edge comma and period, lower-cased."""
    # Normalizing inside the generator computes it once per token even when a
    # later filter on the word is pushed down by the optimizer.
    return lines.select(F.explode(F.transform(split_drop_trailing(col, WHITESPACE), normalize_token))
                        .alias("word"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame | Iterable[str] | None,
                      col: str = "word") -> DataFrame:
    """Drop empty tokens and tokens equal to a stop entry, compared exactly as written.

    ``stop_words`` is a list of strings, or a DataFrame whose first column holds
    the entries.  A DataFrame list is joined with a left anti join,
    which Spark turns into a broadcast when the measured size allows it.
    """
    kept = tokens.where(F.col(col) != "")
    if stop_words is None:
        return kept
    if isinstance(stop_words, DataFrame):
        entries = stop_words.select(F.col(stop_words.columns[0]).alias(col)).where(F.col(col).isNotNull())
        return kept.join(entries, on=col, how="left_anti")
    entries = sorted({w for w in stop_words if w is not None})
    return kept.where(~F.col(col).isin(entries)) if entries else kept


def file_keywords(lines: DataFrame, stop_words: DataFrame | Iterable[str] | None = None,
                  per_file: int = 10, col: str = "value") -> DataFrame:
    """The ``per_file`` words of each ``path`` that set it apart from the other files, best first.

    A word scores its count in the file times the logarithm of (files with words / files
    with this word), rounded to six decimals; equal scores rank by word.
    """
    words = F.explode(F.transform(split_drop_trailing(col, WHITESPACE), normalize_token)).alias("word")
    counts = remove_stop_words(lines.select("path", words), stop_words).groupBy("path", "word").count()
    files = counts.agg(F.count_distinct("path")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.round(F.col("count") * F.ln(F.lit(files) / F.col("files")), 6)
    order = Window.partitionBy("path").orderBy(F.col("score").desc(), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= per_file).select("path", "rank", "word", "count", "score"))


def count_tokens(tokens: DataFrame, col: str = "word", name: str = "count") -> DataFrame:
    """One row per distinct token with its number of occurrences (bigint)."""
    return tokens.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, delim: str = " ", col: str = "value") -> DataFrame:
    """Counts of tokens exactly as written, ascending by word."""
    return count_tokens(tokenize(lines, delim, col)).orderBy("word")


def word_count_trimmed(lines: DataFrame, delim: str = " ", col: str = "value") -> DataFrame:
    """Counts of tokens stripped of control characters and spaces at their ends, ascending by word."""
    return count_tokens(trim_tokens(tokenize(lines, delim, col))).orderBy("word")


def word_count_sql(lines: DataFrame, delim: str = " ", view: str = "lines",
                   col: str = "value") -> DataFrame:
    """Counts through SQL over the lines registered as temp view ``view``; the count is ``wc``.

    Every piece of the split counts, trailing empty pieces too.
    """
    lines.select(F.col(col).alias("value")).createOrReplaceTempView(view)
    return lines.sparkSession.sql(WORD_COUNT_SQL, args={"delim": delim, "view": view})


def word_count_normalized(lines: DataFrame, stop_words: DataFrame | Iterable[str] | None = None,
                          col: str = "value") -> DataFrame:
    """Counts of normalized tokens less empty tokens and stop words, ascending by word."""
    tokens = remove_stop_words(normalize_tokens(lines, col), stop_words)
    return count_tokens(tokens).orderBy("word")
