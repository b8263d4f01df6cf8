"""Word-count queries over a folder holding ``text_files`` and ``stop_words`` tables.

``text_files`` lists landed files with their whole content; the queries split
each content into lines exactly as a text-file reader would, so they see the
same lines as a job reading the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import ordering, words
from tallystream.session import scratch_dir
from tallystream.sinks.files import write_counts_csv as save_counts_csv
from tallystream.sinks.files import write_counts_text as save_counts_text
from tallystream.sources.files import read_counts_csv, read_counts_text
from tallystream.sources.tables import load_table


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every landed file, with its path."""
    files = load_table(spark, tables_dir, "text_files").select("path", "content")
    return words.lines_from_texts(files)


def stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stop_words").select("word")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens, trailing empty tokens dropped."""
    return words.tokenize(text_lines(spark, tables_dir))


def tokenize_keep_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens, every empty token kept."""
    return words.tokenize_keep_trailing(text_lines(spark, tables_dir))


def trim_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens stripped of control characters and spaces at both ends."""
    return words.trim_tokens(words.tokenize(text_lines(spark, tables_dir)))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-split, edge-punctuation-stripped, lower-cased tokens."""
    return words.normalize_tokens(text_lines(spark, tables_dir))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized tokens less empty tokens and stop words."""
    return words.remove_stop_words(words.normalize_tokens(text_lines(spark, tables_dir)),
                                   stop_list(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of space-split tokens as written, by word."""
    return words.word_count(text_lines(spark, tables_dir))


def word_count_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of trimmed space-split tokens, by word."""
    return words.word_count_trimmed(text_lines(spark, tables_dir))


def word_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts through SQL over a view of the lines, trailing empty tokens kept; count named wc."""
    return words.word_count_sql(text_lines(spark, tables_dir), view="text_lines")


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of normalized tokens less stop words, by word."""
    return words.word_count_normalized(text_lines(spark, tables_dir), stop_list(spark, tables_dir))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in ascending byte order of word."""
    counts = words.count_tokens(words.tokenize(text_lines(spark, tables_dir)))
    return ordering.sort_by_key(counts, "word")


def word_count_lookup(spark: SparkSession, tables_dir: str, word: str = "the") -> DataFrame:
    """The count of one word; an absent word gives no row."""
    return ordering.lookup_by_key(words.word_count(text_lines(spark, tables_dir)), "word", word)


def write_counts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts saved as one headerless CSV part, then read back."""
    path = scratch_dir(spark, "counts-csv")
    save_counts_csv(words.word_count(text_lines(spark, tables_dir)), path)
    return read_counts_csv(spark, path)


def write_counts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts saved as one part of (word,count) lines, then read back."""
    path = scratch_dir(spark, "counts-text")
    save_counts_text(words.word_count(text_lines(spark, tables_dir)), path)
    return read_counts_text(spark, path)


# DuckDB restatements of the queries above, over views named after the tables.
# Lines of every landed file: byte-order mark and final terminator dropped, empty files give none.
TEXT_LINES_SQL = r"""
WITH files AS (
  SELECT path, regexp_replace(content, '^\x{FEFF}', '') AS body FROM text_files
), lines AS (
  SELECT path, unnest(regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS value
  FROM files WHERE body <> ''
)
"""

# Space-split tokens; a multi-piece line loses its trailing empty pieces.
SPACE_TOKENS_SQL = TEXT_LINES_SQL + r""", tokens AS (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
"""

TOKENIZE_SQL = SPACE_TOKENS_SQL + "SELECT word FROM tokens"

TOKENIZE_KEEP_TRAILING_SQL = TEXT_LINES_SQL + "SELECT unnest(string_split(value, ' ')) AS word FROM lines"

TRIM_TOKENS_SQL = SPACE_TOKENS_SQL + r"""
SELECT regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM tokens
"""

# Whitespace-split tokens, one edge comma and period stripped, lower-cased with
# the root-locale mappings of dotted capital I and word-final sigma spelled out.
NORMALIZED_TOKENS_SQL = TEXT_LINES_SQL + r""", raw AS (
  SELECT unnest(CASE WHEN value <> '' AND regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                                '[ \t\n\x0B\f\r]') END) AS word
  FROM lines
), stripped AS (
  SELECT regexp_replace(regexp_replace(word, '^,?\.?', ''), '\.?,?$', '') AS word FROM raw
), normalized AS (
  SELECT regexp_replace(lower(replace(word, 'İ', 'i' || chr(775))),
                        '([\pL\pM])σ([^\pL\pM]|$)', '\1ς\2', 'g') AS word
  FROM stripped
)
"""

NORMALIZE_TOKENS_SQL = NORMALIZED_TOKENS_SQL + "SELECT word FROM normalized"

REMOVE_STOP_WORDS_SQL = NORMALIZED_TOKENS_SQL + """
SELECT word FROM normalized
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""

WORD_COUNT_SQL = SPACE_TOKENS_SQL + "SELECT word, count(*) AS count FROM tokens GROUP BY word ORDER BY word"

WORD_COUNT_TRIMMED_SQL = SPACE_TOKENS_SQL + r"""
SELECT regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word, count(*) AS count
FROM tokens GROUP BY 1 ORDER BY 1
"""

WORD_COUNT_KEEP_TRAILING_SQL = TEXT_LINES_SQL + """
SELECT word, count(*) AS wc FROM (SELECT unnest(string_split(value, ' ')) AS word FROM lines)
GROUP BY word ORDER BY word
"""

WORD_COUNT_NORMALIZED_SQL = NORMALIZED_TOKENS_SQL + """
SELECT word, count(*) AS count FROM normalized
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word ORDER BY word
"""

WORD_COUNT_LOOKUP_SQL = SPACE_TOKENS_SQL + """
SELECT word, count(*) AS count FROM tokens WHERE word = 'the' GROUP BY word
"""
