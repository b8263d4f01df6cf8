"""Passages of benchmark items in documents, found through a positional inverted index.

The index holds the place of every word of the documents that also stands in a benchmark
item.  Items are cut into windows of ``size`` words.  The search starts from the list of a
window's rarest word: each place, less the word's offset in the window, is a place where the
whole window may begin.  These places are intersected with the list of the second-rarest
word, and what is left with the lists of all other words.  A match is *exact* if every word
has its place, and *near* if every word stands at most ``slack`` words from it.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.

- A null or empty text has no words, and an item without words matches nothing.
- An item of fewer than ``size`` words is one window of its own length.
- Documents that repeat an id are separate documents.  Items that repeat an id are one item.
  The passages of an item without an id count as hit, but no id is listed for them.
- Columns besides ids and texts are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_WINDOW = 63  # found words are marked in the bits of a long


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def fold_case(word: Column) -> Column:
    """A-Z in lower case and nothing else; the slow ``translate`` sees only words that ``lower`` changes."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def index_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words of all items with their places, and the distinct words with a number each."""
    placed = (items.select(F.monotonically_increasing_id().alias("item"), "item_id",
                           split_words(F.col("text")).alias("words"))
              .select("item", "item_id", F.size("words").alias("n_words"),
                      F.posexplode("words").alias("place", "word"))
              .withColumn("word", fold_case(F.col("word"))))
    placed = stored(placed, "item-words")
    # The empty word, number -1, stands for the end of a text.
    terms = (placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id())
             .union(placed.sparkSession.createDataFrame([("", -1)], "word string, term long")))
    terms = stored(terms, "item-terms")
    return placed.join(terms, "word").drop("word"), terms


def index_documents(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index: ``doc`` (a number for each row), ``doc_id``, ``term`` and ``position``.

    Every text ends with the term -1, whose position is therefore the number of words.
    """
    placed = (docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id",
                          F.array_append(split_words(F.col("text")), "").alias("words"))
              .select("doc", "doc_id", F.posexplode("words").alias("position", "word"))
              .withColumn("word", fold_case(F.col("word"))))
    return stored(placed.join(terms, "word").select("doc", "doc_id", "term", "position"), "word-index")


def item_windows(item_words: DataFrame, index: DataFrame, size: int) -> DataFrame:
    """Each window of each item that can occur: ``words`` holds its words, rarest first."""
    counts = index.where("term >= 0").groupBy("term").agg(F.count("*").alias("count"))
    following = Window.partitionBy("item").orderBy("place").rowsBetween(0, size - 1)
    word = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term")
    return (item_words.join(counts, "term", "left")
            .withColumn("words", F.sort_array(F.collect_list(word).over(following)))
            .where((F.col("place") <= F.greatest(F.col("n_words") - size, F.lit(0)))
                   & (F.col("words")[0]["count"] > 0))
            .select("item", "item_id", F.col("place").alias("start"), "words"))


def _intersect(found: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """The windows in ``found`` whose ``wanted`` words all stand near their places in the document.

    ``found`` has a row for each window (``item``, ``start``) and place (``doc``, ``at``) where it may begin.
    """
    key = ["doc", "item", "start", "at"]
    shifts = F.array(*[F.lit(s) for s in range(-slack, slack + 1)])
    places = (found.select(*key, F.size("wanted").alias("n_wanted"), F.explode("wanted").alias("word"))
              .select(*key, "n_wanted", "word", F.explode(shifts).alias("shift"))
              .select(*key, "n_wanted", "shift", F.col("word.term").alias("term"),
                      (F.col("word.place") - F.col("start")).alias("offset"))
              .withColumn("position", F.col("at") + F.col("offset") + F.col("shift")))
    bit = F.expr("shiftleft(1L, offset)")
    return (places.join(index.select("doc", "term", "position"), ["doc", "term", "position"])
            .groupBy(*key, "n_wanted")
            .agg(F.bit_or(bit).alias("near"), F.bit_or(F.when(F.col("shift") == 0, bit).otherwise(0)).alias("exact"))
            .where(F.bit_count("near") == F.col("n_wanted"))
            .select(*key, (F.bit_count("exact") == F.col("n_wanted")).alias("exact")))


def find_passages(item_words: DataFrame, index: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """Every occurrence of a window: ``doc``, ``item_id``, ``at`` (its first word), ``length`` and ``exact``."""
    if not 0 < size <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words, not {size}")
    windows = stored(item_windows(item_words, index, size), "item-windows")
    rarest = F.col("words")[0]
    # A window of one word wants that word again.
    second = F.slice("words", F.least(F.size("words"), F.lit(2)), F.lit(1))
    starts = (windows.select("item", "start", rarest["term"].alias("term"), rarest["place"].alias("place"),
                             second.alias("wanted"))
              .join(index, "term")
              .withColumn("at", F.col("position") - F.col("place") + F.col("start")).where("at >= 0"))
    seconds = windows.select(second[0]["term"].alias("term")).distinct()
    likely = stored(_intersect(starts, index.join(seconds, "term", "left_semi"), slack).drop("exact"),
                    "likely-passages")
    # Only documents with a likely passage are looked at again.
    again = index.join(stored(likely.select("doc").distinct(), "likely-documents"), "doc", "left_semi")
    wanted = windows.select("item", "start", "item_id", F.col("words").alias("wanted"))
    found = _intersect(likely.join(wanted, ["item", "start"]), again, slack)
    return (found.join(wanted, ["item", "start"])
            .select("doc", "item_id", "at", F.size("wanted").alias("length"), "exact"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """For each document, how much of it stands in benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``item_ids`` (items with
    an exact match, sorted as strings) and ``near_item_ids`` (items with a near match only).
    """
    item_words, terms = index_items(items)
    index = index_documents(docs, terms)
    found = stored(find_passages(item_words, index, size, slack), "passages")
    earlier = Window.partitionBy("doc").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    hits = (found.where("exact").select("doc", "at", "length").distinct()
            .withColumn("new", end - F.greatest("at", F.coalesce(F.max(end).over(earlier), F.lit(0))))
            .groupBy("doc").agg(F.sum(F.greatest("new", F.lit(0))).alias("n_hit")))
    name = F.col("item_id").cast("string")
    matched = found.groupBy("doc").agg(F.collect_set(F.when(F.col("exact"), name)).alias("exact_ids"),
                                       F.collect_set(name).alias("all_ids"))
    none = F.array().cast("array<string>")
    ids = F.coalesce("exact_ids", none)
    return (index.where("term = -1").select("doc", "doc_id", F.col("position").cast("long").alias("n_words"))
            .join(hits, "doc", "left").join(matched, "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.array_sort(ids).alias("item_ids"),
                    F.array_sort(F.array_except(F.coalesce("all_ids", none), ids)).alias("near_item_ids")))
