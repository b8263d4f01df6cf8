"""Benchmark passages against a search that tries every place."""

import random
import re

import pytest

from tallystream.llm.benchmark_passages import benchmark_overlap

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, size, slack):
    rows = []
    for doc_id, text in docs:
        words, hit, exact, near = words_of(text), set(), set(), set()
        for item_id, item_text in items:
            item = words_of(item_text)
            for start in range(max(1, len(item) - size + 1) if item else 0):
                window = item[start:start + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        exact |= {str(item_id)} if item_id is not None else set()
                for at in range(-slack, len(words)) if slack else ():
                    if all(w in words[max(0, at + i - slack):max(0, at + i + slack + 1)] for i, w in enumerate(window)):
                        near.add(str(item_id))
        rows.append((doc_id, len(words), len(hit), sorted(exact), sorted(near - exact)))
    return sorted(rows, key=repr)


def found(spark, docs, items, **options):
    result = benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options)
    return sorted((tuple(r) for r in result.collect()), key=repr)


@pytest.mark.parametrize("size", [1, 3, 10])
def test_exact_passages_equal_a_full_search(spark, size):
    rng = random.Random(size)
    text = lambda n: " ".join(rng.choice("a b C c É é ß2 x-y d. e".split()) for _ in range(n))
    items = [(i, text(rng.randrange(16))) for i in range(12)] + [(3, text(12)), (90, None), (91, "--"), (None, text(11))]
    docs = [(i, text(rng.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"{text(5)}; {t.upper() if t.isascii() else t} {text(4)}") for i, (_, t) in enumerate(items) if t]
    docs += [(7, docs[7][1]), (7, docs[8][1]), (200, None), (201, ""), (202, " .. "), (203, text(3) + " " + text(9) * 300)]
    assert found(spark, docs, items, size=size) == brute_force(docs, items, size, 0)


def test_near_passages_allow_words_to_move(spark):
    item = "the quick brown fox jumps over the lazy dog today"
    docs = [(1, f"so {item} again"), (2, "the quick brown old fox jumps over the lazy dog today"),
            (3, "quick the brown fox jumps over the dog lazy today"), (4, "the quick brown fox sat down"),
            (5, "the quick brown one two three four fox jumps over the lazy dog today")]
    rows = {r[0]: r[2:] for r in found(spark, docs, [(1, item)], slack=1)}
    assert rows[1] == (10, ["1"], [])
    assert rows[2] == rows[3] == (0, [], ["1"])
    assert rows[4] == rows[5] == (0, [], [])


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [], [])]


def test_other_columns_do_not_disturb(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "x")], "doc_id long, text string, term int, words string")
    items = spark.createDataFrame([(1, "b c", 5)], "item_id long, text string, item int")
    assert [tuple(r) for r in benchmark_overlap(docs, items).collect()] == [(1, 3, 2, ["1"], [])]
