"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a language's sample; the
language whose sample needs the fewest phrases per character wins.  A suffix
automaton of each sample finds the phrases in one pass over the text.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import named

# The sample of a language: at most so many documents, and so many characters in all.
SAMPLE_DOCS, SAMPLE_CHARS = 48, 12_000
UNDETERMINED = "und"
_ALPHABET = 60
# Texts are parsed in stretches of this length side by side; a phrase ends with its stretch.
_STRETCH, _LANES = 1000, 4096


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring; -1 where there is none."""
    steps: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at != -1 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = links[at]
        if at != -1:
            target = steps[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at != -1 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = links[at]
                links[target] = links[new] = copy
        last = new
    table = np.full((len(steps), width), -1, np.int32)
    states = np.repeat(np.arange(len(steps)), [len(row) for row in steps])
    table[states, [s for row in steps for s in row]] = [t for row in steps for t in row.values()]
    return table


class CrossParser:
    """Counts the phrases that texts need under each language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        common = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        # 0: anything that isn't a letter, 1: a letter that is rare or absent in the samples.
        self.codes = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
        for code, (letter, _) in enumerate(common.most_common(_ALPHABET), 2):
            self.codes[ord(letter)] = code
        self.width = _ALPHABET + 2
        tables, self.roots, size = [], [], 0
        for language in self.languages:
            table = suffix_automaton(self.encode(samples[language]).tolist(), self.width)
            self.roots.append(size)
            tables.append(np.where(table < 0, -1, table + size))
            size += len(table)
        self.table = np.concatenate(tables).astype(np.int32).ravel() * self.width
        self.table[self.table < 0] = -1
        self.roots = np.array(self.roots, np.int32)[:, None] * self.width

    def encode(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]

    def phrases(self, encoded: list[np.ndarray]) -> np.ndarray:
        """Phrases by language and text."""
        owners = np.concatenate([np.full(-(-len(x) // _STRETCH), i) for i, x in enumerate(encoded)]
                                or [np.zeros(0)]).astype(int)
        stretches = [x[i:i + _STRETCH] for x in encoded for i in range(0, len(x), _STRETCH)]
        totals = np.zeros((len(self.languages), len(encoded)), np.int64)
        order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
        for first in range(0, len(order), _LANES):
            lanes = order[first:first + _LANES]
            sizes = np.array([len(stretches[i]) for i in lanes])
            columns = np.zeros((sizes[0], len(lanes)), np.int32)
            for lane, i in enumerate(lanes):
                columns[:sizes[lane], lane] = stretches[i]
            counts = np.ones((len(self.languages), len(lanes)), np.int64)
            states = np.repeat(self.roots, len(lanes), 1)
            live = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
            for column, n in zip(columns, live):
                symbols = column[:n]
                following = self.table[states[:, :n] + symbols]
                ended = following < 0
                counts[:, :n] += ended
                restarted = np.maximum(self.table[self.roots + symbols], self.roots)
                states[:, :n] = np.where(ended, restarted, following)
            np.add.at(totals.T, owners[lanes], counts.T)
        return totals

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it won, from 0 to 1."""
        encoded = [self.encode(t or "") for t in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rates = self.phrases(encoded) / np.maximum([len(x) for x in encoded], 1)
        best = rates.argmin(0)
        lettered = np.array([bool(x.any()) for x in encoded], bool)
        ranked = np.sort(rates, 0)
        second = ranked[1] if len(ranked) > 1 else ranked[0] + 1
        margin = np.where(lettered, 1 - ranked[0] / np.maximum(second, 1e-9), 0.0)
        return ([self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)],
                margin)


@lru_cache(2)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded sample of text per language, the same for the same table.

    Takes ``docs`` documents per language in hash order and an equal share of ``chars``
    characters from each.
    """
    text, lang = named(text_col), named(lang_col)
    order = Window.partitionBy("lang").orderBy("place", "text")
    rows = (labelled.where(lang.isNotNull() & text.rlike(r"\p{L}"))
            .select(lang.alias("lang"), F.xxhash64(text).alias("place"),
                    F.substring(text, 1, chars).alias("text"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs).collect())
    samples: dict[str, str] = {}
    for language in {row.lang for row in rows}:
        own = sorted((row.n, row.text) for row in rows if row.lang == language)
        share = -(-chars // len(own))
        samples[language] = "\n".join(text[:share] for _, text in own)
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, str],
                       text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` from samples of text per language.

    The score is how many fewer phrases the winner needs than the runner-up, as a share.
    A text that is null or has no letter gets ``und`` and 0.
    """
    fixed = tuple(sorted(samples.items()))

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = _parser(fixed).predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(predict, "struct<lang:string,score:double>")(named(text_col))
    return (docs.withColumn("lang_pred", found)
            .withColumn("lang_score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.lang")))
