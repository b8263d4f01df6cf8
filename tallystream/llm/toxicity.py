"""Toxicity scores by votes of the nearest labelled examples under TF-IDF cosine."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallystream.llm.frames import named

# Examples kept of each class (clean, toxic), picked by hash; other labelled rows only count.
EXAMPLES = (6000, 1500)
NEIGHBOURS = 15
THRESHOLD = 0.7

# A term's frequencies in the classes count as if it had been seen this often more, at the
# rate of the whole sample, so that rare terms don't pass for telling ones.
_PRIOR_COUNT = 10
# The most frequent terms only count for examples that blocks cannot rule out, the others through their postings.
_FREQUENT = 4096
_BATCH = 16
_BLOCK = 16          # examples in a block
_FIRST = 32          # examples compared first, if blocks leave many more
_TEXTS = 256         # texts that are Python strings at a time
_PART = 500          # examples whose terms are sorted at a time
_ROUNDING = 2e-5     # cosines are compared with five digits
_MAX_WORDS = 200_000
_WORDS = re.compile(r"[^\W\d_]+").findall


def word_terms(word: str) -> list[str]:
    """A word's terms: the word itself and its beginnings, which inflected forms share."""
    return [f"{word}$", *(word[:i] for i in range(4, min(len(word), 8) + 1))]


def _contrast(with_1: np.ndarray, n1: int, with_0: np.ndarray, n0: int) -> np.ndarray:
    """Squared log ratio of each term's frequencies in the two classes; 1 if there is one class."""
    if not n1 or not n0:
        return np.ones(len(with_1))
    prior_1, prior_0 = _PRIOR_COUNT * n1 / (n1 + n0), _PRIOR_COUNT * n0 / (n1 + n0)
    return (np.log((with_1 + prior_1) / (n1 + prior_1)) - np.log((with_0 + prior_0) / (n0 + prior_0))) ** 2


def count_terms(texts: pa.Array) -> pa.Array:
    """Each text as the hashes of its terms, in order, and how often it has each of them."""
    known, found = {}, []
    for text in texts.to_pylist():
        if len(known) >= _MAX_WORDS:
            known.clear()
        words = Counter(_WORDS((text or "").lower()))
        terms = [known.get(word) or known.setdefault(word, _term_hashes(word)) for word in words]
        hashes, places = np.unique(np.fromiter(chain.from_iterable(terms), np.uint64), return_inverse=True)
        times = np.repeat(np.fromiter(words.values(), np.float32, len(words)), [len(t) for t in terms])
        found.append((hashes.tobytes(), np.bincount(places, times, len(hashes)).astype(np.float32).tobytes()))
    return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], ["terms", "counts"])


def _numbers(values: pa.BinaryArray, kind: type) -> np.ndarray:
    """All numbers that an array's bytes hold, one value's after the other's."""
    edges = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]].view(kind) if len(values) and data else np.zeros(0, kind)


def _term_hashes(word: str) -> tuple[int, ...]:
    return tuple(xxh3_64_intdigest(term) for term in word_terms(word))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class NeighbourIndex:
    """Labelled examples as TF-IDF vectors over all their words and word beginnings.

    Most words of a text have nothing to do with toxicity.  A term's weight therefore also
    grows with the contrast between its frequencies in toxic and in clean examples.
    ``weights`` give the share of each class among all labelled rows, so that votes
    stand for the whole table although both classes are sampled alike.

    Examples with the same heaviest term stand together, in blocks.  Each block knows the largest
    weight that any of its examples gives to each frequent term, and so the highest cosine that a
    text can have with them.  Only blocks that can still hold one of the nearest examples are compared.
    """

    def __init__(self, examples: pa.Table, weights: dict[int, float]):
        """``examples`` has ``id``, ``label``, ``key`` (orders equal ones), ``terms`` and ``counts`` as of ``count_terms``."""
        n = len(examples)
        labels, keys = examples["label"].to_numpy(), examples["key"].to_numpy()
        per_class = Counter(labels.tolist())
        # Part by part and without copies, since the terms of all examples take much memory.
        parts = examples.select(["terms", "counts"]).to_batches(_PART)
        first = np.cumsum([0, *map(len, parts)])
        hashes = (np.unique(_numbers(part["terms"], np.uint64)) for part in parts)
        self.hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        terms = [np.searchsorted(self.hashes, _numbers(part["terms"], np.uint64)).astype(np.int32) for part in parts]
        where = [np.repeat(np.arange(len(part), dtype=np.int32), pc.binary_length(part["terms"]).to_numpy() // 8) for part in parts]

        # Terms are numbered by falling frequency.
        df, with_1 = np.zeros(len(self.hashes), int), np.zeros(len(self.hashes))
        for start, rows, found in zip(first, where, terms):
            df += np.bincount(found, minlength=len(df))
            with_1 += np.bincount(found, (labels[start:] == 1)[rows], len(df))
        order = np.argsort(-df, kind="stable")
        self.numbers = np.empty(len(df), np.int32)
        self.numbers[order] = np.arange(len(df), dtype=np.int32)
        df, with_1 = df[order], with_1[order]
        self.term_weights = ((np.log((1 + n) / (1 + df)) + 1)
                             * _contrast(with_1, per_class[1], df - with_1, per_class[0])).astype(np.float32)

        heaviest, known, values = np.full(n, -1), np.zeros(n, bool), []
        for i, (start, part, rows) in enumerate(zip(first, parts, where)):
            terms[i] = self.numbers[terms[i]]
            values.append(self._normed(rows, terms[i], _numbers(part["counts"], np.float32), len(part)))
            by_value = np.argsort(values[i], kind="stable")
            heaviest[start + rows[by_value]] = terms[i][by_value]
            known[start + rows[values[i] > 0]] = True
        together = np.lexsort((keys, heaviest))
        place = np.empty(n, np.int32)
        place[together] = np.arange(n, dtype=np.int32)
        self.ids = examples["id"].to_numpy()[together]
        self.toxic = (labels == 1)[together].astype(float)
        self.votes = np.array([weights[y] / per_class[y] for y in labels[together].tolist()])
        # Without a known word a text is like the examples that have none, or like any example.
        alike = (~known if not known.all() else known)[together]
        self.bare_score = self._share(self.toxic[alike], self.votes[alike])

        # By term: the example's number and its weight, side by side, so that both are read at once.
        self.starts = np.concatenate([[0], np.cumsum(df)])
        self.postings, free = np.empty((self.starts[-1], 2), np.float32), self.starts[:-1].copy()
        for start, rows, found, weight in zip(first, where, terms, values):
            by_term = np.argsort(found, kind="stable")
            own, sizes = np.unique(found, return_counts=True)
            at = _ranges(free[own], sizes)
            self.postings[at, 0], self.postings[at, 1] = place[start + rows[by_term]], weight[by_term]
            free[own] += sizes
        self.n_blocks = -(-n // _BLOCK)
        self._forget_words()

    def _forget_words(self) -> None:
        """The known terms of word ``n`` of ``_words`` are ``_terms[_edges[n]:_edges[n + 1]]``."""
        self._words: dict[str, int] = {}
        self._terms, self._edges = array("i"), array("q", [0])

    @cached_property
    def frequent(self) -> np.ndarray:
        """The weights of the most frequent terms, by example and term; made where it is used."""
        n = min(_FREQUENT, len(self.starts) - 1)
        matrix = np.zeros((self.n_blocks * _BLOCK, n), np.float32)
        for term in range(n):  # one by one, since the places of all would take more memory than the matrix
            where, values = self.postings[self.starts[term]:self.starts[term + 1]].T
            matrix[where.astype(int), term] = values
        return matrix

    @cached_property
    def block_maxima(self) -> np.ndarray:
        """The largest weight of each frequent term in each block, by term and block."""
        return self.frequent.reshape(self.n_blocks, _BLOCK, -1).max(axis=1).T.copy()

    @staticmethod
    def _share(toxic: np.ndarray, votes: np.ndarray) -> float:
        return float((toxic * votes).sum() / votes.sum()) if votes.sum() else 0.0

    def _counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each text has each known term, as (text, term, count), by text and term."""
        if len(self._words) >= _MAX_WORDS:
            self._forget_words()
        counts = [Counter(_WORDS(text.lower())) for text in texts]
        self._learn_words(list(dict.fromkeys(w for words in counts for w in words if w not in self._words)))
        of_text = np.repeat(np.arange(len(texts)) << 32, [len(words) for words in counts])
        words = np.fromiter(map(self._words.__getitem__, chain.from_iterable(counts)), np.int64, len(of_text))
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), float, len(of_text))
        edges = np.frombuffer(self._edges, np.int64)
        starts, sizes = edges[words], edges[words + 1] - edges[words]
        terms = np.frombuffer(self._terms, np.int32)[_ranges(starts, sizes)] if sizes.any() else np.zeros(0, np.int32)
        keys, places = np.unique(np.repeat(of_text, sizes) + terms, return_inverse=True)
        times = np.bincount(places, np.repeat(times, sizes), len(keys))
        return keys >> 32, keys & 0xFFFFFFFF, times

    def _learn_words(self, new: list[str]) -> None:
        hashes = [_term_hashes(word) for word in new]
        flat = np.fromiter(chain.from_iterable(hashes), np.uint64)
        at = np.minimum(np.searchsorted(self.hashes, flat), len(self.hashes) - 1)
        known = self.hashes[at] == flat
        of_word = np.repeat(np.arange(len(new)), np.fromiter(map(len, hashes), int))
        ends = len(self._terms) + np.cumsum(np.bincount(of_word[known], minlength=len(new)))
        self._words.update(zip(new, range(len(self._words), len(self._words) + len(new))))
        self._terms.frombytes(self.numbers[at[known]].tobytes())
        self._edges.frombytes(ends.astype(np.int64).tobytes())

    def _normed(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        """The weights of vectors of length 1."""
        weights = (1 + np.log(counts)) * self.term_weights[terms]
        norms = np.sqrt(np.bincount(rows, weights ** 2, n))
        return (weights / np.where(norms > 0, norms, 1)[rows]).astype(np.float32)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The examples that may be among the ``k`` nearest of a text, in index order, and their cosines."""
        n, split = self.n_blocks * _BLOCK, np.searchsorted(terms, _FREQUENT)
        often, own = terms[:split], weights[:split]
        # Rarer terms have short lists, which are added up for all examples.
        starts = self.starts[terms[split:]]
        sizes = self.starts[terms[split:] + 1] - starts
        where, values = self.postings.take(_ranges(starts, sizes), axis=0).T
        found = np.bincount(where.astype(int), values * np.repeat(weights[split:], sizes), n)
        # That alone gives a limit that the k highest cosines all reach.
        limit = np.partition(found, -min(k, n))[-min(k, n)] - _ROUNDING
        # By einsum, which keeps to one thread; products this small only make several wait for each other.
        bounds = np.einsum("t,tb->b", own, self.block_maxima[often])
        highest = (found.reshape(-1, _BLOCK) + bounds[:, None]).ravel()[:len(self.ids)]  # the last block may have empty places
        near = np.flatnonzero(highest >= limit)

        def cosines(examples: np.ndarray) -> np.ndarray:
            return found[examples] + np.einsum("et,t->e", self.frequent[np.ix_(examples, often)], own)

        if len(near) > 2 * _FIRST >= 2 * k:
            # The most promising ones give a limit that rules out most others.
            first = near[np.argpartition(-highest[near], _FIRST)[:_FIRST]]
            near = near[highest[near] >= np.partition(cosines(first), -k)[-k] - _ROUNDING]
        return near, cosines(near)

    def scores(self, texts: list[str], k: int = NEIGHBOURS) -> list[tuple[float, list[int]]]:
        """Probability that each text is toxic, and the ids of the examples that say so.

        The k examples of highest cosine vote; equal ones count in index order, which depends on their texts.
        """
        if not len(self.ids):
            return [(0.0, [])] * len(texts)
        if not len(self.hashes):
            return [(self.bare_score, [])] * len(texts)
        found = []
        for start in range(0, len(texts), _BATCH):
            batch = texts[start:start + _BATCH]
            rows, terms, counts = self._counts(batch)
            weights, edges = self._normed(rows, terms, counts, len(batch)), np.searchsorted(rows, np.arange(len(batch) + 1))
            for low, high in zip(edges, edges[1:]):
                near, cosines = self.nearest(terms[low:high], weights[low:high], k)
                cosines = cosines.round(5)
                best = np.argsort(-cosines, kind="stable")[:k]
                best = best[cosines[best] > 0]
                if len(best):
                    near, closeness = near[best], 1 / (1.05 - cosines[best])
                    found.append((self._share(self.toxic[near], self.votes[near] * closeness), self.ids[near[:3]].tolist()))
                else:
                    found.append((self.bare_score, []))
        return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   per_class: tuple[int, int] = EXAMPLES) -> NeighbourIndex:
    """An index of a bounded sample of labelled documents per class.

    Rows whose label isn't 0 or 1 are left out.  The sample is picked by a hash of the
    id, so the same tables give the same sample.
    """
    known = labels.where(named(label_col).isin(0, 1) & named(id_col).isNotNull()).select(
        named(id_col).alias("id"), named(label_col).cast("int").alias("label"))
    sizes = {r["label"]: float(r["count"]) for r in known.groupBy("label").count().collect()}
    # Each class by itself, so that every partition is cut down before rows meet in one task.
    clean, toxic = (known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)
                    for label, most in enumerate(per_class))
    chosen = clean.unionByName(toxic).distinct()
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    # Workers count the terms, so that no whole text is sent to the driver.
    counted = F.arrow_udf(count_terms, "struct<terms:binary,counts:binary>")("text").alias("counted")
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", F.xxhash64("text").alias("key"), counted)
    return NeighbourIndex(rows.select("id", "label", "key", "counted.*").toArrow(), sizes)


def score_toxicity(docs: DataFrame, index: NeighbourIndex, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_evidence``, ids of the nearest examples.

    Only the text counts.  A text with no word of the examples, an empty or a null one too,
    gets the share of toxic rows among the examples without words, or among all if each has
    some.  Without examples every score is 0.
    """
    learned = docs.sparkSession.sparkContext.broadcast(index)

    def score(texts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), _TEXTS):
            found += learned.value.scores([t or "" for t in texts.slice(start, _TEXTS).to_pylist()])
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()),
             pa.array([e for _, e in found], pa.list_(pa.int64()))], ["score", "evidence"])

    scored = F.arrow_udf(score, "struct<score:double,evidence:array<bigint>>")(named(text_col))
    return (docs.withColumn("toxicity", scored)
            .withColumn("toxic_evidence", F.col("toxicity.evidence"))
            .withColumn("toxicity", F.col("toxicity.score")))
