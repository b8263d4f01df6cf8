"""Passages that text files have in common.

Texts are compared by their runs: so many consecutive words.  Moving every run of every file
between machines would cost many times the texts themselves.  So each run is first known by a
*fingerprint*, the smallest hash among the word groups of half its length inside it.
Neighbouring runs mostly have the same one, and equal runs always do.  Only runs whose
fingerprint another file has too are then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import stored

MAX_KNOWN_WORDS = 200_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from hashlib import blake2b

        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each group of ``size`` neighbours."""
    groups = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        groups = (groups ^ hashes[i:len(hashes) - size + 1 + i]) * _ODD
        groups ^= groups >> np.uint64(29)
    return groups


def _fingerprinted_runs(length: int):
    """For ``mapInArrow``: the runs of each text, one row for neighbours with one fingerprint."""
    half = (length + 1) // 2

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for file, text in zip(batch["file"], batch["content"]):  # one text at a time in memory
                words = text.as_py().removeprefix(b"\xef\xbb\xbf").split()
                if len(words) < length:
                    continue
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                fingerprints = np.lib.stride_tricks.sliding_window_view(_rolled(hashes, half), length - half + 1).min(axis=1)
                edges = np.concatenate([[0], np.flatnonzero(np.diff(fingerprints)) + 1, [len(fingerprints)]]).astype(np.int32)
                first = edges[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fingerprints[first].view(np.int64)), pa.array([file.as_py()] * len(first), file.type),
                     pa.array(first.astype(np.int64) + 1),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(_rolled(hashes, length).view(np.int64)))],
                    names=["fingerprint", "file", "first_word", "runs"])
    return runs


def copied_passages(files: DataFrame, length: int = 20) -> DataFrame:
    """The passages of at least ``length`` words that each file shares with an earlier one.

    ``files`` has ``path``, ``modified_at`` and ``content``.  Words are what stands between ASCII white space.
    A run is copied if an earlier file (by time, then path) has it anywhere, and its source is the earliest one
    that does.  Copied runs that start at consecutive words and have one source make a passage: ``path``,
    ``first_word`` (from 1), ``words`` and ``source_path``.  A null content has no words.
    """
    texts = files.select(F.struct("modified_at", "path").alias("file"),
                         F.coalesce("content", F.lit("")).cast("binary").alias("content"))
    # Read three times below; without storing them, all texts would be split into words three times.
    found = stored(texts.mapInArrow(_fingerprinted_runs(length),
                                    "fingerprint long, file struct<modified_at:timestamp,path:string>, first_word long, runs array<long>"),
                   "text-runs")
    shared = (found.groupBy("fingerprint").agg(F.min("file").alias("first"), F.max("file").alias("last"))
              .where("first != last").select("fingerprint"))
    runs = (found.join(shared, "fingerprint")
            .select("fingerprint", "file", "first_word", F.posexplode("runs").alias("at", "run"))
            .select("fingerprint", "run", "file", (F.col("first_word") + F.col("at")).alias("word")))
    # Both hashes together name a run, so that even among very many no two fall together by chance.
    sources = (runs.groupBy("fingerprint", "run").agg(F.min("file").alias("source"), F.max("file").alias("last"))
               .where("source != last").drop("last"))
    copied = runs.join(sources, ["fingerprint", "run"]).where("source != file").select(
        F.col("file.path").alias("path"), F.col("source.path").alias("source_path"), "word")
    in_order = Window.partitionBy("path", "source_path").orderBy("word")
    return (copied.withColumn("series", F.col("word") - F.row_number().over(in_order))
            .groupBy("path", "source_path", "series").agg(F.min("word").alias("first_word"), F.count("*").alias("runs"))
            .select("path", "first_word", (F.col("runs") + length - 1).alias("words"), "source_path"))
