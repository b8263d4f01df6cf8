"""How many pieces a unigram tokenizer cuts a text into, without building the pieces."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import named

SPACE = "▁"
# A character that no piece covers scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 400_000


class PieceCounter(dict):
    """Counts the pieces of the best segmentation.

    The best segmentation has the highest sum of scores; of equal sums at any position
    the one whose last piece starts first wins.  A character outside the vocabulary
    counts as one piece for each of its UTF-8 bytes.  When pieces hold spaces only at
    their start, words can't influence each other, and each word is solved once.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in scores)
        # Line breaks outside the vocabulary separate words as well.
        line = "" if any("\n" in piece for piece in scores) else "\n"
        self.words = re.compile(rf"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n").findall

    def _solve(self, text: str) -> int:
        size = len(text)
        best, counts = [0.0] * (size + 1), [0] * (size + 1)
        found = self.matches.iter(text)
        end, (length, score) = next(found, (size, (0, 0.0)))
        for at in range(size):
            top, pieces, single = float("-inf"), 0, False
            while end == at:  # longest match first
                start = at + 1 - length
                if best[start] + score > top:
                    top, pieces = best[start] + score, counts[start] + 1
                single = single or length == 1
                end, (length, score) = next(found, (size, (0, 0.0)))
            if not single and best[at] + self.unknown > top:
                top, pieces = best[at] + self.unknown, counts[at] + len(text[at].encode())
            best[at + 1], counts[at + 1] = top, pieces
        return counts[size]

    def __missing__(self, word: str) -> int:
        count = self._solve(word)
        if len(word) <= 64:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        return sum(map(self.__getitem__, self.words(text))) if self.by_word else self._solve(text)


def read_scores(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}


@lru_cache(2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(read_scores(model_file))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_pieces``: the length of the text under a unigram model of the file's pieces.

    ``model_file`` must exist under the same path on every machine.  A null or empty
    text counts 0.
    """
    def count(texts: pa.Array) -> pa.Array:
        run = _counter(model_file).count
        return pa.array([run(t or "") for t in texts.to_pylist()], pa.int64())

    return docs.withColumn("n_pieces", F.arrow_udf(count, "long")(named(text_col)))
