"""Counting the tokens of a unigram tokenizer without producing them.

The text is cut before each blank, as the tokenizer does, so every distinct word needs its
best segmentation only once. Aho-Corasick gives all vocabulary pieces that end at each
character; the best score and the number of pieces that reach it are all that is carried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import ship_package

BLANK = "▁"
#: An unknown character scores so much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered by a task, and the longest word that is.
REMEMBERED, LONGEST = 1_000_000, 48


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without its control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter(dict):
    """Token count by word; a missing word is segmented.

    Of segmentations that score the same, the tokenizer keeps the one whose last piece starts
    first. An unknown character costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.characters = frozenset(piece for piece, _ in pieces if len(piece) == 1)
        self.alphabet = frozenset("".join(piece for piece, _ in pieces)) - {"\0"}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        marked = BLANK + word
        count = 0
        for strange in set(marked) - self.alphabet:  # no piece crosses these, so the parts are independent
            count += marked.count(strange) * len(strange.encode("utf-8", "surrogatepass"))
            marked = marked.replace(strange, "\0")
        for part in marked.split("\0") if count else [marked]:
            count += self.best_known(part) if self.characters.issuperset(part) else self.best(part)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def best_known(self, word: str) -> int:
        """Pieces of the best segmentation of a word whose characters are all pieces themselves."""
        n = len(word) + 1
        best, starts, pieces = [None] * n, [0] * n, [0] * n
        best[0] = 0.0
        for last, (length, score) in self.matches.iter(word):
            end, start = last + 1, last + 1 - length
            total, top = best[start] + score, best[end]
            if top is None or total > top or total == top and start < starts[end]:
                best[end], starts[end], pieces[end] = total, start, pieces[start] + 1
        return pieces[-1]

    def best(self, word: str) -> int:
        """As :meth:`best_known`, for any word."""
        n = len(word)
        best, pieces, done = [0.0] * (n + 1), [0] * (n + 1), 0

        def close(end: int, found: list[tuple[int, float]]) -> None:
            top, start = None, end
            for length, score in found:
                total = best[end - length] + score
                if top is None or total > top or total == top and end - length < start:
                    top, start = total, end - length
            count = pieces[start] + 1 if found else 0
            if all(length > 1 for length, _ in found):
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, count = total, pieces[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            best[end], pieces[end] = top, count

        found: list[tuple[int, float]] = []
        for last, match in self.matches.iter(word):
            while done < last:
                close(done + 1, found)
                found, done = [], done + 1
            found.append(match)
        while done < n:
            close(done + 1, found)
            found, done = [], done + 1
        return pieces[n]

    def count(self, text: str | None) -> int:
        """Tokens of a text; a null or empty one has none."""
        if not text:
            return 0
        words = text.replace(BLANK, " ").split(" ")
        return sum(map(self.__getitem__, words[1:] if words[0] == "" else words))


@cache
def counter_of(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    """The vocabulary's counter; a worker keeps it, with the words it knows, for its next task."""
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the length of each text under the vocabulary ``pieces`` (piece, score).

    Null and empty texts have none. An input column named ``n_tokens`` is replaced. Rows are
    counted one by one, whole texts of any length.
    """
    ship_package(docs.sparkSession)
    pieces = tuple(pieces)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of(pieces)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")
    return docs.withColumn("n_tokens", counted(F.col(text)))
