"""Count the tokens that a unigram tokenizer would make, without making them.

The best segmentation of a word is a shortest path over its characters.  An
Aho-Corasick automaton lists the vocabulary entries that end at each character,
and the search carries only a score and a number of pieces.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from granary.llm import batches
from granary.llm.memory import remembered
from granary.sources.tables import read_table

BLANK = "▁"
#: An unknown character scores this much below the worst entry.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """The entries of a SentencePiece model with scores as log-probabilities.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    A unigram model has such scores.  A merge model has ranks 0, -1, -2 and so on
    instead; Zipf's law turns rank r into the probability 1 / (r + 1), up to a
    constant.  Control entries stay, so that ids are positions.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    entries = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]
    scores = [s for _, s in entries]
    if min(scores) > -1000:
        return entries
    total = math.log(sum(1 / (1 - s) for s in scores))
    return [(piece, -math.log(1 - score) - total) for piece, score in entries]


class Counter:
    """Counts the pieces of words under one vocabulary."""

    #: Distinct words remembered before the memory is emptied.
    REMEMBERED = 1_000_000
    #: Longer words are counted anew each time.
    LONG = 128

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.bytes = {piece for piece, _ in vocabulary if len(piece) == 6 and piece[:3] == "<0x"}
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def _unknown_pieces(self, run: str) -> int:
        """Pieces of a run of unknown characters: its bytes if the vocabulary has them all, else one."""
        data = run.encode()
        return len(data) if all(f"<0x{b:02X}>" in self.bytes for b in data) else 1

    def word(self, word: str) -> int:
        """The number of pieces on the best path.

        Ties are settled as unigram tokenizers do: an entry must beat the best
        score so far, and those that start earlier come first.  A character
        that is no entry itself may be passed as unknown; adjacent unknown
        characters are one piece, or their bytes.
        """
        size = len(word)
        score = [0.0] + [-math.inf] * size
        pieces = [0] * (size + 1)
        open_at = [-1] * (size + 1)  # where the run of unknown characters that ends here began
        done = 0

        def pass_unknown(end: int) -> None:
            """Reach ``end`` by an unknown character if nothing better does."""
            candidate = self.unknown + score[end - 1]
            if candidate > score[end]:
                score[end] = candidate
                open_at[end] = open_at[end - 1] if open_at[end - 1] >= 0 else end - 1
                pieces[end] = pieces[open_at[end]]

        def closed(at: int) -> int:
            return pieces[at] + (self._unknown_pieces(word[open_at[at]:at]) if open_at[at] >= 0 else 0)

        single = -1
        for last, (length, value) in self.automaton.iter(word):
            end = last + 1
            while done < end:  # what lies before this end is complete
                if done and single != done:
                    pass_unknown(done)
                done += 1
            start = end - length
            if length == 1:
                single = end
            candidate = value + score[start]
            if candidate > score[end]:
                score[end], pieces[end], open_at[end] = candidate, closed(start) + 1, -1
        while done <= size:
            if done and single != done:
                pass_unknown(done)
            done += 1
        return closed(size)

    def text(self, text: str) -> int:
        """The number of pieces of a text: each blank begins a word, and the first word has one too."""
        if not text:
            return 0
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        words = text.replace(BLANK, " ").split(" ")
        if text[0] in (" ", BLANK):
            del words[0]
        known = self.known
        new = set(words).difference(known)
        for word in new:
            known[word] = self.word(BLANK + word)
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > self.LONG:  # rarely met again, and what is remembered must stay small
                del known[word]
        return total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the pieces that the vocabulary's unigram tokenizer makes of each whole text.

    Null and empty texts have none.  Every row is counted, repeated ones too;
    an existing column ``n_tokens`` is replaced.
    """
    entries = tuple(vocabulary)

    def run(rows):
        counter = remembered(("counter", entries), lambda: Counter(entries))
        return [np.fromiter(map(counter.text, batches.texts(rows, text)), np.int64, rows.num_rows)]

    return batches.append(docs, text, "n_tokens long", run, keep, remembers=True)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(), keep=["doc_id"])
