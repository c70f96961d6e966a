"""Encode texts with a ``tokenizers`` file, each distinct word part once per worker.

Byte-pair merges never cross the boundaries that the tokenizer's splitting
pattern makes, and natural text repeats its words.  So texts are cut where
every splitting pattern of this family cuts too, and each distinct part goes
through the library once; the ids of a text are then put together from those
of its parts.  Texts in which such a cut isn't certain are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np

from granary.llm.memory import remembered

#: A word of Latin letters, after a blank or not, and the punctuation behind
#: it.  Apostrophes are left out: some patterns keep them with what follows.
_TAIL = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]+)")
#: White space to Python, but not to the splitting patterns.
_CONTROLS = re.compile("[\x1c-\x1f]")
#: Longer words aren't remembered: texts that have one are encoded whole.
LONG = 128
#: What is known of a word: it starts a text, white space stands at its start
#: or its end, or it can't be cut from its neighbours.
FIRST, OPEN, CLOSE, WHOLE = 1, 2, 4, 8


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file, to be shipped with a job.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Slots(dict):
    """Numbers each new key in order of appearance."""

    def __missing__(self, key):
        self[key] = slot = len(self)
        return slot


class _Lists:
    """Lists of ids, one after another in one array."""

    def __init__(self):
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)  # the list k is ids[ends[k]:ends[k + 1]]
        self.count = 0

    def extend(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        first = self.ends[self.count]
        while len(self.ids) < first + len(ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while len(self.ends) <= self.count + len(lengths):
            self.ends = np.concatenate([self.ends, np.empty_like(self.ends)])
        self.ids[first:first + len(ids)] = ids
        self.ends[self.count + 1:self.count + 1 + len(lengths)] = first + np.cumsum(lengths)
        self.count += len(lengths)

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given lists, joined, and the length of each list."""
        starts = self.ends[which]
        lengths = self.ends[which + 1] - starts
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())], lengths


class _Memory:
    """The ids of words, up to a number of characters.  When room is made, the words used most often stay."""

    #: What a word takes up besides its characters, in characters.
    ENTRY = 40

    def __init__(self, characters: int):
        self.limit = characters
        self._start([], _Lists(), np.zeros(0, np.int64))

    def _start(self, words: list[str], lists: _Lists, uses: np.ndarray) -> None:
        self.slots, self.lists, self.uses = _Slots(zip(words, range(len(words)))), lists, uses
        self.held = sum(map(len, words)) + self.ENTRY * len(words)

    def numbers(self, words: Iterable[str]) -> np.ndarray:
        """The number of each word; a new one gets the next."""
        found = np.fromiter(map(self.slots.__getitem__, words), np.int64)
        uses = np.bincount(found, minlength=len(self.slots))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return found

    def new(self) -> list[str]:
        """The words that have a number but no ids yet, oldest first."""
        newest = reversed(self.slots)
        return [next(newest) for _ in range(len(self.slots) - self.lists.count)][::-1]

    def learn(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.lists.extend(ids, lengths)
        self.held += sum(map(len, words)) + self.ENTRY * len(words)

    def make_room(self) -> np.ndarray | None:
        """If too much is held, keep the more used half and tell which words stay, without those seen only once."""
        if self.held <= self.limit:
            return None
        kept = np.argsort(-self.uses, kind="stable")[:len(self.uses) // 2]
        kept = np.sort(kept[self.uses[kept] > 1])
        words, lists = list(self.slots), _Lists()
        lists.extend(*self.lists.take(kept))
        self._start([words[k] for k in kept.tolist()], lists, self.uses[kept] // 2)
        return kept


class Encoder:
    """Encodes batches of texts to ids as ``encode(text, add_special_tokens=False)`` does."""

    #: Characters of distinct words, and of distinct parts of words, that are remembered.
    CHARACTERS = 40_000_000
    #: Plain words that go through the library as one text.
    JOINED = 2048

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.lower = '"Lowercase"' in definition  # then ASCII letters may be folded beforehand
        self.words, self.parts = _Memory(self.CHARACTERS), _Memory(self.CHARACTERS)
        self.kinds = np.empty(0, np.uint8)
        # Tokens that end a word, or else those that begin one with its blank, tell joined words apart.
        self.suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.edges = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        for token, number in vocabulary.items():
            self.edges[number] = token.endswith(self.suffix) if self.suffix else token.startswith("\u0120")

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library's results are many times larger than the ids, so few are held at once.
        ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for k in range(0, len(texts), 4096):
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k:k + 4096], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts.  Those of a blank and letters are joined, which costs the library far less than a call for each."""
        letters = np.fromiter((p[:1] == " " and p[1:].isalpha() for p in parts), bool, len(parts))
        joined, alone = np.flatnonzero(letters), np.flatnonzero(~letters)
        out = _Lists()
        for k in range(0, len(joined), self.JOINED):
            group = [parts[j] for j in joined[k:k + self.JOINED].tolist()]
            ids, _ = self._plain(["".join(group)])
            edges = np.flatnonzero(self.edges[ids])
            if len(edges) != len(group):
                out.extend(*self._plain(group))
            else:
                out.extend(ids, np.diff(edges, prepend=-1) if self.suffix else np.diff(edges, append=len(ids)))
        out.extend(*self._plain([parts[j] for j in alone.tolist()]))
        return out.take(np.argsort(np.concatenate([joined, alone])))

    def _cut(self, word: str) -> list[str]:
        """Parts of a word between which every splitting pattern cuts: letters, punctuation, a line break."""
        if self.lower and word.isascii():
            word = word.lower()
        if word[1:].isalpha():
            return [word]
        if found := _TAIL.fullmatch(word):
            return [*found.groups()]
        if "\n" not in word:
            return [word]
        lines = word.split("\n")
        if not all(x and not x[0].isspace() and not x[-1].isspace() for x in (lines[0].removeprefix(" "), *lines[1:])):
            return [word]
        parts = self._cut(lines[0])
        for line in lines[1:]:
            parts += ["\n", *self._cut(line)]
        return parts

    @staticmethod
    def _kind(word: str) -> int:
        if word and word.isprintable():  # neither white space nor a zero character
            return 0
        first = word[:1] == "\0"
        blank = len(word) == first
        return (FIRST * first | OPEN * (blank or word[first].isspace()) | CLOSE * ((blank and not first) or word[-1].isspace())
                | WHOLE * bool(_CONTROLS.search(word)))

    def _learn(self) -> None:
        """Encode the words that have a number but no ids yet."""
        words = self.words.new()
        if not words:
            return
        self.kinds = np.concatenate([self.kinds, np.fromiter(map(self._kind, words), np.uint8, len(words))])
        cut = [self._cut(w[1:] if w[:1] == "\0" else " " + w) for w in words]
        slots = self.parts.numbers(chain.from_iterable(cut))
        if new := self.parts.new():
            self.parts.learn(new, *self._parts(new))
        ids, lengths = self.parts.lists.take(slots)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        self.words.learn(words, ids, np.add.reduceat(lengths, np.cumsum(counts) - counts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the number of ids of each text."""
        if not texts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if (kept := self.words.make_room()) is not None:
            self.kinds = self.kinds[kept]
        self.parts.make_room()
        # A zero character marks the start of a text; a text that holds one is encoded whole.
        words = ("\0" + " \0".join(["" if "\0" in t else t for t in texts])).split(" ")
        if max(map(len, words)) > LONG:
            # A control character stands for a long word: such texts are encoded whole.
            words = [w if len(w) <= LONG else "\0\x1c" if w[0] == "\0" else "\x1c" for w in words]
        slots = self.words.numbers(words)
        del words
        self._learn()
        kinds = self.kinds[slots]
        starts = np.flatnonzero(kinds & FIRST)
        # A blank amid white space belongs to a longer run, which must not be cut.
        joined = np.append((kinds[:-1] & CLOSE > 0) & (kinds[1:] & (OPEN | FIRST) == OPEN), False)
        whole = np.flatnonzero(np.add.reduceat(joined | (kinds & WHOLE > 0), starts, dtype=np.int64))
        whole = sorted({*whole.tolist(), *(k for k, t in enumerate(texts) if "\0" in t)})
        ids, lengths = self.words.lists.take(slots)
        sizes = np.add.reduceat(lengths, starts)
        if not whole:
            return ids, sizes
        pieces = np.split(ids, np.cumsum(sizes)[:-1])
        added, added_sizes = self._plain([texts[k] for k in whole])
        for k, piece in zip(whole, np.split(added, np.cumsum(added_sizes)[:-1])):
            pieces[k], sizes[k] = piece, len(piece)
        return np.concatenate(pieces), sizes


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer; what it has learnt serves later tasks too."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return remembered(("encoder", definition), lambda: Encoder(definition))
