"""Quality rules on repetition: how much of a text lies inside repeated phrases and lines."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import batches
from granary.sources.tables import read_table

#: Window lengths in words, and the largest share of a text's word characters
#: that windows of that length found twice or more may cover.
PHRASE_LIMITS = {5: 0.35, 8: 0.30, 10: 0.25}
#: The largest share of word characters that repeats of earlier lines may hold.
LINE_LIMIT = 0.30
MIN_WORDS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes by kind: 1 a character inside a word, 2 one of ``#*$%&|<>`` as well, 0 white space or a continuation.
_KINDS = np.array([0 if b in b" \t\n\v\f\r" or 0x80 <= b < 0xC0 else 2 if b in b"#*$%&|<>" else 1 for b in range(256)],
                  np.uint8)

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(32))) * _MIX


def repeated_windows(words: np.ndarray, texts: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each window length, which words lie in a window found twice or more in the same text.

    ``words`` numbers the words of several texts, ``texts`` says whose they are.  A
    rolling hash gives every window 64 bits, mixed with its text.
    """
    codes = _mixed(words.astype(np.uint64) + np.uint64(1))
    rolling, out = np.zeros_like(codes), {}
    for n in range(1, max(lengths) + 1):
        if n > len(words):
            break
        rolling = rolling[:len(words) - n + 1] * _MULTIPLIER + codes[n - 1:]
        if n not in lengths:
            continue
        inside = np.flatnonzero(texts[:len(words) - n + 1] == texts[n - 1:])
        keys = _mixed(rolling[inside] ^ _mixed(texts[inside].astype(np.uint64)))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        edges = np.zeros(len(words) + 1, np.int64)
        if len(twice):
            place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            starts = inside[twice[place] == keys]
            edges[starts] += 1
            edges[starts + n] -= 1  # a start occurs once, so plain indexing adds up
        out[n] = np.cumsum(edges)[:-1] > 0
    return {n: out.get(n, np.zeros(len(words), bool)) for n in lengths}


def measure(texts: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The columns ``FIELDS``, then words and characters inside repeated windows for each length."""
    slots: dict[bytes, int] = {}
    ids, counts = [], np.zeros(len(texts), np.int64)
    base = np.zeros((4, len(texts)), np.int64)
    for k, text in enumerate(texts):
        words = text.split()
        counts[k] = len(words)
        ids.append(np.fromiter((slots.setdefault(w, len(slots)) for w in words), np.int64, len(words)))
        kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=3) if text else (0, 0, 0)
        base[0, k], base[1, k] = kinds[1] + kinds[2], kinds[2]
        if b"\n" in text:
            seen = set()
            for line in text.split(b"\n"):
                if line in seen:
                    base[2, k] += 1
                    base[3, k] += sum(len(w.decode()) for w in line.split())
                elif line.strip():
                    seen.add(line)
    words = np.concatenate(ids) if ids else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    sizes = np.fromiter((len(w.decode()) for w in slots), np.int64, len(slots))[words]
    out = [counts, *base]
    for n, covered in repeated_windows(words, owner, lengths).items():
        out.append(np.bincount(owner[covered], minlength=len(texts)))
        out.append(np.bincount(owner[covered], sizes[covered], minlength=len(texts)).astype(np.int64))
    return out


def repetition(docs: DataFrame, text: str = "text", lengths: tuple[int, ...] = tuple(PHRASE_LIMITS),
               keep: list[str] | None = None) -> DataFrame:
    """Add counts of words, symbols, repeated lines and, for each length n, the words (``words_in_n``)
    and characters (``chars_in_n``) inside windows of n words that occur twice or more in the text.

    Words are runs without ASCII white space; null and empty texts have none, and
    a text shorter than a window has no repeats of that length.  Each text is
    judged by itself, so repeated rows get equal counts.  Existing columns
    with these names are replaced.
    """
    fields = FIELDS + "".join(f", words_in_{n} long, chars_in_{n} long" for n in lengths)
    return batches.append(docs, text, fields, lambda rows: measure(batches.utf8(rows, text), list(lengths)), keep)


def is_repetitive(limits: Mapping[int, float] = PHRASE_LIMITS, line_limit: float = LINE_LIMIT) -> Column:
    """Whether any share of the word characters exceeds its limit."""
    failed = F.col("dup_line_chars") > line_limit * F.col("word_chars")
    for n, limit in limits.items():
        failed |= F.col(f"chars_in_{n}") > limit * F.col("word_chars")
    return failed


def base_failed() -> Column:
    """Too few words, or over 30% of them in repeated windows of eight."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("words_in_8") > 30 * F.col("n_words"))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    # The measures get names that no column of the documents has.
    packed = docs.select(F.struct("*").alias("row"), F.col("text"))
    return repetition(packed).where(~base_failed() & ~is_repetitive()).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    return repetition(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("words_in_8").alias("n_repeat_words"),
        base_failed().alias("base_failed"), (~base_failed() & ~is_repetitive()).alias("kept"),
        "dup_line_chars", *[f"chars_in_{n}" for n in PHRASE_LIMITS])
