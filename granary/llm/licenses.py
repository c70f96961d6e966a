"""Find license texts in documents by an exact set-similarity join with license templates.

A text is cut into overlapping blocks of words.  A block matches a template if it
holds at least a given share of the template's distinct words, so changed
names, comment signs and line breaks don't matter.  Few blocks are compared in
full: words are ordered by how many documents have them, rarest first, and a match must
share one of the first words of that order.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import batches
from granary.llm.license_texts import PHRASES, TEMPLATES
from granary.sources.tables import read_table

#: The share of a template's words that a block must hold.
CONTAINMENT = 0.8
#: ASCII letters in lower case, digits and all bytes beyond ASCII make words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FIELDS = ("n_words long, phrases array<struct<label:string,start:long,length:int>>, "
          "blocks array<struct<label:string,start:long,length:int,containment:double>>")


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.translate(_FOLD).split()


class TemplateIndex:
    """Templates with their words in global order, indexed by the words that a match can't do without."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float):
        texts = {label: words_of(text.encode()) for label, text in templates.items()}
        #: Half a block, so that any passage as long as the longest template lies in one block.
        self.step = max(map(len, texts.values()), default=1)
        vocabulary = sorted({w for words in texts.values() for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: k for k, w in enumerate(vocabulary)}
        self.templates = []
        self.prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for label, words in texts.items():
            ranks = sorted({self.rank[w] for w in words})
            needed = max(1, math.ceil(threshold * len(ranks) - 1e-9))
            for place, rank in enumerate(ranks[:len(ranks) - needed + 1]):
                self.prefixes[rank].append((len(self.templates), place))
            self.templates.append((label, frozenset(ranks), needed))
        self.rare = frozenset(vocabulary[rank] for rank in self.prefixes)

    def match(self, words: list[bytes]) -> list[dict]:
        """Every block that holds enough of a template, with its share."""
        if self.rare.isdisjoint(words):
            return []
        last = max(0, -(-len(words) // self.step) - 2)
        near = {k // self.step for k, w in enumerate(words) if w in self.rare}
        out = []
        for block in sorted({min(b, last) for k in near for b in (k - 1, k) if b >= 0}):
            start = block * self.step
            part = words[start:start + 2 * self.step]
            known = sorted({self.rank[w] for w in part if w in self.rank})
            for template in sorted(self._candidates(known)):
                label, ranks, needed = self.templates[template]
                shared = len(ranks.intersection(known))
                if shared >= needed:
                    out.append({"label": label, "start": start, "length": len(part), "containment": shared / len(ranks)})
        return out

    def _candidates(self, known: list[int]) -> set[int]:
        """Templates that the words of a block can still match, going by the first word they share."""
        seen: set[int] = set()
        possible = set()
        for j, rank in enumerate(known):
            for template, i in self.prefixes.get(rank, ()):
                if template in seen:
                    continue
                seen.add(template)
                _, ranks, needed = self.templates[template]
                # The block must be long enough, and so must be what is left of both behind the shared word.
                if len(known) >= needed and min(len(ranks) - i, len(known) - j) >= needed:
                    possible.add(template)
        return possible


def find_phrases(text: bytes, words: list[bytes], phrases: Mapping[tuple[bytes, ...], str]) -> list[dict]:
    """All places where the words of a phrase follow one another, by start."""
    out = []
    for phrase, label in phrases.items():
        lead = max(range(len(phrase)), key=lambda k: len(phrase[k]))
        if phrase[lead] not in text:
            continue
        for k, word in enumerate(words):
            start = k - lead
            if word == phrase[lead] and start >= 0 and tuple(words[start:start + len(phrase)]) == phrase:
                out.append({"label": label, "start": start, "length": len(phrase)})
    return sorted(out, key=lambda x: (x["start"], x["label"]))


def document_frequency(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """How many of all texts have each word of a vocabulary; only these counts reach the driver."""
    def count(rows: pa.RecordBatch) -> list:
        found = Counter(w for t in batches.utf8(rows, text) for w in vocabulary.intersection(words_of(t)))
        return [[[{"word": w, "n": n} for w, n in found.items()]] + [[]] * (rows.num_rows - 1)]

    counted = batches.append(docs.select(text), text, "words array<struct<word:binary,n:long>>", count, keep=[])
    return {bytes(r.word): r.n for r in counted.select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, text: str = "text", templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, threshold: float = CONTAINMENT,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` (places that name a license) and ``blocks`` (passages that hold a license's words).

    Starts count words from 0; letters compare without ASCII case.  Whole texts are searched; null and
    empty ones have no words.  Each row is judged by itself, so repeated rows get equal results, and existing columns
    with the new names are replaced.  ``templates`` and ``phrases`` are shipped to every task.
    """
    vocabulary = frozenset(reduce(lambda found, t: found | set(words_of(t.encode())), templates.values(), set()))
    index = TemplateIndex(templates, document_frequency(docs, vocabulary, text), threshold)
    named = {tuple(words_of(p.encode())): label for p, label in phrases.items()}

    def run(rows: pa.RecordBatch) -> list:
        out = []
        for t in batches.utf8(rows, text):
            folded = t.translate(_FOLD)
            words = folded.split()
            out.append((len(words), find_phrases(folded, words, named), index.match(words)))
        return [*zip(*out)]

    return batches.append(docs, text, FIELDS, run, keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or holds, and how sure that is.

    ``score`` is 1 where a license is named, else the largest share of a template found.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    labels = lambda *lists: F.concat_ws(",", F.array_sort(F.array_distinct(
        F.concat(*[F.transform(c, lambda x: x["label"]) for c in lists]))))
    starts = F.transform("phrases", lambda x: x["start"])
    share = F.array_max(F.transform("blocks", lambda x: x["containment"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"),
        labels("phrases", "blocks").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("score"))
