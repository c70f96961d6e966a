"""Find passages of a benchmark in training texts with suffix arrays.

Each task sorts the suffixes of its own texts, which makes its part of the
corpus searchable for any phrase; every suffix of the benchmark is then looked
up by binary search.  The corpus is never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import batches
from granary.sources.tables import read_table

#: Consecutive words that make a match; a shorter item must occur whole.
WINDOW = 10
#: Bytes of benchmark text that are shipped to the tasks at once.  A larger
#: benchmark is looked up in as many passes as it needs.
BLOCK_BYTES = 8 << 20
#: ASCII letters in lower case, digits and all bytes beyond ASCII make words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_EDGE = b"\xff"  # no UTF-8 text has this byte, so it can stand between texts


class _Vocabulary(dict):
    """Numbers of the benchmark's words from 1; any other word is 0."""

    def __missing__(self, word):
        return 0


class Benchmark:
    """The suffixes of benchmark items, ready to be looked up."""

    def __init__(self, texts: list[bytes], window: int = WINDOW):
        self.window = window
        self.words = _Vocabulary()
        items = [np.fromiter((self.words.setdefault(w, len(self.words) + 1) for w in t.translate(_FOLD).split()), np.int32)
                 for t in texts]
        sizes = np.fromiter(map(len, items), np.int64, len(items))
        # Every item has a suffix for each window, a short one for all its words.
        suffixes = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        self.item = np.repeat(np.arange(len(items), dtype=np.int32), suffixes)
        self.start = (np.arange(suffixes.sum()) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)).astype(np.int32)
        self.length = np.minimum(window, sizes)[self.item].astype(np.int32)
        self.shortest = int(self.length.min()) if len(self.item) else 0
        joined = np.concatenate([*items, np.zeros(window, np.int32)])
        places = (np.cumsum(sizes) - sizes)[self.item] + self.start
        self.suffixes = np.zeros((len(places), window), np.int32)
        for k in range(window):
            self.suffixes[:, k] = np.where(k < self.length, joined[places + k], 0)
        #: Several word numbers share one integer key, which keeps their order.
        self.bits = max(1, len(self.words).bit_length())
        self.per_key = 62 // self.bits
        self.words[_EDGE] = -1

    def keys(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Word columns packed into as few sortable keys as possible."""
        out = []
        for first in range(0, self.window, self.per_key):
            key = np.zeros(len(columns[0]), np.int64)
            for column in columns[first:first + self.per_key]:
                key = key << self.bits | column
            out.append(key)
        return out

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places where a suffix occurs in the texts: pairs (row of the suffix, position)."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not self.shortest:
            return none
        # A suffix that meets a word unknown to the benchmark too soon can't match and isn't sorted.
        known = words > 0
        gaps = np.append(np.flatnonzero(~known), len(words))
        places = np.flatnonzero(known)
        places = places[gaps[np.searchsorted(gaps, places)] - places >= self.shortest]
        if not len(places):
            return none
        padded = np.append(np.where(known, words, 0), np.zeros(self.window, np.int64))
        array = self.keys([padded[places + k] for k in range(self.window)])
        order = np.lexsort(array[::-1])
        array, places = [key[order] for key in array], places[order]
        top = (1 << self.bits) - 1
        low = self.keys(list(self.suffixes.T))
        high = self.keys([np.where(k < self.length, column, top) for k, column in enumerate(self.suffixes.T)])
        begin, end = self._search(array, low, False), self._search(array, high, True)
        found = end - begin
        before = np.cumsum(found) - found
        return (np.repeat(np.arange(len(found)), found),
                places[np.repeat(begin - before, found) + np.arange(found.sum())])

    @staticmethod
    def _search(array: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """Binary search for all wanted suffixes at once: how many sorted ones are smaller (or not larger)."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(array[0]))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(array[0]) - 1)
            smaller, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, want in zip(array, wanted):
                smaller |= equal & (key[middle] < want)
                equal &= key[middle] == want
            right = smaller | (equal if after else False)
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def matches(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int, int, int]]]]:
        """For each text its number of words and its longest verbatim matches ``(item, item_start, start, length)``."""
        joined = (b" " + _EDGE + b" ").join([t.translate(_FOLD) for t in texts]).split()
        words = np.fromiter(map(self.words.__getitem__, joined), np.int64, len(joined))
        edges = np.flatnonzero(words == -1)
        begins = np.append(0, edges + 1)
        sizes = np.append(edges, len(words)) - begins
        row, place = self.find(words)
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        if len(row):
            # Windows that follow one another in both texts are one longer match.
            item, at = self.item[row], self.start[row]
            order = np.lexsort((at, place - at, item))
            item, at, place, size = item[order], at[order], place[order], self.length[row][order]
            new = np.flatnonzero(np.append(True, (np.diff(item) != 0) | (np.diff(place - at) != 0) | (np.diff(at) != 1)))
            last = np.append(new[1:], len(item)) - 1
            length = at[last] + size[last] - at[new]
            text = np.searchsorted(begins, place[new], "right") - 1
            for t, *match in zip(text.tolist(), item[new].tolist(), at[new].tolist(),
                                 (place[new] - begins[text]).tolist(), length.tolist()):
                out[t].append(tuple(match))
        return sizes.tolist(), out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                   text: str = "text", window: int = WINDOW, keep: list[str] | None = None,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a match) and ``matches`` to each text.

    A match is a passage of ``window`` words or more that a text shares with an item, or a
    whole item of fewer words.  ``matches`` has item id, start in the item, start in the text and length in words.
    Null and empty texts or items have no words and match nothing.  Repeated
    rows get equal results.  Existing columns with the new names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    bytes_ = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(bytes_ / block_bytes))
    id_type = benchmark.schema[item_id].dataType.simpleString()
    kept = keep if keep is not None else [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "matches")]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text).alias("text"),
                        F.expr(f"cast(array() as array<struct<item_id:{id_type},item_start:int,start:int,length:int>>)")
                        .alias("matches"), F.lit(0).cast("long").alias("n_words"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shipped = spark.sparkContext.broadcast(([r.id for r in part], Benchmark([r.text.encode() for r in part], window)))
        found = _look_up(found, shipped, id_type)

    return found.select("row.*", "n_words", _union_length(F.col("matches")).alias("n_hit"), "matches")


def _look_up(found: DataFrame, shipped: Broadcast, id_type: str) -> DataFrame:
    def run(rows: pa.RecordBatch) -> list:
        ids, index = shipped.value
        counts, matches = index.matches(batches.utf8(rows, "text"))
        return [counts, [[{"item_id": ids[k], "item_start": j, "start": p, "length": n} for k, j, p, n in m]
                         for m in matches]]

    fields = f"words long, more array<struct<item_id:{id_type},item_start:int,start:int,length:int>>"
    return batches.append(found, "text", fields, run).select(
        "row", "text", F.concat("matches", "more").alias("matches"), F.col("words").alias("n_words"))


def _union_length(matches: Column) -> Column:
    """Words inside any match: spans in order, each counted from where the earlier ones end."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"),
                                                                 (m["start"] + m["length"]).alias("b"))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("done"))
    return F.aggregate(spans, zero, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(x["a"], s["done"]))).alias("n"),
        F.greatest(s["done"], x["b"]).alias("done")), lambda s: s["n"].cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns."""
    packed = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    return find_benchmark(packed, benchmark, keep=["document"]).where("n_hit = 0").select("document.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    found = find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                           keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
