"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into two halves.  Around each half all values within one
bit are enumerated while the other half stays fixed, and the results are
looked up in one table.  Two fingerprints meet there exactly if they differ in
at most two bits: one of the values lies between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm import batches
from granary.llm.components import components
from granary.llm.storage import stored
from granary.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, the bits that are set in over half of its hashes; texts without any get 0.

    Eight counters share a 64-bit integer, so at most 255 hashes are added up at once.
    """
    blocks = -(-counts // 255)
    owner = np.repeat(np.arange(len(counts)), blocks)
    first = np.cumsum(counts) - counts
    starts = first[owner] + 255 * (np.arange(len(owner)) - (np.cumsum(blocks) - blocks)[owner])
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    edges = (np.cumsum(blocks) - blocks)[filled]
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, starts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), edges, axis=0, dtype=np.int64)
        over = (2 * sums > counts[filled, None]).astype(np.uint8)
        out[filled] |= over.reshape(-1).view(np.uint64) << np.uint64(bit)
    return out


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text over its word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    hashes, counts = [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        joined = memoryview(b" ".join(words))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        n = min(shingle_words, len(words))
        begins = np.append(0, ends[:-1])[:len(words) - n + 1].tolist()
        found = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, (ends[n - 1:] - 1).tolist())]
        counts[k] = len(found)
        hashes.append(np.array(found, np.uint64))
    return _majority(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), counts)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id``, ``row_key`` (a hash of id and text), ``fingerprint``, ``root`` (a fingerprint
    that names the group) and ``component_id``, the smallest id that links of up to ``max_bits`` differing bits lead to.

    Texts are compared in lower case (ASCII).  A null text is empty, and all
    texts without words are linked, with fingerprint 0.  Equal fingerprints
    are looked up once, however many documents share them.  Null ids never name a component
    unless it has no other.  ``max_bits`` is 2, or 0 for equal fingerprints alone.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits is 0 or 2: values halfway between two fingerprints connect them")
    source = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))

    def run(rows: pa.RecordBatch) -> list:
        return [fingerprints(batches.utf8(rows, "text"), shingle_words).view(np.int64)]

    marked = stored(batches.append(source, "text", "fingerprint long", run, keep=["id", "row_key"]), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "root").select("fingerprint", "root", "component_id")
    return marked.join(labels, "fingerprint").select("id", "row_key", "fingerprint", "root", "component_id")


def _near(fingerprint: Column | str) -> Column:
    """The fingerprint and all values that differ from it in one bit of either half."""
    one = F.lit(1).cast("long")
    flips = [F.shiftleft(one, bit) for half in (0, 32) for bit in range(half, half + 32)]
    return F.transform(F.array(F.lit(0).cast("long"), *flips), lambda flip: F.col(fingerprint).bitwiseXOR(flip))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    A value in the table is near 65 fingerprints at most; each is linked to the smallest
    of them, so a group of any size gives at most 65 links per fingerprint.
    """
    if not max_bits:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    table = distinct.select("fingerprint", F.explode(_near("fingerprint")).alias("near"))
    lowest = F.min("fingerprint").over(Window.partitionBy("near"))
    links = table.select(F.col("fingerprint").alias("a"), lowest.alias("b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with its own columns.

    Among rows with the same id the choice follows a hash of the text, and of
    rows equal in both one stays.  Null ids come last.
    """
    texts = near_copies(docs).groupBy("root", "id", "row_key").agg(F.count("*").alias("n"))
    first = texts.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key", "n")).alias("first"))
    chosen = stored(first.select(F.col("first.row_key").alias("row_key"), F.col("first.n").alias("n")), "chosen")
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key"))
    # The chosen keys grow with the corpus, so they are never broadcast.
    kept = rows.join(chosen.where("n = 1").hint("merge"), "row_key", "left_semi")
    repeated = chosen.where("n > 1")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select("document.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
