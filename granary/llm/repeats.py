"""Remove long strings that occur more than once in a corpus.

A string is repeated if the same bytes start anywhere else.  Comparing the
strings at all positions would move many times the corpus, so positions are
ranked in rounds of growing length, and those that are unique drop out:

1. From each text, positions are sampled by content: in any 128 bytes the one
   whose next eight bytes have the smallest hash.  Equal strings have equal
   samples.  Each sample stands for the strings that it was chosen for, and all of those share
   273 bytes, the *core*.  A core found once rules all of them out.
2. The strings of a sample together cover a *stretch* of bytes.  If a stretch is found twice,
   all its strings are repeated.
3. What is left lies at the edges of repeated passages.  There, each string of
   full length is compared, once for each distinct stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import batches
from granary.llm.storage import stored
from granary.sources.tables import read_table

#: Length in bytes of the strings that are compared.
LENGTH = 400
#: Consecutive positions among which one is sampled.
SPREAD = 128
#: Strings of a text that are sampled at once.
PART = 1 << 22
#: Strings that a task hands on at once.
STRINGS = 1 << 18
#: Tasks among which the samples of one very frequent stretch are spread.
SHARES = 8
_PLACE = np.uint64((1 << 28) - 1)  # bits for the position within a part


def _samples(text: memoryview, length: int, spread: int, part: int = PART) -> Iterator[np.ndarray]:
    """Sampled positions, each with the first and last start of the strings that it stands for, part by part."""
    count = len(text) - length + 1
    held = np.empty((3, 0), np.int64)
    for start in range(0, count, part):
        found = _part_samples(text[start:start + part + length - 1], length, spread) + start
        if held.size and held[0, 0] == found[0, 0]:  # the strings of one sample lie in both parts
            found[1, 0] = held[1, 0]
        else:
            found = np.hstack((held, found))
        if start + part < count:
            found, held = found[:, :-1], found[:, -1:]
        yield found


def _part_samples(text: memoryview, length: int, spread: int) -> np.ndarray:
    count = len(text) - length + 1
    eight = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    eight = (eight ^ (eight >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    eight = (eight ^ (eight >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The position settles ties, the same way wherever the same bytes stand.
    smallest = (eight & ~_PLACE) | (_PLACE - np.arange(len(eight), dtype=np.uint64))
    width = 1
    while width < spread:
        step = min(width, spread - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    smallest = smallest[:count]
    new = np.flatnonzero(np.diff(smallest))
    first = np.append(0, new + 1)
    return np.stack(((_PLACE - (smallest[first] & _PLACE)).astype(np.int64), first, np.append(new, count - 1)))


def _sampled(texts: DataFrame, length: int, spread: int) -> DataFrame:
    """One row per sample: its text, the first and last start of its strings, and hashes of core and stretch."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest as digest

        def batch(out: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in out[3:])],
                names=["key", "first", "last", "core", "stretch"])

        for part in parts:
            for rows in batches.chunks(part, "text"):
                out: list[list] = [[], [], [], [], []]
                for key, text in zip(rows.column("key").to_pylist(), batches.utf8(rows, "text")):
                    data = memoryview(text)
                    for found in _samples(data, length, spread):
                        place, first, last = found.tolist()
                        out[0] += [key] * len(place)
                        out[1] += first
                        out[2] += last
                        out[3] += [digest(data[x:x + length - spread + 1]) for x in place]
                        out[4] += [digest(data[a:b + length], x - a) for x, a, b in zip(place, first, last)]
                        if len(data) > PART:
                            yield batch(out)
                            out = [[], [], [], [], []]
                yield batch(out)

    return texts.select("key", "text").mapInArrow(run, "key long, first int, last int, core long, stretch long")


def _frequent(found: DataFrame, stretches: DataFrame) -> DataFrame:
    """The samples whose stretch is one of ``stretches``; those of a very frequent one are spread over several tasks."""
    share = F.pmod(F.xxhash64("key", "first"), F.lit(SHARES)).alias("share")
    shares = stretches.select("stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share"))
    return found.select("key", "first", "last", "stretch", share).join(shares, ["stretch", "share"]).select("key", "first", "last")


def _strings(rows: DataFrame, length: int) -> DataFrame:
    """One row per string of full length in the given stretches of each text."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest as digest

        def strings(out: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.bool_()),
                 pa.array(np.array(out[3], np.uint64).view(np.int64))], names=["key", "place", "open", "string"])

        for part in parts:
            for batch in batches.chunks(part, "text", 1 << 20):
                out: list[list] = [[], [], [], []]
                for key, text, stretches in zip(batch.column("key").to_pylist(), batches.utf8(batch, "text"),
                                                batch.column("stretches").to_pylist()):
                    data = memoryview(text)
                    for s in stretches:
                        places = range(s["first"], s["last"] + 1)
                        out[0] += [key] * len(places)
                        out[1] += places
                        out[2] += [s["open"]] * len(places)
                        out[3] += [digest(data[p:p + length]) for p in places]
                        if len(out[0]) > STRINGS:
                            yield strings(out)
                            out = [[], [], [], []]
                yield strings(out)

    return rows.mapInArrow(run, "key long, place int, open boolean, string long")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   spread: int = SPREAD) -> DataFrame:
    """One row per text: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Removed is each byte inside a string of ``length`` bytes that also starts elsewhere, in the same
    text or another one; overlaps count, and strings are judged on the
    texts as given.  No copy is spared, so repeated rows lose all their long strings.  Null and
    empty texts, and texts shorter than ``length``, stay as they are.
    """
    if length < spread + 7:
        raise ValueError("strings must be longer than the sampling distance by seven bytes")
    # Rows that agree in id and text share a key; their spans are the same.
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    samples = _sampled(texts, length, spread)
    cores = samples.groupBy("core").agg(F.count("*").alias("n"), F.min("stretch").alias("low"),
                                        F.max("stretch").alias("high")).where("n > 1")
    cores = stored(cores.select("core", (F.col("low") == F.col("high")).alias("whole")), "repeated-cores")
    found = stored(samples.join(cores, "core").select("key", "first", "last", "stretch", "whole"), "repeated-samples")

    # Stretches that share a core with others: those found twice are repeated as a whole.
    edges = found.where("not whole").groupBy("stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at"))
    edges = stored(edges, "edge-stretches")
    compared = edges.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(
        F.struct("at.first", "at.last", (F.col("n") == 1).alias("open"))).alias("stretches"))
    # All columns of the texts are taken here, so that both joins with them share one shuffle.
    strings = _strings(texts.join(compared, "key").select("id", "key", "text", "stretches"), length)
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")

    spans = (found.where("whole").select("key", "first", "last")
             .union(_frequent(found.where("not whole"), edges.where("n > 1")))
             .union(strings.where("open").join(twice, "string").select("key", "place", "place")))
    per_text = spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(rows: pa.RecordBatch) -> list:
        removed, runs, kept = [], [], []
        for data, starts in zip(batches.utf8(rows, "text"), rows.column("spans").to_pylist()):
            pieces, gone, count, done = [], 0, 0, 0
            for first, end in sorted((s["first"], s["last"] + length) for s in starts or ()):
                if first > done or not count:
                    pieces.append(data[done:first])
                    count, done = count + 1, first
                if end > done:
                    gone, done = gone + end - done, end
            removed.append(gone), runs.append(count), kept.append(b"".join([*pieces, data[done:]]) if count else data)
        return [removed, runs, kept]

    marked = texts.join(per_text, "key", "left").withColumn("n_bytes", F.octet_length("text").cast("long"))
    return batches.append(marked, "text", "n_removed long, n_spans long, kept binary", cut, keep=["id", "n_bytes"], reads=["spans"])


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that the corpus repeats."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
