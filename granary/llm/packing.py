"""Pack tokenized documents into training sequences of balanced cost.

A step's time follows the sequence that costs most, and attention makes that
cost grow with the square of a document's length.  So each document goes to the
sequence that costs least so far among those with room for it, longest
documents first.  Documents may be cut, which lets every sequence end full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.llm import batches
from granary.llm.tokens import encoder, read_tokenizer
from granary.sources.tables import read_table

#: Tokens that a task packs together: 512 sequences, a few MB.
GROUP_TOKENS = 1 << 21
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def capacities(total: int, capacity: int) -> np.ndarray:
    """Sequence lengths that hold ``total`` tokens without padding.

    All are full but for the rest, which is dealt over lengths that are powers
    of two; those are used as they are.
    """
    full, rest = divmod(total, capacity)
    return np.array([capacity] * full + [1 << k for k in range(rest.bit_length())[::-1] if rest >> k & 1], np.int64)


def assign(lengths: np.ndarray, capacity: int = 4096, width: int = 4096) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of the given lengths.

    A piece of n tokens costs ``n + n * n / (6 * width)``: the layers' matrix
    products are linear, attention is quadratic, and at a model width of
    ``width`` they stand in that ratio.  Ties go to the earlier document and
    the earlier sequence.  If no sequence has room for a whole document, the one with
    the most room takes its first part.
    """
    cost = lambda n: n + n * n / (6 * width)
    room = capacities(int(lengths.sum()), capacity)
    used, load = np.zeros_like(room), np.zeros(len(room))
    pieces = []
    for document in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= left
            best = int(np.where(fits, load, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(left, int(room[best]))
            pieces.append((int(document), start, n, best, int(used[best])))
            room[best] -= n
            used[best] += n
            load[best] += cost(n)
            start, left = start + n, left - n
    return pieces


def pack_sequences(docs: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",), text: str = "text",
                   capacity: int = 4096, end_id: int = 2, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its ids.

    ``tokenizer`` is the JSON of a tokenizer; every document ends with
    ``end_id``, so an empty or null text is one token.  ``ids`` holds unsigned
    32-bit little-endian integers.  Each task packs its own documents as they
    come, about ``group_tokens`` at a time, so nothing is shuffled and equal
    or repeated rows are simply packed one by one.  The columns ``keep`` are
    carried along; an empty table gives no pieces.
    """
    added = T.StructType.fromDDL(PIECES)
    kept = [c for c in keep if c.lower() not in {f.name.lower() for f in added}]
    source = docs.select(*dict.fromkeys([*kept, text]))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId() << 32, 0
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = pa.Table.from_batches([b for b, _, _ in held])
            ids, sizes = (np.concatenate(x) for x in list(zip(*held))[1:])
            first = np.cumsum(sizes) - sizes
            pieces = sorted(assign(sizes, capacity))
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            data = [ids[a:a + n].tobytes() for a, n in zip(first[doc] + start, length)]
            table = pa.table([*rows.select(kept).take(pa.array(doc)).columns, start, length, sizes[doc],
                              task + number + sequence, offset, pa.array(data, pa.binary())],
                             names=[*kept, *added.names])
            number += int(sequence.max()) + 1
            held.clear()
            yield from table.combine_chunks().to_batches(max_chunksize=2000)

        waiting = 0
        for part in parts:
            for rows in batches.chunks(part, text):
                ids, sizes = encoder(tokenizer).encode(batches.texts(rows, text))
                at = np.cumsum(sizes)
                ids = np.insert(ids, at, np.uint32(end_id))
                held.append((rows, ids, sizes + 1))
                waiting += len(ids)
                if waiting >= group_tokens:
                    yield from packed()
                    waiting = 0
        if held:
            yield from packed()

    return source.mapInArrow(run, T.StructType([source.schema[c] for c in kept] + list(added)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return (pack_sequences(docs, read_tokenizer("word_bpe_49k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
