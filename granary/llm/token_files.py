"""Store the token ids of a corpus as Huffman-coded blocks, and read them back.

A stored corpus is a folder with two Parquet tables.  ``code`` has the code
length of each id, from which both sides build the same canonical code.
``blocks`` has runs of whole documents in order: the keys and sizes of the
documents, the coded bits, and the bit offset of every 256th id.  A block can
be decoded without any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from granary.llm import batches, huffman
from granary.llm.storage import discard
from granary.llm.tokens import encoder, read_tokenizer
from granary.session import job_dir
from granary.sources.tables import read_table

#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 20


def _ids(row_ids: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in row_ids.to_pylist()]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 2) -> str:
    """Encode all texts and write them to the folder ``path`` in ascending order of ``key``.

    Each document ends with ``end_id``; null and empty texts have no other id.
    Null keys come first, and rows with equal keys are ordered by their ids.  An empty table gives an
    empty corpus.  Texts are encoded
    once: the ids are kept in the shared folder until the code, which needs the
    counts of all ids, is known.
    """
    spark = docs.sparkSession
    size = max([end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()]) + 1
    kind = np.uint16 if size <= 1 << 16 else np.uint32

    def encoded(rows: pa.RecordBatch) -> list:
        ids, sizes = encoder(tokenizer).encode(batches.texts(rows, text))
        ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
        ends = np.cumsum(sizes + 1)
        data = ids.astype(kind)
        return [[data[a:b].tobytes() for a, b in zip(ends - sizes - 1, ends)]]

    kept = job_dir(spark, "token-ids")
    plain = batches.append(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "ids binary",
                           encoded, keep=["key"], remembers=True)
    plain.write.option("compression", "zstd").parquet(kept)
    plain = spark.read.schema(plain.schema).parquet(kept)

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in parts:
            total += np.bincount(np.frombuffer(b"".join(part.column(0).to_pylist()), kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in plain.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    lengths = huffman.code_lengths(counts, huffman.limit_for(size))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(
        f"{path}/code")
    codes = huffman.canonical_codes(lengths)
    key_type = to_arrow_type(plain.schema["key"].dataType)
    blocks = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
                           T.StructField("n_ids", T.LongType()),
                           T.StructField("keys", T.ArrayType(plain.schema["key"].dataType)),
                           T.StructField("sizes", T.ArrayType(T.LongType())),
                           T.StructField("offsets", T.BinaryType()), T.StructField("bits", T.BinaryType())])

    def coded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        keys, held, waiting = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            bits, offsets = huffman.encode(ids, codes, lengths)
            row = [pa.array([part], pa.int32()), pa.array([before]), pa.array([len(ids)]),
                   pa.array([keys], pa.list_(key_type)), pa.array([[len(x) for x in held]], pa.list_(pa.int64())),
                   pa.array([offsets.tobytes()], pa.binary()), pa.array([bits], pa.binary())]
            return pa.RecordBatch.from_arrays(row, names=blocks.names)

        for rows in parts:
            for key_value, ids in zip(rows.column(0).to_pylist(), _ids(rows.column(1), kind)):
                keys.append(key_value)
                held.append(ids)
                waiting += len(ids)
                if waiting >= BLOCK_IDS:
                    yield block()
                    before, keys, held, waiting = before + waiting, [], [], 0
        if held:
            yield block()

    (plain.repartitionByRange("key", F.xxhash64("ids")).sortWithinPartitions("key", "ids")
     .mapInArrow(coded, blocks).write.option("compression", "none").parquet(f"{path}/blocks"))
    discard(spark, kept)
    return path


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per stored document: its key, the number of ids before it in the corpus (``start``),
    their number and the ids themselves as unsigned 32-bit little-endian integers."""
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((row.id for row in code), default=0) + 1, np.int64)
    for row in code:
        lengths[row.id] = row.bits
    table = huffman.decoding_table(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file part: how many ids the earlier parts hold.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    placed = blocks.join(F.broadcast(earlier), "part").select(
        (F.col("earlier") + F.col("before")).alias("first"), "n_ids", "keys", "sizes", "offsets", "bits")
    schema = T.StructType([T.StructField(key, blocks.schema["keys"].dataType.elementType)]
                          + list(T.StructType.fromDDL("start long, n_tokens long, ids binary")))
    key_type = to_arrow_type(schema[0].dataType)

    def decoded(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for k in range(batch.num_rows):
                first, count, keys, sizes, offsets, bits = (c[k].as_py() for c in batch.columns)
                ids = huffman.decode(bits, np.frombuffer(offsets, np.uint32), count, table)
                ends = np.cumsum(np.array(sizes, np.int64))
                begins = ends - sizes
                data = [ids[a:b].tobytes() for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), pa.array(first + begins), pa.array(ends - begins),
                     pa.array(data, pa.binary())], names=schema.names)

    return placed.mapInArrow(decoded, schema)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as coded files and report every document as read back."""
    path = write_token_files(read_table(spark, data_dir, "documents"), job_dir(spark, "token-files"),
                             read_tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
