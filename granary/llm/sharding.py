"""Deal the rows of a table over shards of limited size by extendible hashing.

Shards are buckets of a hash, named by the first bits of it.  A bucket above
the limit is split on one more bit, others are left alone, so shards differ in
depth and none is split needlessly.  All of it is DataFrame work on a narrow
table of hashes and sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.batches import without
from granary.llm.storage import stored
from granary.sources.tables import read_table

#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20


def _prefix(bits: Column | str, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(bits, 64 - depth) if depth else F.lit(0).cast("long")


def _directory(sizes: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """For each bucket at ``depth``: the shard that holds it, which is the bucket itself or one above it.

    The shard is the first bucket on the way down from depth ``above`` that is
    within the limit or has only one row; ``shard_depth`` is null if there is none.
    """
    cells = sizes.groupBy(_prefix("bits", depth).alias("cell")).agg(F.sum("bytes").alias("bytes"),
                                                                    F.sum("rows").alias("rows"))
    way = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("shard_depth"))
    way = way.withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {depth} - shard_depth)"))
    buckets = way.groupBy("shard_depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("n"))
    fit = (F.col("shard_bytes") <= limit) | (F.col("n") <= 1)
    return (way.select("cell", "shard_depth", "bucket").join(buckets, ["shard_depth", "bucket"])
            .groupBy("cell").agg(F.min(F.when(fit, F.struct("shard_depth", "bucket", "shard_bytes"))).alias("shard")))


def assign_shards(rows: DataFrame, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, the shard's name, and ``shard_bytes``, the sum of ``size`` over its rows.

    Names are the hash's first bits, such as ``0110``; a single shard is named
    ``all``.  The hash is that of the whole row, so rows with one frequent key
    spread as well.  Rows that agree in every column share all its bits; if
    such repeats exceed the limit, they are numbered and dealt anew, under names that
    go on after a dash.  Only a row that is larger than the limit by itself makes a larger shard.
    Null sizes count as 0.  An empty table stays empty.  Existing columns
    with the new names are replaced.
    """
    rows = without(rows, ["shard", "shard_bytes"])
    names = rows.columns
    hashed = rows.select(F.struct("*").alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in names]).alias("bits"),
                         F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    return _dealt(hashed, limit, "").select("row.*", "shard", "shard_bytes")


def _dealt(hashed: DataFrame, limit: int, name: str) -> DataFrame:
    sizes = stored(hashed.select("bits", "bytes").groupBy("bits").agg(F.sum("bytes").alias("bytes"),
                                                                     F.count("*").alias("rows")), "shard-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth, above, levels = min(60, max(0, math.ceil(math.log2(max(1, total / limit)))) + 3), 0, []
    while True:
        level = stored(_directory(sizes, above, depth, limit), "shard-directory")
        levels.append((depth, level))
        over = level.where("shard is null").select("cell")
        if depth == 64 or over.isEmpty():
            break
        sizes = sizes.join(over, _prefix("bits", depth) == F.col("cell"), "left_semi")
        above, depth = depth, min(64, depth + 8)

    placed, shard = hashed, F.lit(None)
    for k, (depth, level) in enumerate(levels):
        placed = placed.join(level.select(F.col("cell").alias(f"cell_{k}"), F.col("shard").alias(f"shard_{k}")),
                             _prefix("bits", depth) == F.col(f"cell_{k}"), "left")
    shard = F.coalesce(*[F.col(f"shard_{k}") for k in range(len(levels))])
    placed = placed.select("row", "bits", "bytes", shard.alias("at"))
    bits = F.when(F.col("at.shard_depth") > 0, F.expr("lpad(bin(at.bucket), at.shard_depth, '0')")).otherwise("all")
    done = placed.where("at is not null").select("row", F.concat(F.lit(name), bits).alias("shard"),
                                                 F.col("at.shard_bytes").alias("shard_bytes"))
    if over.isEmpty():
        return done
    # Equal rows beyond the limit: a stored copy gives each a lasting number, which makes new bits.
    repeats = stored(placed.where("at is null").select("row", "bytes", F.xxhash64("bits", F.monotonically_increasing_id())
                                                       .alias("bits")), "shard-repeats")
    return done.unionByName(_dealt(repeats, limit, f"{name}repeats-"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows with a column ``shard`` to one folder per shard."""
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MB of text."""
    docs = read_table(spark, data_dir, "documents")
    size = F.octet_length("text")
    rows = docs.withColumn("n_bytes", F.coalesce(size, F.lit(0)).cast("long"))
    return assign_shards(rows, F.col("n_bytes")).select("doc_id", "n_bytes", "shard", "shard_bytes")
