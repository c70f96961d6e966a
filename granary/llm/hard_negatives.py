"""Mine hard negatives for training embeddings: near rows of another label, but not too near.

For each anchor, its nearest rows of the same label are positives.  Each positive
sets a window of scores in which negatives are hard enough and still clearly
worse than the positive.  The windows of an anchor overlap, so the upper limits of all of them
cut the scores into slots that don't.  One search keeps the best negatives of each
slot, and every window is answered from its own slot and those below.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.storage import stored

#: Rows on each side of a tile of the score matrix, at most and at least; small tables get smaller tiles for more tasks.
TILE, LEAST = 1 << 17, 1 << 12
#: Scores that a task holds at once.
SCORES = 1 << 22


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; one that is shorter than ``width`` goes on with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in the fastest type that gives exact integer products; these must fit into 64 bits."""
    largest = np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0) * a.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return a.astype(kind), b.astype(kind)


def _best(groups: Sequence[np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of each group stand; of equal ones, those with smaller ids."""
    order = np.lexsort((ids, -scores, *groups))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    starts = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < k]


def _tile(anchors: pa.Table, rows: pa.Table, pick: Callable[..., tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
    """Score anchors against rows, a few anchors at a time; ``pick`` chooses pairs and names a slot for each."""
    widths = [np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max(initial=0) for t in (anchors, rows)]
    a, b = _exact(*(_matrix(t.column("vector"), max(widths)) for t in (anchors, rows)))
    labels = pa.chunked_array([*anchors.column("label").chunks, *rows.column("label").chunks],
                              anchors.column("label").type).combine_chunks().dictionary_encode().indices.to_numpy()
    mine, theirs = labels[:len(a)], labels[len(a):]
    ids, others = (t.column("id").to_numpy() for t in (anchors, rows))
    found = [(np.empty(0, np.int64),) * 4]
    step = max(1, SCORES // max(1, len(b)))
    for first in range(0, len(a) if len(b) else 0, step):
        part = slice(first, first + step)
        scores = a[part] @ b.T
        which, other, slot = pick(scores, mine[part, None] == theirs, ids[part, None] != others, others, part)
        found.append((ids[part][which], others[other], scores[which, other].astype(np.int64), slot))
    return dict(zip(("anchor", "other", "score", "slot"), map(np.concatenate, zip(*found))))


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` rows of a tile with each anchor's label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        def pick(scores, same, different, others, part):
            lowest = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
            usable = same & different
            if scores.shape[1] > k:
                # Only scores that reach the k-th best can count.
                usable &= scores >= np.partition(np.where(usable, scores, lowest), -k, axis=1)[:, -k, None]
            which, other = np.nonzero(usable)
            best = _best([which], scores[which, other], others[other], k)
            return which[best], other[best], np.zeros(len(best), np.int64)

        return pa.table(_tile(anchors, rows, pick))
    return run


def _negatives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` rows of a tile in each of an anchor's slots with another label than the anchor's."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        limits = anchors.column("limits").to_pylist()
        uppers = np.full((len(limits), max(map(len, limits), default=0)), np.iinfo(np.int64).min)
        for row, upper in zip(uppers, limits):
            row[:len(upper)] = upper
        lowest = anchors.column("lowest").to_numpy()

        def pick(scores, same, different, others, part):
            inside = ~same & (scores <= uppers[part].max(axis=1)[:, None]) & (scores >= lowest[part, None])
            which, other = np.nonzero(inside)
            values = scores[which, other].astype(np.int64)
            above = np.where(uppers[part][which] >= values[:, None], uppers[part][which], np.iinfo(np.int64).max)
            slot = above.min(axis=1) if len(which) else values
            best = _best([which, slot], values, others[other], k)
            return which[best], other[best], slot[best]

        return pa.table(_tile(anchors, rows, pick))
    return run


def _search(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], k: int,
            function: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """The ``k`` best pairs for each anchor and slot, from all tiles of the score matrix.

    A tile pairs a bounded share of the anchors with a bounded share of the rows.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    down = max(1, math.ceil(counts[0] / TILE))
    across = max(1, math.ceil(counts[1] / TILE), min(tasks, counts[1] // LEAST))
    dealt = lambda df, mine, n, other, m: df.withColumns({
        mine: F.pmod(F.xxhash64("id"), F.lit(n)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))})
    # A number of partitions of our own: tiles are small, but each is much work.
    sides = [df.repartition(down * across, "down", "across").groupBy("down", "across") for df in
             (dealt(anchors.toDF(*anchors.columns), "down", down, "across", across), dealt(rows, "across", across, "down", down))]
    pairs = sides[0].cogroup(sides[1]).applyInArrow(function, "anchor long, other long, score long, slot long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, vector_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its ``positives`` nearest rows of its own.

    ``anchors`` tells which rows are anchors.  Components are multiplied by ``scale`` and rounded
    down; a score is the inner product of two such vectors.  Negatives must score
    between the two percentages of ``window`` of the positive's score.  Higher scores come first, then smaller ids.

    Every row is compared with every anchor.  Rows with a null id, label, vector or component, or one that isn't
    finite, take no part.  Of rows with the same id, the one with the smallest label and vector does.  A shorter vector
    goes on with zeros.  Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(f"`{vector_id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), anchors.alias("anchor"),
                          F.transform(f"`{vector}`", lambda x: x.cast("double")).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", odd))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row"))
                  .select("id", "row.*"), "vectors")
    counts = rows.agg(F.count_if("anchor"), F.count("*")).first()
    asked = rows.where("anchor").drop("anchor")
    near = stored(_search(asked, rows.drop("anchor"), counts, positives, _positives(positives)), "positives")

    low, high = window
    windows = (near.withColumns({"upper": F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100"),
                                 "lower": F.expr(f"(score * {low} + pmod(-score * {low}, 100)) div 100")})
               .where("lower <= upper").groupBy("anchor")
               .agg(F.collect_list(F.struct("other", "score", "lower", "upper")).alias("windows")))
    slots = windows.select(F.col("anchor").alias("id"), F.array_distinct("windows.upper").alias("limits"),
                           F.array_min("windows.lower").alias("lowest"))
    found = _search(asked.join(slots, "id"), rows.drop("anchor"), counts, negatives, _negatives(negatives))
    best = found.groupBy("anchor").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "other", "score", "slot"))).alias("found"))

    # Slots don't overlap, so those from a window's upper limit down, one behind the other, are in order.
    hard = F.filter(F.slice(F.filter("found", lambda x: x["slot"] <= F.col("positive.upper")), 1, negatives),
                    lambda x: x["score"] >= F.col("positive.lower"))
    return (windows.join(best, "anchor").select("anchor", "found", F.explode("windows").alias("positive"))
            .select("anchor", "positive", F.posexplode(hard).alias("k", "negative"))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive.other").alias("positive_id"),
                    (F.col("k") + 1).alias("rank"), F.col("negative.other").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score")))
