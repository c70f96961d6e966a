"""Map whole texts through a Python function in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from granary.llm.memory import release

#: Bytes of text that a task hands to a function at once.  One text is never split.
CHUNK_BYTES = 1 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null is the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch as UTF-8; null is the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add (names compare as in Spark SQL)."""
    taken = {n.lower() for n in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def append(df: DataFrame, column: str, fields: str,
           function: Callable[[pa.RecordBatch], Sequence], keep: Sequence[str] | None = None,
           reads: Sequence[str] = (), remembers: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add the columns ``fields`` (a DDL string), computed from each chunk of rows.

    ``function`` gets rows as an Arrow batch and returns one sequence of values
    per field.  ``keep`` names the columns to carry along (default: all),
    ``reads`` others that the function needs; an existing column with the name
    of a new one is replaced.  A function that ``remembers`` goes on with what
    its worker has learnt in earlier tasks.
    """
    added = T.StructType.fromDDL(fields)
    source = without(df, [f.name for f in added if f.name.lower() != column.lower()])
    kept = list(keep) if keep is not None else source.columns
    if column not in source.columns:
        raise ValueError(f"no column {column}")
    source = source.select(*dict.fromkeys([*kept, column, *reads]))
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not remembers:
            release()
        for batch in batches:
            for rows in chunks(batch, column, chunk_bytes):
                values = function(rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in kept]
                    + [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow)],
                    names=[*kept, *arrow.names])

    schema = T.StructType([source.schema[c] for c in kept] + list(added))
    return source.mapInArrow(run, schema)
