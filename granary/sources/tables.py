"""Table scans and sinks.

Scans are lazy: a projection or filter written after ``read_table`` reaches
the Parquet reader (column pruning, pushed filters, row-group skipping), so
jobs read only the columns they use.
"""

from __future__ import annotations

import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan one Parquet table; a missing table is an error, never an empty frame."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


#: Both directions quote alike: an inner quote is doubled, and a backslash is an ordinary character.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "lineSep": "\n", "quote": '"', "escape": '"',
              "charToEscapeQuoteEscaping": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_tokens: tuple[str, ...] = (), line_breaks: bool = True) -> DataFrame:
    """Scan UTF-8 CSV files with a header; what :func:`write_csv` wrote comes back unchanged.

    An empty field is null, a quoted empty one is empty text, and ``null_tokens`` are further texts
    that mean null; all others, such as ``None``, are real values.  In a column declared as a number,
    text that is no number is null.  Without a schema every column is text, so no inference scan is
    paid; with one, the header must have its names.  A missing path is an error, and files in the folders below it are read too.

    Quoted fields may hold line breaks, so a task reads whole files.  Without ``line_breaks`` large files
    are split among tasks.
    """
    # The reader needs some text for empty fields; no value can equal a random one.
    reader = spark.read.options(**CSV_FORMAT, multiLine=line_breaks, nullValue=uuid.uuid4().hex, emptyValue="",
                                enforceSchema=False, recursiveFileLookup=True)
    rows = (reader if schema is None else reader.schema(schema)).csv(path)
    tokens = list(null_tokens)
    return rows.select([F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) if tokens and t == "string"
                        else F.col(f"`{c}`") for c, t in rows.dtypes])


def write_csv(df: DataFrame, path: str, folders: list[str] | None = None) -> str:
    """Write UTF-8 CSV files with a header to a new folder ``path``.

    Null is an empty field and empty text is ``""``.  With ``folders``, rows that differ in these columns
    go to different folders, and the files still have the columns.  A folder is named after its value, or
    after the value's hash if no file system could be trusted with it.  Rows are gathered by folder first, and
    Spark deals a large one to several tasks.
    """
    if folders:
        text = {c: F.col(f"`{c}`").cast("string") for c in folders}
        df = df.hint("rebalance", *[F.col(f"`{c}`") for c in folders]).withColumns(
            {f"by_{c}": F.when(t.rlike(r"\A[A-Za-z0-9_-]{1,40}\z"), t).otherwise(F.hex(F.xxhash64(t))) for c, t in text.items()})
    writer = df.write.options(**CSV_FORMAT, nullValue="", emptyValue='""')
    (writer.partitionBy(*[f"by_{c}" for c in folders]) if folders else writer).csv(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Parquet sink.  Writing a table also cuts the lineage of later reads."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def conform(df: DataFrame, mapping: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Rename the expected columns and keep them in mapping order.

    Missing expected columns are reported with a warning and left out; they
    are not an error.  Returns the frame and the list of missing names.
    """
    present = set(df.columns)
    missing = [src for src in mapping if src not in present]
    if missing:
        warnings.warn(f"missing expected columns: {missing}", stacklevel=2)
    cols = [df[src].alias(dst) for src, dst in mapping.items() if src in present]
    return df.select(*cols), missing
