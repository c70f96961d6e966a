"""Bring the loaded medical tables up to date with the provider's next full export."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.relational import with_surrogate_key
from granary.plans.medical import CHILD_KINDS, LAST_ID_SCHEMA, child_facts, child_rows, links, parse_patients
from granary.session import job_dir
from granary.sources.tables import write_table

#: Column that names a row of each table in the list of changes.
VALUE_COLUMNS = {"patients": "name", "trackers": "fitness_record_id", "appointments": "appointment_text"} | {
    table: column for kind, _, table, column in CHILD_KINDS if kind != "appointment"}

#: Copies of one row that a generator makes at a time.
COPY_BLOCK = 65536


def merge_rows(stored: DataFrame, wanted: DataFrame, last_id: int) -> DataFrame:
    """The rows of a table before or after it is made equal to ``wanted``, each with its ``id`` and ``state``.

    ``stored`` has the columns of ``wanted`` and ``id``.  Rows compare by all columns but the id, nulls equal, and
    repeated rows count: of a row given m times before and n times after, the smaller number is kept, with the lowest ids.
    Added rows are numbered from ``last_id`` on.
    """
    spark, cols = stored.sparkSession, wanted.columns
    sides = stored.select(*cols, F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        wanted.select(*cols, F.lit(0).alias("before"), F.lit(1).alias("after")))
    counts = sides.groupBy(*cols).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    path = os.path.join(job_dir(spark, "changed_rows"), "counts")
    # Stored, as the number given to each changed row must not differ between the steps below.
    changed = spark.read.parquet(write_table(counts.where("before <> after").withColumn("row", F.monotonically_increasing_id()), path))

    fewer = changed.where("after < before").select(*[F.col(c).alias(f"was_{c}") for c in cols], "row", "after")
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"was_{c}")) for c in cols])
    found = stored.join(fewer, same, "left").select("id", *cols, "row", "after")
    state = F.when(F.col("after").isNull(), "kept").when(F.col("after") == 0, "removed")
    whole = found.where("after IS NULL OR after = 0").select("id", *cols, state.alias("state"))

    # Where only some copies go, all copies are ranked across tasks: one row may have very many.
    ranked = with_surrogate_key(found.where("after > 0"), ["row", "id"], "place")
    first = ranked.groupBy("row").agg(F.min("place").alias("first"))
    partly = ranked.join(first, "row").select("id", *cols, F.when(F.col("place") - F.col("first") < F.col("after"), "kept")
                                              .otherwise("removed").alias("state"))

    missing = F.col("after") - F.col("before")
    blocks = changed.where("after > before").select(*cols, missing.alias("n"), F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((missing - 1) / COPY_BLOCK))).alias("block"))
    copies = F.least(F.lit(COPY_BLOCK), F.col("n") - F.col("block") * COPY_BLOCK).cast("int")
    added = with_surrogate_key(blocks.select(*cols, F.explode(F.array_repeat(F.lit(True), copies)).alias("copy")).drop("copy"), cols)
    return whole.unionByName(partly).unionByName(
        added.select((F.col("id") + last_id).alias("id"), *cols, F.lit("added").alias("state")))


def refresh_model(spark: SparkSession, loaded: str, stage: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables in the folder ``loaded`` anew to ``out_dir``, up to date with a full export ``stage``.

    Rows that the export still gives keep their ids, the others go, and new rows get ids that no row ever had.  The
    device catalogue stays as it is.  Returns every row before or after the refresh with its state: kept, added or removed;
    the full rows are in the folder ``changes``.  ``loaded`` is left alone, so a failed refresh can be run again.
    """
    catalog = spark.read.parquet(write_table(spark.read.parquet(os.path.join(loaded, "fitness_records")),
                                             os.path.join(out_dir, "fitness_records")))
    last_id = spark.read.parquet(os.path.join(loaded, "last_ids")).agg(F.max("last_id")).first()[0]
    wanted = {"patients": parse_patients(stage), **child_rows(child_facts(stage)), "trackers": links(stage, catalog)}

    # All tables are merged in one go, as rows with the columns of all of them.
    together = lambda tables: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                                     [rows.withColumn("table_name", F.lit(table)) for table, rows in tables.items()])
    merged = merge_rows(together({table: spark.read.parquet(os.path.join(loaded, table)) for table in wanted}), together(wanted), last_id)
    changes = spark.read.schema(merged.schema).parquet(write_table(merged, os.path.join(out_dir, "changes"), ["table_name"]))
    for table, rows in wanted.items():
        current = changes.where((F.col("table_name") == table) & (F.col("state") != "removed"))
        write_table(current.select("id", *rows.columns), os.path.join(out_dir, table))
    last_id = max(last_id, changes.agg(F.max("id")).first()[0] or 0)
    write_table(spark.createDataFrame([(table, last_id) for table in [*wanted, "fitness_records"]], LAST_ID_SCHEMA).coalesce(1),
                os.path.join(out_dir, "last_ids"))
    value = F.coalesce(*[F.when(F.col("table_name") == table, F.col(column).cast("string")) for table, column in VALUE_COLUMNS.items()])
    return changes.select("table_name", "patient_id", value.alias("value"), "state")
