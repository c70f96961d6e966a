"""Refreshing loaded tables: ids, repeated rows and the laws of a refresh."""

import os
from collections import Counter

from pyspark.sql import functions as F

from granary.plans import medical, medical_refresh
from granary.sources.tables import read_table


def test_copies_are_kept_added_and_removed_by_number(spark):
    schema = "id bigint, patient_id bigint, name string"
    stored = spark.createDataFrame([(1, 1, "a"), (2, 1, "a"), (5, 1, "a"), (3, None, None), (4, 2, "gone"), (7, 3, "b")], schema)
    wanted = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (3, "b"), (4, None)], "patient_id bigint, name string")
    rows = {tuple(r) for r in medical_refresh.merge_rows(stored, wanted, 9).select("id", "patient_id", "name", "state").collect()}
    added = {r for r in rows if r[3] == "added"}
    assert rows - added == {(1, 1, "a", "kept"), (2, 1, "a", "kept"), (5, 1, "a", "removed"), (3, None, None, "kept"),
                            (4, 2, "gone", "removed"), (7, 3, "b", "kept")}
    assert {r[1:3] for r in added} == {(None, None), (4, None)} and {r[0] for r in added} == {10, 11}


def test_refreshes_equal_full_loads_and_never_reuse_ids(spark, odd, tmp_path):
    records = medical.staging(spark, odd)
    exports = [records, records.where("patient_id % 3 > 0").withColumn("allergies", F.lit("Pollen")), records]
    medical.load_model(spark, odd, str(tmp_path / "0"))
    used, names = {}, ["patients", *[t for _, _, t, _ in medical.CHILD_KINDS], "trackers"]
    stored = lambda k, t: [tuple(r) for r in spark.read.parquet(str(tmp_path / str(k) / t)).select(
        "id", *[c for c in spark.read.parquet(str(tmp_path / "0" / t)).columns if c != "id"]).collect()]
    for k, export in enumerate(exports, 1):
        states = Counter(r.state for r in medical_refresh.refresh_model(spark, str(tmp_path / str(k - 1)), export, str(tmp_path / str(k))).collect())
        if k == 1:
            assert set(states) == {"kept"}  # nothing has changed
        for table in names:
            before, after = {r[0]: r for r in stored(k - 1, table)}, {r[0]: r for r in stored(k, table)}
            assert len(after) == len(stored(k, table)) and all(before[i] == after[i] for i in before.keys() & after.keys())
            assert not (after.keys() - before.keys()) & used.setdefault(table, set(before))
            used[table] |= after.keys()
    for table in names:  # the last export is the first one again
        assert Counter(r[1:] for r in stored(3, table)) == Counter(r[1:] for r in stored(0, table))
    assert os.path.exists(str(tmp_path / "3" / "fitness_records")) and read_table(spark, odd, medical.CATALOG).count() == \
        spark.read.parquet(str(tmp_path / "3" / "fitness_records")).count()
