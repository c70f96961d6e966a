"""CSV files give back what was written."""

import random

import pytest

from granary.sources.tables import read_csv, write_csv

SCHEMA = "a string, b string, n int, x double"


def odd_texts():
    """Made-up texts from characters that matter to CSV."""
    rng = random.Random(3)
    pieces = ["a", '"', ",", "\n", "\r", "\r\n", " ", "\t", "\\", "é", "#", "NA", "None", "\0", " ", '\\"']
    return [None, "", " ", " x ", '"', '""', 'a"b', "two\nlines", "back\\slash, comma", "NA", "None", "null", "﻿x", *[
        "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(500)]]


@pytest.mark.parametrize("folders", [None, ["a"], ["b", "n"]])
def test_round_trip(spark, tmp_path, folders):
    texts = odd_texts()
    if folders:
        texts = texts[:60]
    rows = [(t, u, k % 3 or None, k / 7) for k, (t, u) in enumerate(zip(texts, reversed(texts)))] * 2
    path = write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), folders)
    key = lambda r: [(v is not None, v or 0 if not isinstance(v, str) else v) for v in r]
    assert sorted(map(tuple, read_csv(spark, path, SCHEMA).collect()), key=key) == sorted(rows, key=key)


def test_other_columns_or_no_files_are_errors(spark, tmp_path):
    path = write_csv(spark.createDataFrame([("x", 1)], "a string, n int"), str(tmp_path / "out"))
    with pytest.raises(Exception, match="header|CSV"):
        read_csv(spark, path, "a string, other int").collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "none"), "a string")


def test_nothing_is_overwritten(spark, tmp_path):
    rows = spark.createDataFrame([("x", 1)], "a string, n int")
    path = write_csv(rows, str(tmp_path / "out"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(rows, path)
