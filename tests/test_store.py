"""Stored tables: merges touch only their buckets, failed writes change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.sources.store import MartStore, StoredTable


def files(path) -> set:
    return {f for f in path.rglob("*.parquet") if "=-1" not in str(f)}


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k string, v long")


def contents(table) -> list:
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_merge_of_one_key_writes_one_bucket(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "k", buckets=8)
    table.upsert(rows(spark, *[(f"k{n}", n) for n in range(100)], (None, 0)))
    before = files(tmp_path)
    for _ in range(2):  # the second merge changes nothing
        later = StoredTable(spark, str(tmp_path / "t"), "k", buckets=3)  # the stored number of buckets counts
        later.upsert(rows(spark, ("k7", -7)))
        assert contents(table) == sorted([(f"k{n}", -7 if n == 7 else n) for n in range(100)] + [(None, 0)], key=repr)
    gone = before - files(tmp_path)
    assert len({f.parent for f in gone}) == 1 and len({f.parent for f in before}) == 8
    table.upsert(rows(spark, (None, 5)))
    assert (None, 5) in contents(table) and (None, 0) not in contents(table)
    near = table.read_beside(rows(spark, ("k7", 0)))
    assert ("k7", -7) in set(map(tuple, near.collect())) and near.count() < 60


def test_failed_merge_changes_nothing(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "k")
    table.upsert(rows(spark, ("a", 1), ("b", 2)))
    stopped = rows(spark, ("a", 3), ("c", 4)).withColumn("v", F.when(F.col("k") == "c", F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("v")))
    for write in (table.upsert, table.append):
        with pytest.raises(Exception, match="stopped for the test"):
            write(stopped)
        assert contents(table) == [("a", 1), ("b", 2)]
    table.upsert(rows(spark, ("a", 3)))
    assert contents(table) == [("a", 3), ("b", 2)]


def test_appends_leave_stored_rows_alone(spark, tmp_path):
    for value in range(4):
        before = files(tmp_path)
        StoredTable(spark, str(tmp_path / "t"), "k").append(rows(spark, ("a", value)))
        assert before < files(tmp_path)
    assert contents(StoredTable(spark, str(tmp_path / "t"), "k")) == [("a", n) for n in range(4)]


def test_merge_follows_changed_columns(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "k")
    table.upsert(rows(spark, *[(f"k{n}", n) for n in range(30)]))
    table.upsert(spark.createDataFrame([("k1", "new")], "k string, w string"))
    assert table.read().columns == ["k", "w"]
    assert contents(table) == sorted((f"k{n}", "new" if n == 1 else None) for n in range(30))


def test_empty_tables(spark, tmp_path):
    table = MartStore(spark, str(tmp_path)).table("fraud_features")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.createDataFrame([], "user_id string, v long"))
    assert table.exists() and table.read().columns == ["user_id", "v"] and table.read().count() == 0
    table.upsert(spark.createDataFrame([("a", 1)], "user_id string, v long"))
    assert table.read().count() == 1
