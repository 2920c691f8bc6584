"""Versioned layer tables: publish modes, version log, partitioned layouts."""

import datetime as dt

import pytest

from vitrine.sources.tables import Lakehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_modes_and_versions(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    a = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    b = spark.createDataFrame([(3, "c")], "id bigint, v string")
    assert not lake.exists("gold", "t")
    with pytest.raises(FileNotFoundError):
        lake.read("gold", "t")
    assert _rows(lake.publish(a, "gold", "t", "create")) == [(1, "a"), (2, "b")]
    assert _rows(lake.publish(b, "gold", "t", "create")) == [(1, "a"), (2, "b")]
    assert _rows(lake.publish(b, "gold", "t", "append")) == [(1, "a"), (2, "b"), (3, "c")]
    assert lake.current_version("gold", "t")[0] == 2
    assert _rows(lake.publish(b, "gold", "t", "replace")) == [(3, "c")]
    assert lake.current_version("gold", "t")[0] == 3
    assert _rows(lake.read_version(lake.version_before("gold", "t", 3))) == \
        [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError):
        lake.publish(a, "gold", "t", "merge")


def test_partitioned_version_keeps_column_order(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    df = spark.createDataFrame(
        [(i, dt.date(2026, 1 + i % 3, 1), float(i)) for i in range(30)],
        "id bigint, mes date, valor double")
    back = lake.replace(df, "silver", "p", partition_by=["mes"])
    assert back.columns == ["id", "mes", "valor"]
    assert back.schema["mes"].dataType.simpleString() == "date"
    assert _rows(lake.read("silver", "p")) == _rows(df)


def test_same_version_written_twice_keeps_both_folders(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    first = lake.write_version(spark.createDataFrame([(1,)], "id bigint"), "c", "s", version=5)
    second = lake.write_version(spark.createDataFrame([(2,)], "id bigint"), "c", "s", version=5)
    assert first != second
    assert _rows(lake.read("c", "s")) == [(2,)]
    assert spark.read.parquet(first).count() == 1
