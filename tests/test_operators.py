"""The generic operators on small made-up rows, including NULL keys and ties."""

import pytest

from pyspark.sql import functions as F

from marketlens.operators import (
    distinct_values,
    left_join,
    map_labels,
    over_all_rows,
    preview,
    sort_by,
    top_k,
    top_k_per_group,
    unpivot,
    with_position,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_left_join_nulls_suffixes_and_fan_out(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 12)], "k string, v int")
    got = sorted(rows(left_join(left, right, "k")), key=str)
    assert got == sorted([("a", 1, 10), ("a", 1, 11), ("b", 2, None), (None, 3, None)], key=str)
    assert left_join(left, right, "k").columns == ["k", "v_x", "v_y"]
    nulls = sorted(rows(left_join(left, right, "k", match_nulls=True)), key=str)
    assert (None, 3, 12) in nulls


def test_aggregate_over_all_rows(spark):
    mixed = spark.createDataFrame([(1.0,), (2.0,), (6.0,)], "v double")
    assert rows(mixed.select(over_all_rows(F.max("v")).alias("m")).distinct()) == [(6.0,)]


def test_sorting_ties_and_positions(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "k string, v double")
    assert [r[0] for r in rows(sort_by(df, "v", tie_keys=["k"]))] == ["d", "a", "b", "c"]
    assert [r[0] for r in rows(sort_by(df, "v", ascending=True, tie_keys=["k"]))] == ["a", "b", "d", "c"]
    assert [r[0] for r in rows(top_k(df, "v", 2, tie_keys=["k"]))] == ["d", "a"]
    pos = dict((r.k, r.position) for r in with_position(df, "v", tie_keys=["k"]).collect())
    assert pos == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("x", "p", 3.0), ("x", "q", 3.0), ("x", "r", 1.0), ("y", "s", 5.0)], "g string, k string, v double"
    )
    got = sorted(rows(top_k_per_group(df, "g", "v", 2, tie_keys=["k"]).select("g", "rank", "k")))
    assert got == [("x", 1, "p"), ("x", 2, "q"), ("y", 1, "s")]


def test_unpivot_labels_distinct_preview(spark):
    df = spark.createDataFrame([("s", 1.0, None)], "id string, a double, b double")
    long = unpivot(df, ["id"], ["a", "b"], "metric", "value")
    assert sorted(rows(long), key=str) == sorted([("s", "a", 1.0), ("s", "b", None)], key=str)
    labelled = long.select(map_labels("metric", {"a": "Alpha"}).alias("m"))
    assert sorted(rows(labelled), key=str) == sorted([("Alpha",), (None,)], key=str)
    dup = spark.createDataFrame([("a",), ("a",), (None,)], "s string")
    assert sorted(rows(distinct_values(dup, "s")), key=str) == sorted([("a",), (None,)], key=str)
    assert preview(dup, 2).count() == 2 and preview(dup, 10).count() == 3
    assert preview(dup, 0).count() == 0
    with pytest.raises(ValueError):
        preview(dup, -1)
