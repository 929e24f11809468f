"""Worked cases for the generic operators (rows made up for the test)."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from panelframe.operators.cleaning import (
    assign_instrument,
    collapse_repeat_doses,
    composite_score,
    decode_sentinels,
    drop_implausible,
    fill_partial_items,
    paired_summary,
    quartiles_by,
    reconcile_total,
    retest_delta,
)
from panelframe.operators.columns import clean_names, rename_columns, rewrite_names, select_columns
from panelframe.operators.features import filled_down_up, flatten_arrays, flatten_levels
from panelframe.operators.relational import anti_join, bind_rows_tagged, full_join, keep_groups_with_levels, left_join
from panelframe.operators.reshape import pivot_longer, pivot_wider


def test_anti_join_matches_nulls_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, None), (2, 3), (2, 3)], "x int, y int")
    b = spark.createDataFrame([(1, None)], "x int, y int")
    assert sorted(anti_join(a, b).collect()) == [(2, 3), (2, 3)]


def test_joins_with_null_keys(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, a int")
    b = spark.createDataFrame([(None, 10), (3, 30)], "k int, b int")
    assert sorted(left_join(a, b, ["k"]).collect(), key=str) == sorted([(None, 1, 10), (2, 2, None)], key=str)
    assert len(full_join(a, b, ["k"]).collect()) == 3


def test_groups_with_levels(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("b", 0), ("c", None), ("c", 1)], "id string, interv int")
    assert sorted({r.id for r in keep_groups_with_levels(df, ["id"], "interv", 2).collect()}) == ["a", "c"]


def test_repeat_doses(spark):
    rows = [(1, 1, 29.0, 1.0), (1, 2, 0.0, 1.0), (2, 1, 29.0, 1.0), (2, 2, None, 1.0), (3, 1, None, 1.0), (3, 2, None, 1.0)]
    df = spark.createDataFrame(rows, "k int, attempt int, dose double, flag double")
    got = {r.k: (r.dose, r.repeat) for r in collapse_repeat_doses(df, ["k"], "attempt", "dose", "flag").collect()}
    assert got == {1: (29.0, 1), 2: (29.0, 0), 3: (None, None)}


def test_assign_instrument_ties_go_to_second(spark):
    df = spark.createDataFrame([("a", 2, None), ("a", None, None), ("b", 2, None), ("b", 2, None)], "id string, kuss int, faces int")
    got = {r.id: r.scale for r in assign_instrument(df, "id", "kuss", "faces", "KUSS", "FACES").collect()}
    assert got == {"a": "KUSS", "b": "FACES"}


def test_retest_and_reconcile_and_fill(spark):
    df = spark.createDataFrame([(6, 2), (6, None)], "a int, b int")
    assert [r[0] for r in df.select(retest_delta(F.col("a"), F.col("b"))).collect()] == [-4, None]
    k = spark.createDataFrame([(3, 1, 1, 1, 1, 1), (None, 1, None, 1, 1, 1)], "kuss int, w int, g int, r int, b int, m int")
    rows = reconcile_total(k, "kuss", ["w", "g", "r", "b", "m"]).collect()
    assert rows[0].kuss == 5 and rows[1].kuss is None and rows[1].w is None
    items = spark.createDataFrame([(1, None, 0), (None, None, None)], "p1 int, p2 int, p3 int")
    assert [tuple(r) for r in fill_partial_items(items, ["p1", "p2", "p3"]).collect()] == [(1, 0, 0), (None, None, None)]


def test_composite_and_implausible(spark):
    df = spark.createDataFrame([(3, None, 4, 1), (0, None, None, 1), (None, None, None, 0)], "kuss int, faces int, ppmd int, interv int")
    scored = composite_score(df, [F.col("kuss"), F.col("faces"), (F.col("ppmd") * 2 / 3).cast("int")])
    assert [r.weighted_score for r in scored.collect()] == [5, 0, None]
    kept = drop_implausible(scored, (F.col("weighted_score") == 0) & (F.col("interv") == 1))
    assert kept.count() == 2


def test_paired_summary_and_quartiles(spark):
    rows = [("c", 0, 1), ("c", 0, 2), ("c", 1, 5), ("c", 1, 8), ("d", 0, 3)]
    df = spark.createDataFrame(rows, "pid string, interv int, v int")
    got = {(r.pid, r.interv): (r.min, r.med, r.max) for r in paired_summary(df, "pid", "v", "interv").collect()}
    assert got == {("c", 0): (1, 1, 2), ("c", 1): (5, 6, 8)}
    q = quartiles_by(spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0)], "g int, x double"), ["g"], ["x"]).first()
    assert (q.p25, q.p50, q.p75) == (1.75, 2.5, 3.25)


def test_flatten_absent_row_is_not_a_null(spark):
    rows = [(1, 0, 1.0), (1, 1, 1.0), (2, 0, 1.0), (2, 1, 2.0), (2, 2, 3.0)]
    df = spark.createDataFrame(rows, "id int, day int, y double")
    flat = {r.id: r for r in flatten_levels(df, "id", "day", ["y"], [0, 1, 2], "day", strict=True).collect()}
    assert flat[1].y_day2 is None and flat[1].y_sum == 2.0 and flat[1].y_range == 0.0


def test_decode_and_columns(spark):
    df = spark.createDataFrame([(None, "N", "1.7")], "a string, b string, c string")
    assert tuple(decode_sentinels(df, ["a", "b", "c"]).first()) == (0, None, 1)
    wide = spark.createDataFrame([(1, 2, 3)], "reaI_ID int, `Age in months` int, `4h_faces` int")
    assert clean_names(wide).columns == ["rea_i_id", "age_in_months", "x4h_faces"]
    assert select_columns(wide, include=re.compile("faces", re.I), rest=True).columns[0] == "4h_faces"
    assert rename_columns(wide, {0: "ID"}).columns[0] == "ID"
    assert rewrite_names(wide, [("^4h", "0_1")]).columns[2] == "0_1_faces"


def test_reshape_round_trip_and_tagged_union(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 3.0)], "id string, x double, y double")
    long = pivot_longer(df, ["id"], ["x", "y"])
    back = pivot_wider(long, ["id"], "name", "value", ["x", "y"])
    assert sorted(back.collect()) == sorted(df.collect())
    tagged = bind_rows_tagged({"one": df.select("id"), "two": df.select("id", "x")}, "src")
    assert tagged.count() == 4 and tagged.columns == ["src", "id", "x"]


def test_read_wide_table_builds_the_surgery_key(spark, small_dir):
    import os

    from panelframe.plans.export import load_ingest
    from panelframe.sources.io import read_wide_table

    wide = read_wide_table(spark, os.path.join(small_dir, "study_export.parquet"), key_cols=["pseudonym", "datum"])
    assert wide.columns[0] == "ID"
    assert wide.select("ID").distinct().count() == load_ingest(spark, small_dir).count()


def test_joins_take_dotted_names(spark):
    from panelframe.operators.relational import anti_join, full_join, join_all, left_join

    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "`k.1` int, `a.b` string")
    b = spark.createDataFrame([(1, 10), (None, 30), (4, 40)], "`k.1` int, `c.d` int")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(left_join(a, b)) == [(1, "x", 10), (2, "y", None), (None, "z", 30)]
    assert rows(full_join(a, b)) == rows(join_all([a, b])) == [(1, "x", 10), (2, "y", None), (4, None, 40), (None, "z", 30)]
    assert rows(anti_join(a, b)) == [(2, "y")]


def test_names_stay_unique_and_patterns_ignore_case(spark):
    from panelframe.operators.columns import clean_names, order_columns
    from panelframe.operators.reshape import separate

    df = spark.createDataFrame([("1 ab", 2, 3)], "`a b` string, `a.b` int, `a_b_2` int")
    assert clean_names(df).columns == ["a_b", "a_b_2", "a_b_2_2"]
    assert order_columns(df.toDF("x", "KUSS_1", "b"), ["b"], ["kuss"]).columns == ["b", "KUSS_1", "x"]
    assert separate(df.toDF("name", "b", "c"), "name", ["day", "name"]).select("day", "name").first() == ("1", "ab")


def test_repeated_cells_are_an_error(spark):
    long = spark.createDataFrame([(1, "x", 1), (1, "x", 2)], "id int, name string, value int")
    with pytest.raises(Exception, match="more than one row for x"):
        pivot_wider(long, ["id"], "name", "value", ["x"]).collect()


def test_top_fraction_counts_null_rows_and_long_casts_keep_digits(spark):
    from panelframe.functions.expressions import lenient_cast
    from panelframe.operators.windows import fill_down_up, top_fraction

    df = spark.createDataFrame([(i, v) for i, v in enumerate((None, None, 3, None, 5, None))], "i int, v int")
    assert sorted(r.v for r in top_fraction(df, 0.5, "v").collect()) == [3, 5]
    assert [r.v for r in fill_down_up(df.withColumn("k", F.lit(1)), ["k"], ["i"], ["v"]).orderBy("i").collect()] == [3, 3, 3, 3, 5, 5]
    big = spark.createDataFrame([("9007199254740993",), ("1.9",), ("x",)], "t string")
    assert [r[0] for r in big.select(lenient_cast("t", "long")).collect()] == [9007199254740993, 1, None]


def test_flatten_arrays_gives_cells_and_statistics_per_level(spark):
    df = spark.createDataFrame([(1, [4.0, 1.0, None, 3.0]), (2, [None] * 4)], "id int, y array<double>")
    one, none = (r.asDict() for r in flatten_arrays(df, ["id"], ["y"], [0, 1], ["a", "b"], strict=True).orderBy("id").collect())
    assert (one["y_0_a"], one["y_0_b"], one["y_1_a"], one["y_1_b"]) == (4, 1, None, 3)
    assert [one[f"y_{s}_day0"] for s in ("min", "median", "max", "sum", "range")] == [1, 2.5, 4, 5, 3]
    # A missing value voids the strict extremes and the range, not the median and the sum.
    assert [one[f"y_{s}_day1"] for s in ("min", "median", "max", "sum", "range")] == [None, 3, None, 3, None]
    assert [one[f"y_{s}"] for s in ("min", "median", "max", "sum", "range")] == [None, 3, None, 8, None]
    assert [none[f"y_{s}"] for s in ("min", "median", "max", "sum", "range")] == [None, None, None, 0, None]
    lenient = flatten_arrays(df, ["id"], ["y"], [0, 1, 2, 3]).orderBy("id").first()
    assert (lenient["y_day0"], lenient["y_min"], lenient["y_max"], lenient["y_range"]) == (4, 1, 4, None)


def test_filled_down_up_takes_the_value_before_then_the_one_after(spark):
    df = spark.createDataFrame([([None, 2.0, None, 5.0],), ([None] * 4,)], "y array<double>")
    assert [r[0] for r in df.select(filled_down_up(F.col("y"), 4)).collect()] == [[2, 2, 2, 5], [None] * 4]
