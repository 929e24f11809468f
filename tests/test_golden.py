"""Worked cases for the null rules and the composite operators.

All rows here are small, made up for the test, and include the odd cases
(nulls, zeros, ties, repeats) the rules are about.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelframe.functions.expressions import composite_key, parse_number, percent_label, row_sum, trunc_int
from panelframe.operators.aggregates import STATISTICS, distinct_count
from panelframe.operators.logistic import fit_logistic
from panelframe.operators.profile import null_or_zero_counts, null_or_zero_percent, null_percent, prune_by_count, prune_by_percent
from panelframe.operators.windows import fill_down_up
from panelframe.plans.observations import decode_cell, parse_time_code


def _stats(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "k int, x double")
    exprs = [STATISTICS[s](F.col("x"), None).alias(s) for s in ("min", "median", "max", "sum", "min_strict", "max_strict", "range")]
    return df.groupBy("k").agg(*exprs).first()


def test_statistics_with_a_gap(spark):
    r = _stats(spark, [1.0, None, 4.0])
    assert (r["min"], r["median"], r["max"], r["sum"]) == (1.0, 2.5, 4.0, 5.0)
    assert r["min_strict"] is None and r["max_strict"] is None and r["range"] is None


def test_statistics_all_null(spark):
    r = _stats(spark, [None, None])
    assert r["sum"] == 0
    assert all(r[s] is None for s in ("min", "median", "max", "min_strict", "max_strict", "range"))


def test_null_or_zero_profiles(spark):
    df = spark.createDataFrame([(0,), (None,), (3,), (5,)], "c int")
    assert null_or_zero_counts(df).first()["value"] == 2
    assert null_percent(df).first()["procent_NA"] == "25 %"
    assert null_or_zero_percent(df).first()["procent_NA_and_0"] == "50 %"
    assert prune_by_count(df, 2).columns == []
    assert prune_by_percent(df, 50).columns == ["c"]


def test_text_zero_counts_as_zero(spark):
    df = spark.createDataFrame([("0",), ("a",), (None,)], "t string")
    assert null_or_zero_counts(df).first()["value"] == 2


def test_percent_labels(spark):
    df = spark.createDataFrame([(12.5,), (0.0,), (100.0 / 3,), (100.0,), (0.0004,)], "p double")
    got = [r[0] for r in df.select(percent_label(F.col("p"))).collect()]
    assert got == ["12.5 %", "0 %", "33.333 %", "100 %", "0 %"]


def test_row_sum_modes(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    cols = [F.col("a"), F.col("b")]
    rows = df.select(row_sum(cols, "propagate").alias("p"), row_sum(cols, "zero").alias("z"), row_sum(cols, "skip").alias("s")).collect()
    assert [(r.p, r.z, r.s) for r in rows] == [(None, 1, 1), (None, 0, None)]


def test_composite_key_prints_null_as_na(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    assert df.select(composite_key(["x", "y"])).first()[0] == "a::NA"


def test_decode_cells(spark):
    # Blank, the missing code, numbers and junk as they appear in workbooks.
    cells = [None, "N", "2", "1.7", "-1.7", "abc", " 1", "1,0", "1.0", "n"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(decode_cell(F.col("c"))).collect()]
    assert got == [0, None, 2, 1, -1, None, 1, None, 1, None]


def test_time_codes(spark):
    df = spark.createDataFrame([("postOP",), ("D12",), ("D42",), ("D43",), ("d11",), (None,)], "t string")
    day, slot = parse_time_code(F.col("t"))
    got = [r[0] for r in df.select(day * 3 + slot).collect()]
    assert got == [1, 5, 14, 15, None, None]


def test_per_kg_truncates(spark):
    from panelframe.plans.export import per_kg

    df = spark.createDataFrame([(0.5, 17), (0.5, 0), (None, 17)], "mg double, w int")
    got = [r[0] for r in df.select(per_kg(F.col("mg"), F.col("w"), 1000.0)).collect()]
    assert got == [29, None, None]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, 2.0), (2, 2.0), (3, None), (3, None)], "k int, v double")
    got = dict(df.groupBy("k").agg(distinct_count(F.col("v")).alias("n")).collect())
    assert got == {1: 2, 2: 1, 3: 1}


def test_fill_down_up_and_idempotent(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, 2, None, 5, None])] + [(2, 0, None)], "k int, o int, v int")
    once = fill_down_up(df, ["k"], ["o"], ["v"])
    twice = fill_down_up(once, ["k"], ["o"], ["v"])
    got = [r.v for r in once.where("k = 1").orderBy("o").collect()]
    assert got == [2, 2, 2, 5, 5]
    assert once.where("k = 2").first().v is None
    assert sorted(once.collect()) == sorted(twice.collect())


def test_trunc_int_toward_zero(spark):
    df = spark.createDataFrame([(1.7,), (-1.7,), (1e20,)], "x double")
    assert [r[0] for r in df.select(trunc_int(F.col("x"))).collect()] == [1, -1, None]


def test_parse_number_rejects_non_decimal_text(spark):
    df = spark.createDataFrame([("1d",), ("NaN",), ("Infinity",), (" 2.5 ",), ("1e2",)], "s string")
    assert [r[0] for r in df.select(parse_number(F.col("s"))).collect()] == [None, None, None, 2.5, 100.0]


def test_logistic_fit(spark):
    rows = [("s", 0, 0.0)] * 3 + [("s", 1, 0.0)] + [("s", 0, 1.0)] + [("s", 1, 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, y int, x double")
    got = {r.term: r for r in fit_logistic(df, "y", "x", "g").collect()}
    assert got["(Intercept)"].estimate == pytest.approx(-1.098612, abs=1e-5)
    assert got["(Intercept)"].std_error == pytest.approx(1.154701, abs=1e-5)
    assert got["x"].estimate == pytest.approx(2.197225, abs=1e-5)
    assert got["x"].std_error == pytest.approx(1.632993, abs=1e-5)


def test_logistic_fit_leaves_separated_data_open(spark):
    rows = [("s", 0, 0.0), ("s", 0, 1.0), ("s", 1, 2.0), ("s", 1, 3.0)]
    got = fit_logistic(spark.createDataFrame(rows, "g string, y int, x double"), "y", "x", "g").collect()
    assert len(got) == 2 and all(r.estimate is None for r in got)
