"""Regressions, survival curve and cutoffs against NumPy and plain Python.  All observations are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from panelframe.operators.mixed import fit_random_intercept
from panelframe.plans import outcomes


def test_random_intercept_maximises_the_restricted_likelihood(spark):
    dice = np.random.default_rng(8)
    group = np.repeat(np.arange(25), dice.integers(1, 7, 25))
    x = dice.integers(0, 10, len(group)).astype(float)
    y = 3 - 0.2 * x + dice.normal(size=25)[group] * 1.5 + dice.normal(size=len(group))
    df = spark.createDataFrame([(int(g), float(a), float(b)) for g, a, b in zip(group, x, y, strict=True)] + [(1, None, 1.0)], "g long, x double, y double")
    first, second = fit_random_intercept(df, "y", "x", "g").collect()
    design, same = np.column_stack([np.ones(len(x)), x]), (group[:, None] == group).astype(float)

    def likelihood(group_sd, residual_sd):
        inverse = np.linalg.inv(group_sd**2 * same + residual_sd**2 * np.eye(len(x)))
        products = design.T @ inverse @ design
        b = np.linalg.solve(products, design.T @ inverse @ y)
        rest = y - design @ b
        return np.linalg.slogdet(inverse)[1] - np.linalg.slogdet(products)[1] - rest @ inverse @ rest, b, np.sqrt(np.diag(np.linalg.inv(products)))

    best, b, error = likelihood(first.group_sd, first.residual_sd)
    assert (first.estimate, second.estimate) == pytest.approx(tuple(b)) and (first.std_error, second.std_error) == pytest.approx(tuple(error))
    for step in (0.99, 1.01):
        assert likelihood(first.group_sd * step, first.residual_sd)[0] < best > likelihood(first.group_sd, first.residual_sd * step)[0]
    assert (first.n, first.n_groups) == (len(x), 25)


def test_random_intercept_without_an_answer(spark):
    df = spark.createDataFrame([(i, 1.0, float(i)) for i in range(9)], "g long, x double, y double")
    assert [r.estimate for r in fit_random_intercept(df, "y", "x", "g").collect()] == [None, None]
    assert [r.n for r in fit_random_intercept(df.limit(0), "y", "x", "g").collect()] == [0, 0]


@pytest.fixture(scope="module")
def observations():
    dice = random.Random(3)
    rows = [(f"c{dice.randrange(40)}", dice.randrange(1, 15), dice.choice([0, 0, 0, 1, None]), dice.choice([None, 0, 2, 5]), dice.choice([None, 3])) for _ in range(150)]
    return rows + rows[:9] + [(None, 3, 1, 5, None)]


def test_survival_curve(spark, observations):
    coded = spark.createDataFrame(observations, "pseudo_id string, time_axis int, interv int, kuss int, faces int")
    children = {}
    for child, time, interv, *_ in observations:
        if child:
            children.setdefault(child, []).append((time, interv))
    ends = [(min(t for t, i in o if i == 1), 1) if any(i == 1 for _, i in o) else (max(t for t, _ in o), 0) for o in children.values()]
    share, spread, want = 1.0, 0.0, []
    for time in sorted({t for t, _ in ends}):
        risk, events = sum(t >= time for t, _ in ends), sum(e for t, e in ends if t == time)
        share *= 1 - events / risk
        spread += events / (risk * (risk - events)) if risk > events else 0
        want.append((time, risk, events, sum(t == time for t, _ in ends) - events, share, share * spread**0.5 if share > 0 else None))
    found = [tuple(r) for r in outcomes.time_to_first_intervention(coded).orderBy("time_axis").collect()]
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in want])
    assert [r[5] or 0 for r in found] == pytest.approx([r[5] or 0 for r in want])


def test_cutoffs(spark, observations):
    rows = [(*r, None) for r in observations] + [("x", 1, 0, None, None, 7)]
    found = outcomes.intervention_cutoffs(spark.createDataFrame(rows, "pseudo_id string, time_axis int, interv int, kuss int, faces int, ppmd int")).collect()
    treated, untreated = ([r[3] for r in rows if r[3] is not None and r[2] == i] for i in (1, 0))
    kuss = {r.cutoff: r for r in found if r.scale == "kuss"}
    auc = sum((a > b) + (a == b) / 2 for a in treated for b in untreated) / len(treated) / len(untreated)
    merit = {}
    for cutoff, row in kuss.items():
        hits, spared = sum(a >= cutoff for a in treated) / len(treated), sum(b < cutoff for b in untreated) / len(untreated)
        assert (row.sensitivity, row.specificity, row.auc) == pytest.approx((hits, spared, auc))
        merit[cutoff] = hits + spared
    assert [c for c, r in kuss.items() if r.best] == [max(sorted(merit), key=merit.get)]
    assert [(r.cutoff, r.sensitivity, r.specificity, r.best, r.auc) for r in found if r.scale == "ppmd"] == [(7, None, 0.0, None, None)]


def test_cleaning_of_workbooks_asks_for_methods_that_the_jvm_compiles(spark, small_dir):
    from panelframe.plans.observations import load_coded

    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    load_coded(spark, small_dir)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
