"""Logistic fits of many groups, risks from models that never saw the child, and resampled odds.  All observations are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from panelframe.operators.logistic import fit_logistic
from panelframe.plans import outcomes


def newton(x, y, n):
    """(b, standard error of b) by a direct fit."""
    design, b = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ b))
        inverse = np.linalg.inv(design.T @ (design * (n * p * (1 - p))[:, None]))
        b = b + inverse @ design.T @ (n * (y - p))
    return b[1], inverse[1, 1] ** 0.5


def test_many_groups_equal_direct_fits(spark):
    dice = np.random.default_rng(5)
    rows = [(int(g), float(x), int(y), int(n)) for g in range(300) for x, y, n in zip(range(6), dice.integers(0, 2, 6), dice.integers(1, 9, 6), strict=True)]
    rows += [(None, 0.0, 0, 2), (None, 1.0, 1, 3), (None, 2.0, 0, 1), (0, None, 1, 5)]
    fits = fit_logistic(spark.createDataFrame(rows, "g int, x double, y int, n int"), "y", "x", "g", weight="n").where("term = 'x'").collect()
    assert len(fits) == 301
    missing = 0
    for fit in fits:
        x, y, n = (np.array(v, dtype=float) for v in zip(*[r[1:] for r in rows if r[0] == fit.g and r[1] is not None], strict=True))
        if set(y) == {0.0, 1.0} and x[y == 0].min() < x[y == 1].max() and x[y == 1].min() < x[y == 0].max():
            assert (fit.estimate, fit.std_error) == pytest.approx(newton(x, y, n), rel=1e-6, abs=1e-9)
        else:
            missing += 1
            assert fit.estimate is None and fit.p_value is None
    assert 0 < missing < 150


@pytest.fixture(scope="module")
def course():
    """Children in pain now tend to need a dose at their next observation."""
    dice = np.random.default_rng(6)
    rows = []
    for child in range(400):
        pain = 0
        for time in range(1, 9):
            treated = int(dice.random() < (0.7 if pain > 7 else 0.05))
            pain = int(dice.integers(0, 11))
            rows.append((f"c{child}", time, treated, None, pain, None))
    return rows


SCHEMA = "pseudo_id string, time_axis int, interv int, kuss int, faces int, ppmd int"


def test_risk_ranks_children_and_does_not_look_ahead(spark, course):
    odd = [(None, 1, 1, 1, 1, 1), ("one", 3, None, None, None, 4), ("c0", 1, None, None, None, None)]
    found = {(r.pseudo_id, r.time_axis): r for r in outcomes.next_intervention_risk(spark.createDataFrame(course + odd, SCHEMA)).collect()}
    assert len(found) == len(course) + 1
    assert found["one", 3].next_interv is None and all(0 <= r.risk <= 1 for r in found.values())
    known = [r for r in found.values() if r.next_interv is not None]
    hit, miss = (np.array([r.risk for r in known if r.next_interv == v]) for v in (1, 0))
    assert (hit[:, None] > miss).mean() + (hit[:, None] == miss).mean() / 2 > 0.78
    assert np.mean([r.risk for r in known]) == pytest.approx(len(hit) / len(known), rel=0.05)
    # Other later rows of a child leave its earlier risks as they were.
    changed = [(c, t, 1 - i, k, 10 - f, p) if c == "c7" and t > 4 else (c, t, i, k, f, p) for c, t, i, k, f, p in course + odd]
    again = {(r.pseudo_id, r.time_axis): r.risk for r in outcomes.next_intervention_risk(spark.createDataFrame(changed, SCHEMA)).collect()}
    assert [again["c7", t] for t in range(1, 5)] == [found["c7", t].risk for t in range(1, 5)]
    assert again["c7", 6] != found["c7", 6].risk


def test_risk_without_anything_to_learn_from(spark):
    rows = spark.createDataFrame([("a", 1, None, None, 2, None)], SCHEMA)
    assert [r.risk for r in outcomes.next_intervention_risk(rows).collect()] == [pytest.approx(0.5)]
    assert outcomes.next_intervention_risk(rows.limit(0)).count() == 0


def test_resampled_odds_give_every_child_the_same_weight(spark):
    dice = np.random.default_rng(7)
    rows = []
    for child in range(250):
        for _ in range(int(dice.integers(1, 5))):
            pain = int(dice.integers(0, 11))
            rows.append((f"c{child}", 2, int(dice.random() < 1 / (1 + np.exp(3 - 0.5 * pain))), None, pain, None))
    # A child observed very often, against the trend.
    rows += [("often", 2, 1, None, 0, None)] * 3000 + [("often", 2, 0, None, 10, None)] * 3000
    found = outcomes.intervention_odds_resampled(spark.createDataFrame(rows, SCHEMA), draws=60).collect()
    assert [(r.scale, r.children, r.draws) for r in found] == [("faces", 251, 60)]
    children = {}
    for child, _, treated, _, pain, _ in rows:
        children.setdefault(child, []).append((pain, treated))
    slopes = [newton(*np.array([c[dice.integers(len(c))] for c in children.values()], dtype=float).T, np.ones(251))[0] for _ in range(60)]
    assert found[0].estimate == pytest.approx(np.mean(slopes), abs=5 * found[0].draw_sd / 60**0.5)
    assert found[0].draw_sd == pytest.approx(np.std(slopes), rel=0.4)


def test_each_draw_counts_every_child_once_whatever_its_number_of_observations():
    kinds = [[{"score": 1, "interv": 0, "n": 1}, {"score": 4, "interv": 1, "n": 3}], [{"score": 2, "interv": 0, "n": 10**9}]] * 50
    batch = pa.RecordBatch.from_pydict({"scale": [0] * 100, "child": [c * 7**20 - 2**60 for c in range(100)], "kinds": kinds})
    found = pa.Table.from_batches(outcomes.tally_draws(300)(iter([batch, batch.slice(0, 0)]))).to_pylist()
    totals = {}
    for r in found:
        totals.setdefault(r["score"], []).append(r["n"])
    assert totals[2] == [50] * 300 and [a + b for a, b in zip(totals[1], totals[4], strict=True)] == [50] * 300
    assert np.mean(totals[4]) == pytest.approx(37.5, abs=1) and np.std(totals[4]) == pytest.approx((50 * 0.75 * 0.25) ** 0.5, rel=0.25)
