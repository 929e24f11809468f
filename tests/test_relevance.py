"""Relevance from binned sums against NumPy, and with a planted dependence."""

from __future__ import annotations

import numpy as np
import pytest

from panelframe.operators.relevance import pair_statistics, relevance_matrix


@pytest.fixture(scope="module")
def table(spark):
    dice = np.random.default_rng(4)
    x, noise = dice.normal(size=1500), dice.normal(size=(3, 1500))
    # "bent" depends on x without being correlated with it; "flag" is 0 or 1.
    columns = {"x": x, "bent": x**2 + noise[0] / 4, "flag": (noise[1] > 0) * 1.0, "many.values": noise[2], "constant": np.ones(1500)}
    rows = [tuple(None if c == "x" and i % 50 == 0 else float(v[i]) for c, v in columns.items()) for i in range(1500)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns)).repartition(3)


def test_planted_predictor_ranks_first_and_noise_scores_next_to_nothing(table):
    found = {(r.target, r.predictor): r.score for r in relevance_matrix(table, table.columns).collect()}
    assert len(found) == 25
    assert found["bent", "x"] == 1.0
    # With so few predictors, noise may beat the shuffled ones by luck, but barely.
    assert max(found["bent", "flag"], found["bent", "many.values"]) < 0.02
    assert all(found[c, c] is None for c in table.columns)
    assert all(found["constant", c] is None for c in table.columns)


def test_importance_is_the_share_of_variance_between_groups(table):
    stats = {(r.target, r.predictor): r for r in pair_statistics(table, ["bent", "flag", "x"]).collect()}
    rows = np.array([[np.nan if v is None else v for v in r] for r in table.select("x", "flag", "bent").collect()])
    flag, bent = rows[:, 1], rows[:, 2]
    between = sum((flag == f).mean() * (bent[flag == f].mean() - bent.mean()) ** 2 for f in (0, 1)) / bent.var()
    # What chance explains is taken off, at most a few thousandths here.
    assert stats["bent", "flag"].median_imp == pytest.approx(between, abs=0.01)
    assert stats["bent", "x"].median_imp > 0.5 and stats["bent", "x"].decision == "Confirmed"
