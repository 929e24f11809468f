"""The study release and the reliability of the pain scales against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from panelframe.plans import observations, release
from panelframe.plans.export import load_ingest, score_panels


def test_every_surgery_is_released_or_withheld(spark, small_dir):
    ingest = load_ingest(spark, small_dir)
    rows = release.release_rows(ingest).collect()
    children = defaultdict(set)
    for r in rows:
        children[r.age_years, r.gender, r.discharge_day].add(r.pseudonym)
    released, withheld = release.split_by_group_size(release.release_rows(ingest))
    safe = {r.ID for r in rows if len(children[r.age_years, r.gender, r.discharge_day] - {None}) >= 5}
    assert {r.ID for r in released.collect()} == safe
    assert {r.ID for r in withheld.collect()} == {r.ID for r in rows} - safe
    assert 0 < len(safe) < len(rows)
    assert not {"ID", "pseudonym"} & set(release.run_study_release(spark, small_dir).columns)


def test_released_scores_equal_the_panel(spark, small_dir):
    ingest = load_ingest(spark, small_dir)
    rows = {r.ID: r for r in release.release_rows(ingest).collect()}
    for slot in score_panels(ingest).collect():
        row, name = rows[slot.ID], f"{slot.day}_{slot.time}"
        assert (row.scale, row[f"ppmd_{name}"]) == (slot.scale, slot.ppmd)
        assert row[f"score_{name}"] == (slot.kuss if slot.scale == "KUSS" else slot.faces)


def test_null_is_a_group_of_its_own(spark):
    rows = [(f"c{i}", None, 1, 2) for i in range(5)] + [("c0", 3, 1, 2)] * 9 + [(None, 4, 1, 2), *[(f"c{i}", 4, 1, 2) for i in range(4)]]
    released, withheld = release.split_by_group_size(spark.createDataFrame(rows, "pseudonym string, age_years int, gender int, discharge_day int"))
    assert (released.count(), withheld.count()) == (5, 14)


def test_reliability(spark, small_dir):
    coded = observations.load_coded(spark, small_dir).toPandas()
    found = {(r.scale, r.item): r for r in observations.run_scale_reliability(spark, small_dir).collect()}
    assert len(found) == 20

    def alpha(x):
        return x.shape[1] / (x.shape[1] - 1) * (1 - x.var(axis=0).sum() / x.sum(axis=1).var())

    for scale, items in (("ppmd", observations.PPMD_ITEMS), ("kuss", observations.KUSS_ITEMS)):
        x = coded[[scale, *items]].dropna()[items].to_numpy(dtype=float)
        for i, item in enumerate(items):
            rest = np.delete(x, i, axis=1)
            want = (len(x), x[:, i].mean(), np.corrcoef(x[:, i], rest.sum(axis=1))[0, 1], alpha(rest), alpha(x))
            assert tuple(found[scale, item])[2:] == pytest.approx(want)


def test_reliability_without_answers(spark, small_dir):
    nothing = observations.scale_reliability(observations.load_coded(spark, small_dir).limit(0)).collect()
    assert [tuple(r)[2:] for r in nothing] == [(0, None, None, None, None)] * 20
