"""Column profiles of the export and the panels against plain Python over their rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from panelframe.plans import export, quality


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_export_profiles_count_every_cell(spark, folder):
    ingest = export.load_ingest(spark, folder)
    rows = ingest.collect()
    missing = {c: sum(r[i] is None or r[i] == "0" or (not isinstance(r[i], str) and r[i] == 0) for r in rows) for i, c in enumerate(ingest.columns)}
    pruned = {r.name: r.null_or_zero for r in quality.run_export_columns_pruned_by_count(spark, folder).collect()}
    assert pruned == {c: m for c, m in missing.items() if m < quality.PRUNE_COUNT_CUTOFF}
    share = {r.name: r.pct for r in quality.run_export_columns_pruned_by_percent(spark, folder).collect()}
    assert share == pytest.approx({c: 100 * m / len(rows) for c, m in missing.items() if 2 * m <= len(rows)})
    labels = {r.name: float(r.procent_NA_and_0.rstrip(" %")) for r in quality.run_export_null_or_zero_percent(spark, folder).collect()}
    assert labels == pytest.approx({c: 100 * m / len(rows) for c, m in missing.items()}, abs=0.06)


def test_medication_counts(spark, folder):
    panel = export.daily_medication(export.load_ingest(spark, folder))
    rows = panel.collect()
    found = {r.name: r.value for r in quality.run_medication_nonzero_counts(spark, folder).collect()}
    assert found == {c: sum(r[c] is not None and r[c] != 0 for r in rows) for c in panel.columns}


def test_populated_score_columns(spark, folder):
    panel = export.score_panels(export.load_ingest(spark, folder))
    counts = Counter((r.scale, c) for r in panel.collect() for c in panel.columns if c != "scale" and r[c] is not None)
    found = {(r.scale, r.name): r.non_null for r in quality.run_score_columns_populated(spark, folder).collect()}
    assert found == {k: n for k, n in counts.items() if n > quality.POPULATED_MORE_THAN}


def test_only_flags_of_the_export_are_shuffled(spark, folder):
    node = quality.run_export_columns_pruned_by_count(spark, folder)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    # Keys, flags and ranks instead of some 250 columns.
    assert node.output().size() < 10
