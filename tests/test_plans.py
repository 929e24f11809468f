"""Plan checks: the physical plans keep the intended shape.

* no row-at-a-time Python UDF anywhere;
* export feature jobs shuffle once (the deduplication by surgery ID) and
  neither join nor broadcast;
* the workbook cleanings shuffle once by workbook before their per-file
  windows.
"""

from __future__ import annotations

import re

import pytest

from panelframe.plans import export, features, observations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize(
    "job",
    [features.run_daily_features, features.run_score_panel_filled, export.run_export_ingest],
    ids=["daily_features", "score_panel_filled", "export_ingest"],
)
def test_export_jobs_shuffle_once(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert _shuffles(plan) == 1
    assert "BroadcastExchange" not in plan and "Join" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("table", [features.daily_features, features.entity_features])
def test_features_come_from_the_row_itself(spark, small_dir, table):
    plan = _plan(table(export.load_ingest(spark, small_dir)))
    assert _shuffles(plan) == 1
    assert "BroadcastExchange" not in plan and "Join" not in plan and "Aggregate" not in plan


def test_export_rows_are_not_sorted_before_their_shuffle(spark, small_dir):
    """Wide rows of a whole file split would have to fit in a task's memory."""
    for job in (export.run_export_ingest, features.run_score_panel_filled):
        before_shuffle = _plan(job(spark, small_dir)).split("Exchange hashpartitioning")[-1]
        assert "Scan parquet" in before_shuffle
        assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_filled_panel_is_not_sorted(spark, small_dir):
    """The only sort is that of the export rows: a panel has twelve rows for each of them."""
    plan = _plan(features.run_score_panel_filled(spark, small_dir))
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_workbook_cells_are_decoded_before_their_shuffle(spark, small_dir):
    before_shuffle = _plan(observations.load_coded(spark, small_dir)).split("Exchange hashpartitioning")[-1]
    assert "Scan parquet" in before_shuffle
    assert "octet_length" in before_shuffle


def test_workbook_rows_are_sorted_once(spark, small_dir):
    """Filling identifiers needs the order that the choice of the newest delivery left."""
    assert len(re.findall(r"\bSort \[", _plan(observations.load_coded(spark, small_dir)))) == 1


def test_medians_are_not_shuffled_unfinished(spark, small_dir):
    plan = _plan(observations.run_intervention_contrast(spark, small_dir))
    assert "partial_percentile" in plan
    assert "Exchange" not in plan.split("partial_percentile")[0]


def test_repeats_stay_where_they_do_not_count(spark, small_dir):
    """Removing them would be an aggregate that computes nothing."""
    assert "functions=[]," not in _plan(observations.run_observation_sample_per_patient(spark, small_dir))
    assert "functions=[]," in _plan(observations.run_intervention_contrast(spark, small_dir))


def test_workbook_cleaning_shuffles_once(spark, small_dir):
    plan = _plan(observations.load_ordered(spark, small_dir))
    assert _shuffles(plan) == 1
    assert "BatchEvalPython" not in plan


def test_windows_are_partitioned(spark, small_dir):
    for df in (observations.load_coded(spark, small_dir), observations.load_ordered(spark, small_dir), export.load_ingest(spark, small_dir)):
        for line in _plan(df).splitlines():
            if "Window [" in line and "WindowGroupLimit" not in line:
                # The partition spec is the second bracketed list of a window.
                assert not re.search(r"\], \[\], \[", line), line
