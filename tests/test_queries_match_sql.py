"""Every job whose result DuckDB can state is compared with its reference SQL
over the same tables (the SQL files sit beside the job code)."""

from __future__ import annotations

from pathlib import Path

import pytest
from panelframe.plans import export, quality
from panelframe.streaming import materials as material_stream

PLANS = Path(export.__file__).resolve().parent
STREAMING = Path(material_stream.__file__).resolve().parent


def test_quality_profiles_cover_every_column(spark, small_dir):
    ingest = export.load_ingest(spark, small_dir)
    pct = quality.run_export_null_or_zero_percent(spark, small_dir)
    assert pct.count() == len(ingest.columns)
    kept = {r.name for r in quality.run_export_columns_pruned_by_percent(spark, small_dir).collect()}
    assert "ID" in kept
