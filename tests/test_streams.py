"""Streams fed with deliveries out of order, repeated, and across a restart
end in the same state as the batch jobs over all input."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pyarrow.compute as pc

from oracle import compare
from panelframe.plans.observations import observations_coded, workbook_ingest
from panelframe.streaming.materials import deduplicate_report_stream, run_material_reports_stream_dedup
from panelframe.streaming.workbooks import current_observations, current_workbook_rows, ingest_workbook_stream, run_observations_coded_stream, run_workbook_stream_ingest


def _write_parts(table, folder, groups, prefix):
    """Write each group of row indices as its own Parquet file, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(groups):
        pq.write_table(table.take(idx), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def _bag(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_workbook_stream_out_of_order_and_restart(spark, small_dir, scratch_dir):
    sheets = pq.read_table(os.path.join(small_dir, "sheet_rows.parquet"))
    order = pc.sort_indices(sheets, sort_keys=[("file_modified", "descending"), ("source_file", "ascending")]).to_pylist()
    chunks = [order[i : i + max(len(order) // 6, 1)] for i in range(0, len(order), max(len(order) // 6, 1))]
    src = os.path.join(scratch_dir, "deliveries")
    # Newest deliveries first, then older ones; the first chunk arrives twice.
    _write_parts(sheets, src, chunks[:3], "a")
    # A URI, as on a cluster.
    work = f"file://{scratch_dir}/work"
    ingest_workbook_stream(spark, src, "*.parquet", work, max_files_per_trigger=1)
    first = current_observations(spark, work)
    _write_parts(sheets, src, chunks[3:] + chunks[:1], "b")
    ingest_workbook_stream(spark, src, "*.parquet", work, max_files_per_trigger=2)
    batch_rows = workbook_ingest(spark.read.parquet(os.path.join(small_dir, "sheet_rows.parquet")))
    assert _bag(current_workbook_rows(spark, work).select(*batch_rows.columns)) == _bag(batch_rows)
    assert _bag(current_observations(spark, work)) == _bag(observations_coded(batch_rows))
    # The earlier version is still there for whoever reads it.
    assert first.count() > 0


def test_current_rows_read_only_what_came_since_their_last_version(spark, small_dir, scratch_dir):
    sheets = pq.read_table(os.path.join(small_dir, "sheet_rows.parquet"))
    src, work = os.path.join(scratch_dir, "deliveries"), os.path.join(scratch_dir, "work")
    half = sheets.num_rows // 2
    _write_parts(sheets, src, [list(range(half))], "a")
    ingest_workbook_stream(spark, src, "*.parquet", work)
    before = current_workbook_rows(spark, work)
    assert before.inputFiles() == current_workbook_rows(spark, work).inputFiles()
    # The log of what is in the table is no longer needed.
    shutil.rmtree(os.path.join(work, "deliveries", "batch_id=0"))
    _write_parts(sheets, src, [list(range(half, sheets.num_rows))], "b")
    ingest_workbook_stream(spark, src, "*.parquet", work)
    # A stop while the next version is written leaves a folder without its marker.
    shutil.copytree(os.path.join(work, "rows", "upto=0"), os.path.join(work, "rows", "upto=1"), ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS*"))
    expected = workbook_ingest(spark.read.parquet(os.path.join(small_dir, "sheet_rows.parquet")))
    assert _bag(current_workbook_rows(spark, work).select(*expected.columns)) == _bag(expected)


def test_workbook_stream_replays_a_batch_that_was_not_committed(spark, small_dir, scratch_dir):
    """A stop after writing a batch but before its commit: the batch runs again; half of each delivery comes later."""
    sheets = pq.read_table(os.path.join(small_dir, "sheet_rows.parquet"))
    src, work = os.path.join(scratch_dir, "deliveries"), os.path.join(scratch_dir, "work")
    _write_parts(sheets, src, [list(range(0, sheets.num_rows, 2))], "a")
    ingest_workbook_stream(spark, src, "*.parquet", work)
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(work, "checkpoint", "commits", name))
    _write_parts(sheets, src, [list(range(1, sheets.num_rows, 2))], "b")
    ingest_workbook_stream(spark, src, "*.parquet", work)
    expected = workbook_ingest(spark.read.parquet(os.path.join(small_dir, "sheet_rows.parquet")))
    assert _bag(current_workbook_rows(spark, work).select(*expected.columns)) == _bag(expected)


def test_report_stream_keeps_first_report(spark, small_dir, scratch_dir):
    reports = pq.read_table(os.path.join(small_dir, "material_reports.parquet"))
    order = pc.sort_indices(reports, sort_keys=[("received_at", "descending")]).to_pylist()
    step = max(len(order) // 4, 1)
    chunks = [order[i : i + step] for i in range(0, len(order), step)]
    src = os.path.join(scratch_dir, "reports")
    work = os.path.join(scratch_dir, "work")
    _write_parts(reports, src, chunks[:2], "a")
    deduplicate_report_stream(spark, src, "*.parquet", work, max_files_per_trigger=1)
    _write_parts(reports, src, chunks[2:], "b")
    result = deduplicate_report_stream(spark, src, "*.parquet", work, max_files_per_trigger=1)
    sql = (
        "SELECT * FROM material_reports QUALIFY row_number() OVER "
        "(PARTITION BY district, data_type, material_type, year, month, type ORDER BY received_at, report_id) = 1"
    )
    assert not compare(result, small_dir, sql)


def _in_folder(small_dir, scratch_dir, name):
    """The table ``name`` as a folder of three files."""
    table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
    _write_parts(table, os.path.join(scratch_dir, f"{name}.parquet"), [list(range(i, table.num_rows, 3)) for i in range(3)], "part")


def test_report_stream_reads_a_table_of_several_files(spark, small_dir, scratch_dir):
    _in_folder(small_dir, scratch_dir, "material_reports")
    result = run_material_reports_stream_dedup(spark, scratch_dir)
    assert result.count() > 0
    assert _bag(result) == _bag(run_material_reports_stream_dedup(spark, small_dir))


def test_workbook_stream_reads_a_table_of_several_files(spark, small_dir, scratch_dir):
    _in_folder(small_dir, scratch_dir, "sheet_rows")
    expected = workbook_ingest(spark.read.parquet(os.path.join(small_dir, "sheet_rows.parquet")))
    assert _bag(run_workbook_stream_ingest(spark, scratch_dir)) == _bag(expected)


def test_observation_stream_reads_a_table_of_several_files(spark, small_dir, scratch_dir):
    _in_folder(small_dir, scratch_dir, "sheet_rows")
    rows = workbook_ingest(spark.read.parquet(os.path.join(small_dir, "sheet_rows.parquet")))
    assert _bag(run_observations_coded_stream(spark, scratch_dir)) == _bag(observations_coded(rows))
