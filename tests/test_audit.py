"""Correction log and source reconciliation.  All cells and pseudonyms are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelframe.plans import audit
from panelframe.plans.observations import SHEET_CELLS

SCHEMA = "source_file string, row_no int, file_modified timestamp, " + ", ".join(f"`{c}` string" for c in SHEET_CELLS)


def sheet(spark, *rows):
    """Rows of (file, row_no, day of delivery, cells)."""
    return spark.createDataFrame([(f, n, dt.datetime(2018, 1, day), *[cells.get(c) for c in SHEET_CELLS]) for f, n, day, cells in rows], SCHEMA)


def test_log_of_changed_cells(spark):
    rows = [
        ("a", 2, 1, {"Pseudo": "P", "p1": "1", "w": ""}),
        ("a", 2, 1, {"Pseudo": "P", "p1": "1", "w": ""}),
        ("a", 3, 1, {"faces": "2"}),
        ("a", 2, 5, {"Pseudo": "P", "p1": " 1"}),
        ("a", 4, 5, {"interv": "1"}),
        ("a", 2, 9, {"Pseudo": "P", "p1": " 1"}),
        ("b", 2, 3, {"p1": "1"}),
    ]
    found = {(r.source_file, r.file_modified.day, r.row_no, r.column_name, r.old_value, r.new_value) for r in audit.correction_log(sheet(spark, *rows)).collect()}
    assert found == {("a", 5, 2, "p1", "1", " 1"), ("a", 5, 2, "w", "", None), ("a", 5, 3, "faces", "2", None), ("a", 5, 4, "interv", None, "1"), ("a", 9, 4, "interv", "1", None)}


def test_rows_of_other_files_are_dropped_before_matching(spark):
    rows = spark.range(20_000).selectExpr("concat('file ', id % 5000) source_file", "id")
    files = rows.where("id < 100").select("source_file")
    kept = audit.rows_of_files(rows, files)
    assert kept.columns == rows.columns
    assert kept.join(files, "source_file").count() == 400
    # The hashed places of some other files may be equal.
    assert kept.count() < 420


def test_replaying_the_log_gives_the_newest_delivery(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/sheet_rows.parquet")
    log = audit.run_workbook_correction_log(spark, medium_dir)
    files = log.select("source_file").distinct()
    deliveries = {}
    for r in rows.join(files, "source_file").collect():
        cells = deliveries.setdefault(r.source_file, {}).setdefault(r.file_modified, {})
        cells.update({(r.row_no, c): r[c] for c in SHEET_CELLS if r[c] is not None})
    replayed = {f: dict(d[min(d)]) for f, d in deliveries.items()}
    for r in log.orderBy("file_modified").collect():
        assert replayed[r.source_file].pop((r.row_no, r.column_name), None) == r.old_value
        if r.new_value is not None:
            replayed[r.source_file][r.row_no, r.column_name] = r.new_value
    assert replayed and replayed == {f: d[max(d)] for f, d in deliveries.items()}


def test_sources_are_matched_by_surgery(spark):
    given = {"Time": "D01", "interv": "1"}
    books = sheet(
        spark,
        ("A_1_20180102.xlsx", 2, 1, given), ("A_1_20180102.xlsx", 3, 1, given), ("A_1_20180102.xlsx", 4, 1, {"Time": "D02", "interv": "1.0"}),
        ("B_20180102.xlsx", 2, 1, {"interv": "N"}), ("C_20180231.xlsx", 2, 1, given), ("C_20180201.XLSX", 2, 1, given), ("notes", 2, 1, given),
    )
    export = spark.createDataFrame([("A_1::2018-01-02", 1.9), ("D::2018-01-02", None)], "ID string, haufigkeit_der_dipigabe double")
    found = {tuple(r) for r in audit.reconcile_sources(export, books).collect()}
    assert found == {("A_1::2018-01-02", True, True, 1, 2, True), ("B::2018-01-02", False, True, None, 0, None), ("D::2018-01-02", True, False, None, None, None)}


def test_every_export_surgery_appears_once(spark, small_dir):
    found = audit.run_source_reconciliation(spark, small_dir)
    surgeries = spark.read.parquet(f"{small_dir}/study_export.parquet").select("pseudonym", "datum").distinct().count()
    assert found.filter("in_export").count() == surgeries
    assert found.groupBy("ID").count().filter(F.col("count") > 1).isEmpty()
