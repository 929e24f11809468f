"""Checks of the study's sources against each other and against their earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.functions.expressions import trunc_int
from panelframe.plans.export import load_ingest
from panelframe.plans.observations import MEASURES, SHEET_CELLS, decode_cell, load_workbook
from panelframe.session import output_dir, read_table, write_and_reload


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` without nearly all those whose ``source_file`` is not in ``files``; no row of these files is lost.

    The names are kept as bits at hashed places, in at most 2**20 words of 64
    bits.  So tasks get a table of bounded size, and only rows that pass need a
    shuffle to be matched exactly.
    """
    place = F.xxhash64("source_file")
    word, bit = F.shiftright(place, 44).alias("_word"), place.bitwiseAND(63).cast("int")
    bits = files.select(word, F.expr("shiftleft(1L, cast(xxhash64(source_file) & 63 as int))").alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def correction_log(sheets: DataFrame) -> DataFrame:
    """One row per cell that a new delivery of a workbook changed: the exact texts before and after.

    Rows are matched by number; one that only one delivery has counts as blank in
    the other.  Only files that were delivered more than once are shuffled.
    """
    order = Window.partitionBy("source_file").orderBy("file_modified")
    deliveries = sheets.select("source_file", "file_modified").distinct()
    deliveries = deliveries.select("*", F.lag("file_modified").over(order).alias("before"), F.lead("file_modified").over(order).alias("after"))
    again = deliveries.where("before is not null or after is not null")
    cells = F.struct(*[F.col(c) for c in SHEET_CELLS])
    # A row is new in its own delivery and old in the next one.
    nothing = F.lit(None).cast(sheets.select(cells).schema[0].dataType)
    first = F.struct(F.when(F.col("before").isNotNull(), F.col("file_modified")).alias("delivery"), cells.alias("new"), nothing.alias("old"))
    second = F.struct(F.col("after").alias("delivery"), nothing.alias("new"), cells.alias("old"))
    sides = rows_of_files(sheets, again).join(again, ["source_file", "file_modified"]).select("source_file", "row_no", F.inline(F.array(first, second)))
    rows = sides.where("delivery is not null").groupBy("source_file", "delivery", "row_no").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    changes = [F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in SHEET_CELLS]
    changed = F.filter(F.array(*changes), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return rows.select("source_file", F.col("delivery").alias("file_modified"), "row_no", F.inline(changed))


def workbook_surgery(name: str = "source_file"):
    """The surgery ID that a workbook's name stands for; null if it does not read {pseudonym}_{yyyymmdd}.xlsx."""
    pattern = r"(?s)^(.+)_([0-9]{8})\.xlsx$"
    day = F.try_to_date(F.regexp_extract(name, pattern, 2), "yyyyMMdd")
    return F.concat(F.regexp_extract(name, pattern, 1), F.lit("::"), F.date_format(day, "yyyy-MM-dd"))


def reconcile_sources(export: DataFrame, workbook: DataFrame) -> DataFrame:
    """One row per surgery of either source, with the rescue-opioid doses that each counts."""
    given = F.when(decode_cell(F.col("interv")) > 0, F.struct("Time", *MEASURES))
    books = workbook.select(workbook_surgery().alias("ID"), given.alias("given")).where("ID is not null")
    books = books.groupBy("ID").agg(F.count_distinct("given").alias("workbook_doses"), F.lit(True).alias("in_workbooks"))
    surgeries = export.select("ID", trunc_int(F.col("haufigkeit_der_dipigabe")).alias("export_doses"), F.lit(True).alias("in_export"))
    present = [F.coalesce(c, F.lit(False)).alias(c) for c in ("in_export", "in_workbooks")]
    differ = (F.col("export_doses") != F.col("workbook_doses")).alias("doses_differ")
    return surgeries.join(books, "ID", "full").select("ID", *present, "export_doses", "workbook_doses", differ)


def run_workbook_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "workbooks", data_dir)
    return write_and_reload(correction_log(read_table(spark, data_dir, "sheet_rows")), f"{out}/correction_log")


def run_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciled surgeries; names of workbooks that give no surgery are written to a quarantine table."""
    workbook = load_workbook(spark, data_dir)
    out = output_dir(spark, "workbooks", data_dir)
    unknown = workbook.where(workbook_surgery().isNull()).select("source_file").distinct()
    unknown.write.mode("overwrite").parquet(f"{out}/quarantine_workbook_names")
    return reconcile_sources(load_ingest(spark, data_dir), workbook)
