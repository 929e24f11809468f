"""The export-to-tidy-tables job: six named tables handed to later jobs.

The wide export is read and deduplicated once per panel shape: the slot
panel (doses and scores) and the day panel (analgesics, fluids, exposures)
are each materialised in the checkpoint folder and then split into the
named tables, so no table recomputes the wide scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.plans.export import baseline_table, daily_exposures_from_panel, day_panel, load_ingest, slot_panel
from panelframe.session import cut_lineage, output_dir
from panelframe.sources.io import load_tables, save_tables

TABLE_NAMES = ("IID", "dipidolor", "ains", "scores", "fluids", "ains_fluids")


def tidy_tables(ingest: DataFrame) -> dict[str, DataFrame]:
    """The six tidy tables of the study from the ingested export."""
    slots = cut_lineage(slot_panel(ingest))
    days = cut_lineage(day_panel(ingest))
    return {
        "IID": baseline_table(ingest),
        "dipidolor": slots.select("ID", "day", "time", "Dipi", "Dipi_repeat"),
        "ains": days.select("ID", "day", "Metamizol", "Ibuprofen", "Paracetamol"),
        "scores": slots.select("ID", "day", "time", "scale", "kuss", "kuss_repeat", "faces", "faces_repeat", "ppmd"),
        "fluids": days.select("ID", "day", "Trinkmenge", "Infusion", "TotalFluids", "Erbrechen", "Vomex"),
        "ains_fluids": daily_exposures_from_panel(days),
    }


def build_tidy_tables(spark: SparkSession, ingest: DataFrame, folder: str) -> DataFrame:
    """Write the six tables to ``folder`` (replacing earlier output) and
    report the rows read back from each saved table."""
    save_tables(tidy_tables(ingest), folder)
    saved = load_tables(spark, folder, TABLE_NAMES)
    counts = [(name, df.count()) for name, df in saved.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint").select("table_name", F.col("row_count"))


def run_tidy_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tidy_tables(spark, load_ingest(spark, data_dir), output_dir(spark, "tidy_tables", data_dir))
