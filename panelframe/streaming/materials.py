"""Material reports as a stream: keep the first report of each resubmitted copy.

A report is identified by (district, data_type, material_type, year, month,
type).  Copies can arrive in any order and long after the original, so no
watermark drops state: a streaming aggregation keeps, per report key, the
earliest (received_at, report_id) row.  Each micro-batch writes the keys it
changed to an update log (one folder per batch id, overwritten on replay),
and the deduplicated table is the latest update of every key.  Progress and
state live in the stream's checkpoint, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.session import output_dir
from panelframe.sources.io import stream_parquet

REPORT_KEY = ["district", "data_type", "material_type", "year", "month", "type"]


def earliest_reports(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the earliest report per report key."""
    value_cols = [c for c in stream.columns if c not in REPORT_KEY]
    order_first = ["received_at", "report_id"]
    packed = F.struct(*[F.col(c) for c in order_first], *[F.col(c) for c in value_cols if c not in order_first])
    return stream.groupBy(*REPORT_KEY).agg(F.min(packed).alias("first"))


def _write_updates(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    return write


def current_reports(spark: SparkSession, updates_dir: str, columns: list[str]) -> DataFrame:
    """The deduplicated reports: the latest update of each report key."""
    log = spark.read.parquet(updates_dir)
    latest = log.groupBy(*REPORT_KEY).agg(F.max_by(F.col("first"), F.col("batch_id")).alias("first"))
    flat = latest.select(*REPORT_KEY, "first.*")
    return flat.select(*columns)


def deduplicate_report_stream(spark: SparkSession, source_dir: str, file_glob: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the dedup stream over the files of ``source_dir`` matching
    ``file_glob`` until all available
    input is processed, then write and return the deduplicated table."""
    stream = stream_parquet(spark, source_dir, file_glob, max_files_per_trigger)
    updates_dir = f"{work_dir}/updates"
    query = (
        earliest_reports(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(_write_updates(updates_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = current_reports(spark, updates_dir, stream.columns)
    table.write.mode("overwrite").parquet(f"{work_dir}/reports")
    return spark.read.parquet(f"{work_dir}/reports")


def run_material_reports_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    work = output_dir(spark, "material_reports_stream", data_dir)
    return deduplicate_report_stream(spark, data_dir, "material_reports.parquet", work)
