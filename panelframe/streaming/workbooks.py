"""Workbook deliveries as a stream.

Deliveries ``(source_file, file_modified)`` can arrive in any order, more than
once, and split over several micro-batches.  Every micro-batch is written to a
folder of its own in a delivery log; a batch that is replayed after a stop
overwrites only that folder.  Progress lives in the stream's checkpoint.

When the input is processed, the current rows are written as a table: those of
its last version and of the log folders since, of which each workbook keeps its
newest delivery.  A version is a new folder, named after the last batch in it,
and counts once it is complete.  So a stop at any point leaves the earlier one in
use, and log folders and versions before the newest may be removed at any time.
The coded observations are written in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelframe.plans.observations import observations_coded, workbook_ingest
from panelframe.session import output_dir, tune_session, write_and_reload
from panelframe.sources.io import stream_parquet


def append_delivery(log_dir: str):
    """Micro-batch writer that keeps each batch in its own folder of ``log_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    return write


def ingest_workbook_stream(spark: SparkSession, source_dir: str, file_glob: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run the workbook stream over the files of ``source_dir`` matching
    ``file_glob`` until all available input is in the delivery log.
    ``work_dir`` may be on any file system that Spark writes to."""
    tune_session(spark)
    log_dir = f"{work_dir}/deliveries"
    query = (
        stream_parquet(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(append_delivery(log_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def numbered_folders(spark: SparkSession, pattern: str) -> list[int]:
    """Sorted numbers of the complete folders ``name=number`` that match ``pattern``, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def current_workbook_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows of each workbook's newest delivery, each row once; written as a new version if deliveries came since the last one."""
    rows, log = f"{work_dir}/rows/upto=", f"{work_dir}/deliveries/batch_id="
    done = numbered_folders(spark, f"{rows}*")[-1:]
    new = [b for b in numbered_folders(spark, f"{log}*") if b > max(done, default=-1)]
    parts = [f"{rows}{b}" for b in done] + [f"{log}{b}" for b in new]
    if not new:
        return spark.read.parquet(*parts)
    return write_and_reload(workbook_ingest(spark.read.parquet(*parts)), f"{rows}{new[-1]}")


def current_observations(spark: SparkSession, work_dir: str) -> DataFrame:
    """The coded longitudinal table of all current workbooks, written anew if these have changed."""
    rows = current_workbook_rows(spark, work_dir)
    version = numbered_folders(spark, f"{work_dir}/rows/upto=*")[-1]
    table = f"{work_dir}/observations/upto={version}"
    if numbered_folders(spark, table):
        return spark.read.parquet(table)
    return write_and_reload(observations_coded(rows), table)


def run_workbook_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = output_dir(spark, "workbook_deliveries", data_dir)
    ingest_workbook_stream(spark, data_dir, "sheet_rows.parquet", work)
    return current_workbook_rows(spark, work)


def run_observations_coded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = output_dir(spark, "workbook_deliveries", data_dir)
    ingest_workbook_stream(spark, data_dir, "sheet_rows.parquet", work)
    return current_observations(spark, work)
