"""Sources and sinks: named table sets, CSV with inferred types, and Arrow
IPC files written one per partition.

Parquet and CSV writers replace earlier (possibly partial) output, so a rerun
after a stop is safe.  Arrow exports go to a new run folder each time; every
file is written under a task-attempt name and renamed into place, so a
retried task never leaves a torn file behind.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each named table as Parquet under ``folder/name`` (overwriting)."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Reload named tables written by ``save_tables``."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in names}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}")


def stream_parquet(spark: SparkSession, folder: str, names: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet tables of ``folder`` whose name matches the pattern ``names`` as a stream; each may be one file or a folder of files."""
    # In braces even a plain name is a pattern, and only patterns may stand for a single file.
    path = f"{folder.rstrip('/')}/{{{names}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, null_value: str = "NA", timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """CSV files with a header line; types are inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True).option("nullValue", null_value).option("timestampFormat", timestamp_format)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, null_value: str = "NA", timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """CSV files with a header line; spaces inside values are kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", null_value)
        .option("timestampFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", folder))


def _arrow_writer(folder: str):
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, path = _file_system(folder)
        final = f"{path}/part-{TaskContext.get().partitionId():05d}.arrow"
        staging = f"{final}.{uuid.uuid4().hex}.tmp"
        rows = 0
        writer = None
        for batch in batches:
            if writer is None:
                sink = system.open_output_stream(staging)
                writer = pa.ipc.new_file(sink, batch.schema)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            system.move(staging, final)
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    return write_partition


def write_arrow(df: DataFrame, folder: str) -> tuple[str, int]:
    """Write ``df`` as Arrow IPC (Feather v2) files, one per non-empty
    partition, into a new run folder under ``folder``, a path or URI that all
    executors reach.

    Returns the run folder and the number of rows.  Earlier runs are left
    untouched.
    """
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    system, path = _file_system(run)
    system.create_dir(path, recursive=True)
    written = df.mapInArrow(_arrow_writer(run), "rows long")
    return run, written.groupBy().sum("rows").first()[0] or 0


def read_arrow(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read the Arrow IPC files of ``folder`` (a path or URI) back, one task per file."""
    system, path = _file_system(folder)
    files = sorted(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.base_name.endswith(".arrow"))
    paths = spark.createDataFrame([(p,) for p in files], "path string").repartition(max(len(files), 1))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_file(path) as file, pa.ipc.open_file(file) as reader:
                    for i in range(reader.num_record_batches):
                        yield reader.get_batch(i)

    return paths.mapInArrow(read_files, schema)


def read_wide_table(spark: SparkSession, path: str, fmt: str = "parquet", key_cols=(), key_name: str = "ID", drop_key_parts: bool = False, **options) -> DataFrame:
    """A one-row-per-subject export: headers cleaned to snake_case, a
    composite key (parts joined by ``::``, null printed as ``NA``) first,
    its parts optionally dropped."""
    from pyspark.sql import functions as F

    from panelframe.functions.expressions import composite_key
    from panelframe.operators.columns import clean_names

    df = clean_names(spark.read.format(fmt).options(**options).load(path))
    if not key_cols:
        return df
    parts = [F.date_format(F.col(c), "yyyy-MM-dd") if df.schema[c].dataType.simpleString() == "date" else F.col(c) for c in key_cols]
    keyed = df.select(composite_key(parts).alias(key_name), *[F.col(f"`{c}`") for c in df.columns])
    return keyed.drop(*key_cols) if drop_key_parts else keyed
