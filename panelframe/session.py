"""Session-level helpers: where jobs keep durable intermediate results.

Jobs that cut lineage or write named tables use the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh folder of its own, because a machine-local folder is
meaningless to executors on other hosts.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="panelframe-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def dataset_tag(path: str) -> str:
    """Short stable tag for an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the named outputs of ``job`` run over input ``source``."""
    return f"{shared_dir(spark)}/panelframe/{job}/{dataset_tag(source)}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def tune_session(spark: SparkSession) -> None:
    """Session settings the wide row-level plans of this library need.

    Constraint propagation (inferring extra filters from projections) grows
    exponentially with chains of derived columns such as decoded cells ->
    items -> totals -> scores, and can exhaust the driver's heap while the
    plan is optimised.  It only adds optional filters, so it is switched off.

    The JVM never compiles methods of more than 8000 bytes, so decoding dozens of
    cells in one generated method is interpreted for every row.  With that limit
    Spark generates smaller methods for such steps instead.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
