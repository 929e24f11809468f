"""Feature relevance on the per-surgery feature tables.

Feature selection and the relevance matrix read every feature of the imputed
table, one pain scale at a time, as a surgery has scores on one scale only.  The
matrix reduction reads the mean-imputed baseline (nine ``NR_`` attributes).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.operators.forests import boruta, impute_forest
from panelframe.operators.models import correlation_matrix, reduce_matrix
from panelframe.operators.relevance import relevance_matrix
from panelframe.operators.reshape import q
from panelframe.plans.export import baseline_table, load_ingest
from panelframe.plans.features import baseline_features, entity_features
from panelframe.session import cut_lineage

# Share of features kept by the matrix reduction.
REDUCTION_FRACTION = 0.5
# Forest settings of the registered jobs; every fit uses all rows.  The most
# runs must be enough for a decision at the adjusted level: a predictor that
# wins or loses every run is decided after about 20 of them.
FOREST_TREES = 30
FOREST_DEPTH = 6
IMPUTATION_SWEEPS = 3
BORUTA_RUNS = 60
BORUTA_TARGET = "NR_Entlassungtag"


def feature_names(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c != "ID"]


def correlation_reduction(table: DataFrame, frac: float = REDUCTION_FRACTION) -> DataFrame:
    """Squared-correlation matrix of the features, reduced to the features
    with the largest product of mean relevance as target and as predictor."""
    # The reduction runs several small jobs over the matrix: materialise it.
    return reduce_matrix(cut_lineage(correlation_matrix(table, feature_names(table))), frac)


def run_relevance_matrix_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    # The means and several small jobs read the baseline: materialise it once.
    return correlation_reduction(baseline_features(cut_lineage(baseline_table(load_ingest(spark, data_dir)))))


def run_forest_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest imputation of the baseline attributes (gaps kept as they are in
    the export, so there is something to fill)."""
    base = baseline_table(load_ingest(spark, data_dir))
    cols = [c for c in base.columns if c != "ID"]
    return impute_forest(base, cols, "ID", trees=FOREST_TREES, max_iter=IMPUTATION_SWEEPS, depth=FOREST_DEPTH)


def for_each_scale(table: DataFrame, job: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """The results of ``job`` (rows, features) for the surgeries of every scale in ``table``, with the scale in front.

    Features are the columns that have any value on that scale.
    """
    columns = [c for c in table.columns if c not in ("ID", "scale")]
    filled = table.groupBy("scale").agg(*[F.count(q(c)).alias(c) for c in columns]).orderBy("scale").collect()
    parts = []
    for row in filled:
        features = [c for c in columns if row[c]]
        part = table.filter(F.col("scale").eqNullSafe(F.lit(row["scale"]))).select("ID", *map(q, features))
        parts.append(job(part, features).select(F.lit(row["scale"]).cast("string").alias("scale"), "*"))
    return reduce(DataFrame.unionByName, parts)


def run_boruta_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    table = cut_lineage(entity_features(load_ingest(spark, data_dir), imputed=True))
    return for_each_scale(
        table, lambda part, features: boruta(part, BORUTA_TARGET, features, "ID", max_runs=BORUTA_RUNS, trees=FOREST_TREES, depth=FOREST_DEPTH)
    )


def run_feature_relevance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature predicts each other one, per pain scale: scale, target, predictor and score (0 to 1)."""
    table = cut_lineage(entity_features(load_ingest(spark, data_dir), imputed=True))
    return for_each_scale(table, relevance_matrix)
