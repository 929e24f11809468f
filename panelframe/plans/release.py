"""Study data for outside researchers: no identifiers, and nobody whom age, gender and discharge day could single out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.expressions import trunc_int
from panelframe.plans.export import assigned_scale, load_ingest, number_column, slot_records
from panelframe.session import cut_lineage, output_dir, write_and_reload

#: Attributes that an outsider may know of a child.
KNOWN = ("age_years", "gender", "discharge_day")
#: Fewest different children that must share them.
SMALLEST_GROUP = 5


def release_rows(ingest: DataFrame) -> DataFrame:
    """One row per surgery: ID and pseudonym, the released attributes and the scores of every slot side by side."""
    scale = assigned_scale(ingest)
    scores, ppmd = [], []
    for slot in slot_records(ingest):
        name = f"{len(scores) // 3}_{len(scores) % 3}"
        scores.append(F.when(F.col("scale") == "KUSS", slot["kuss"]).otherwise(slot["faces"]).alias(f"score_{name}"))
        ppmd.append(slot["ppmd"].alias(f"ppmd_{name}"))
    return ingest.withColumn("scale", scale).select(
        "ID",
        "pseudonym",
        trunc_int(number_column(ingest, "alter_monate") / 12).alias("age_years"),
        trunc_int(number_column(ingest, "geschlecht")).alias("gender"),
        trunc_int(number_column(ingest, "entlassungtag_post_op")).alias("discharge_day"),
        trunc_int(number_column(ingest, "haufigkeit_der_dipigabe")).alias("opioid_doses"),
        "scale",
        *scores,
        *ppmd,
    )


def split_by_group_size(rows: DataFrame, known=KNOWN, child: str = "pseudonym", smallest: int = SMALLEST_GROUP) -> tuple[DataFrame, DataFrame]:
    """(released, withheld) rows: released are those whose ``known`` values at least ``smallest`` different children share.

    Null is a value of its own; a missing pseudonym counts as no child.
    """
    groups = rows.groupBy(*known).agg((F.count_distinct(child) >= smallest).alias("_safe"))
    groups = groups.withColumnsRenamed({c: f"_{c}" for c in known})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in known]
    marked = rows.join(groups, same).drop(*[f"_{c}" for c in known])
    return marked.where("_safe").drop("_safe"), marked.where("not _safe").drop("_safe")


def run_study_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the released rows without identifiers, and the withheld surgeries apart from them; returns the released ones."""
    released, withheld = split_by_group_size(cut_lineage(release_rows(load_ingest(spark, data_dir))))
    out = output_dir(spark, "study_release", data_dir)
    write_and_reload(withheld, f"{out}/withheld")
    return write_and_reload(released.drop("ID", "pseudonym"), f"{out}/released")
