"""Analyses of when and why children need the rescue opioid."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.operators.logistic import cross_fitted_risk, fit_logistic
from panelframe.operators.mixed import fit_random_intercept
from panelframe.operators.models import fit_ols
from panelframe.plans.export import load_ingest
from panelframe.plans.observations import SCALES, load_coded
from panelframe.session import cut_lineage

DOSES = "haufigkeit_der_dipigabe"
NEED_PREDICTORS = ["alter_monate", "geschlecht", "gewicht", "fa_assistenzarzt", "fieber", "nachblutung", "novalgin_perioperativ_ja1", "h4_ppmd"]


def time_to_first_intervention(coded: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of children without rescue opioid up to each point of the stay.

    A child without any is censored at its last observation.  Only one row per
    point in time is left when the running products are taken.
    """
    child = coded.where("pseudo_id is not null and time_axis is not null").groupBy("pseudo_id").agg(
        F.min(F.when(F.col("interv") == 1, F.col("time_axis"))).alias("event"), F.max("time_axis").alias("last")
    )
    times = child.groupBy(F.coalesce("event", "last").alias("time_axis")).agg(F.count("event").alias("events"), F.count_if(F.col("event").isNull()).alias("censored"))
    later, earlier = Window.orderBy(F.desc("time_axis")), Window.orderBy("time_axis")
    left = F.col("at_risk") - F.col("events")
    curve = times.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(later))
    curve = curve.withColumn("share_without", F.product(left / F.col("at_risk")).over(earlier))
    spread = F.sum(F.try_divide(F.col("events"), F.col("at_risk") * left)).over(earlier)
    error = F.when(F.col("share_without") > 0, F.col("share_without") * F.sqrt(spread))
    return curve.withColumn("std_error", error).select("time_axis", "at_risk", "events", "censored", "share_without", "std_error")


def intervention_cutoffs(coded: DataFrame) -> DataFrame:
    """For each score of each pain scale, how well "this score or more" tells observations with rescue opioid from those without.

    All comparisons are made on counts per score, so ties are exact.
    """
    scores = F.inline(F.array(*[F.struct(F.lit(s).alias("scale"), F.col(s).alias("cutoff")) for s in SCALES]))
    counts = (
        coded.where("interv in (0, 1)").select("interv", scores).where("cutoff is not null")
        .groupBy("scale", "cutoff").agg(F.sum("interv").alias("treated"), F.sum(1 - F.col("interv")).alias("untreated"))
    )
    scale = Window.partitionBy("scale")
    below = scale.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        "*",
        F.sum("treated").over(scale).alias("all_treated"),
        F.sum("untreated").over(scale).alias("all_untreated"),
        F.coalesce(F.sum("treated").over(below), F.lit(0)).alias("treated_below"),
        F.coalesce(F.sum("untreated").over(below), F.lit(0)).alias("untreated_below"),
    )
    hits = F.col("all_treated") - F.col("treated_below")
    pairs = F.col("all_treated") * F.col("all_untreated")
    ranked = ranked.withColumn("merit", hits * F.col("all_untreated") + F.col("untreated_below") * F.col("all_treated"))
    best = F.row_number().over(scale.orderBy(F.desc("merit"), "cutoff")) == 1
    wins = F.sum(F.col("treated") * (2 * F.col("untreated_below") + F.col("untreated"))).over(scale)
    return ranked.select(
        "scale",
        "cutoff",
        F.try_divide(hits, F.col("all_treated")).alias("sensitivity"),
        F.try_divide(F.col("untreated_below"), F.col("all_untreated")).alias("specificity"),
        F.when(pairs > 0, best).alias("best"),
        F.try_divide(wins, 2 * pairs).alias("auc"),
    )


def pain_course(coded: DataFrame) -> DataFrame:
    """How fast each pain score falls over the stay, with a level of its own for every child."""
    # Each scale is fitted by itself: clean the observations once for all three.
    coded = cut_lineage(coded.select("pseudo_id", "time_axis", *SCALES))
    fits = [fit_random_intercept(coded, scale, "time_axis", "pseudo_id").select(F.lit(scale).alias("scale"), "*") for scale in SCALES]
    return reduce(DataFrame.unionByName, fits).withColumnsRenamed({"group_sd": "child_sd", "n_groups": "children"}).select(
        "scale", "term", "estimate", "std_error", "statistic", "child_sd", "residual_sd", "n", "children"
    )


def opioid_need(export: DataFrame) -> DataFrame:
    """Regression of the number of rescue-opioid doses on age, weight, surgery and early pain together."""
    return fit_ols(export.where("gewicht <> 0"), DOSES, NEED_PREDICTORS)


def next_intervention_risk(coded: DataFrame) -> DataFrame:
    """How likely a child is to need rescue opioid at its next observation, from what is known by now.

    The model has seen no row of the child itself.  Repeated observations at one
    time become one row first, so a child has at most one row per time.
    """
    pain = F.greatest("kuss", "faces", (F.col("ppmd") * 2 / 3).cast("int"))
    times = coded.where("pseudo_id is not null and time_axis is not null").groupBy("pseudo_id", "time_axis").agg(F.max("interv").alias("interv"), F.max(pain).alias("pain"))
    child = Window.partitionBy("pseudo_id").orderBy("time_axis")
    before = child.rowsBetween(Window.unboundedPreceding, -1)
    course = times.select(
        "*",
        F.lead("interv").over(child).alias("next_interv"),
        F.sum("interv").over(before).alias("earlier_doses"),
        F.max("pain").over(before).alias("earlier_pain"),
    )
    # The counts are taken first, then every row is scored.
    levels = {"time_axis": 14, "interv": 1, "pain": 10, "earlier_doses": 3, "earlier_pain": 10}
    return cross_fitted_risk(cut_lineage(course), "next_interv", levels, "pseudo_id").select("pseudo_id", "time_axis", "next_interv", "risk")


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Hash of unsigned 64-bit numbers, element-wise (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tally_draws(draws: int):
    """Task function: for each draw, how many children of a scale gave each (score, interv).

    Batches hold a child's observations on one scale as counts of equal ones, and a hash of the child.
    """
    steps = mixed_bits(np.arange(1, draws + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            kinds = batch["kinds"].flatten()
            ends = np.cumsum(kinds.field("n").to_numpy())
            last = np.cumsum(batch["kinds"].value_lengths().to_numpy()) - 1
            starts = np.concatenate([[0], ends[last][:-1]])
            size, child = (ends[last] - starts).astype(np.uint64), batch["child"].to_numpy().view(np.uint64)
            scale = np.repeat(batch["scale"].to_numpy(), np.diff(last, prepend=-1))
            cells = np.stack([scale, kinds.field("score").to_numpy(), kinds.field("interv").to_numpy()], axis=1)
            cells, cell = np.unique(cells, axis=0, return_inverse=True)
            found = np.empty((len(cells), draws), dtype=np.int64)
            for i, step in enumerate(steps):
                position = mixed_bits(child ^ step) % size
                found[:, i] = np.bincount(cell[np.searchsorted(ends, starts + position.astype(np.int64), side="right")], minlength=len(cells))
            for key, n in zip(map(tuple, cells.tolist()), found, strict=True):
                totals[key] = totals.get(key, 0) + n
        for (scale, score, interv), n in totals.items():
            columns = {"scale": np.full(draws, scale), "draw": np.arange(1, draws + 1), "score": np.full(draws, score), "interv": np.full(draws, interv), "n": n}
            yield pa.RecordBatch.from_pydict({k: v.astype(np.int64) for k, v in columns.items()})

    return run


def intervention_odds_resampled(coded: DataFrame, draws: int = 200, seed: int = 123) -> DataFrame:
    """How much a point of pain raises the log-odds of rescue opioid if every child counts equally.

    Each draw takes one observation per child.  A child's observations are kept as
    counts of equal (score, interv), at most two for each score, and a hashed
    position picks one, so frequently observed children cost no more than others.
    Tasks return only the counts of each draw, not a row per child and draw.
    """
    scores = F.inline(F.array(*[F.struct(F.lit(i).alias("scale"), F.col(s).alias("score")) for i, s in enumerate(SCALES)]))
    seen = coded.where("pseudo_id is not null and interv in (0, 1)").select("pseudo_id", "interv", scores).where("score is not null")
    kinds = seen.groupBy("scale", "pseudo_id", "score", "interv").agg(F.count(F.lit(1)).alias("n"))
    # In a fixed order, so that the same position is the same observation in every run.
    kinds = kinds.groupBy("scale", "pseudo_id").agg(F.sort_array(F.collect_list(F.struct("score", "interv", "n"))).alias("kinds"))
    children = kinds.select("scale", F.xxhash64(F.lit(seed), "scale", "pseudo_id").alias("child"), "kinds")
    tally = children.mapInArrow(tally_draws(draws), "scale long, draw long, score long, interv long, n long")
    name = F.get(F.array(*map(F.lit, SCALES)), F.col("scale")).alias("scale")
    tally = cut_lineage(tally.groupBy(F.struct(name, "draw").alias("sample"), "score", "interv").agg(F.sum("n").alias("n")).where("n > 0"))
    slopes = fit_logistic(tally, "interv", "score", "sample", weight="n").where("term = 'score'")
    # Sums of fractions depend on their order in the last digits.
    fits = slopes.groupBy("sample.scale").agg(
        F.count("estimate").cast("int").alias("draws"),
        F.round(F.avg("estimate"), 9).alias("estimate"),
        F.round(F.sqrt(F.avg(F.col("std_error") ** 2)), 9).alias("std_error"),
        F.round(F.stddev_samp("estimate"), 9).alias("draw_sd"),
    )
    # Any draw has one observation of every child.
    sizes = tally.where("sample.draw = 1").groupBy("sample.scale").agg(F.sum("n").alias("children"))
    return sizes.join(fits, "scale").select("scale", "children", "draws", "estimate", "std_error", "draw_sd")


def run_next_intervention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_intervention_risk(load_coded(spark, data_dir))


def run_intervention_odds_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervention_odds_resampled(load_coded(spark, data_dir))


def run_time_to_first_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_first_intervention(load_coded(spark, data_dir))


def run_intervention_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervention_cutoffs(load_coded(spark, data_dir))


def run_opioid_need_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return opioid_need(load_ingest(spark, data_dir))


def run_pain_course_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return pain_course(load_coded(spark, data_dir))
