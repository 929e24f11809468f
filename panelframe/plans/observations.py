"""Per-surgery workbooks -> observation tables -> descriptive statistics.

Workbook rows arrive as text cells with their file name, row number and the
delivery's modification time.  ``workbook_ingest`` keeps each workbook's
newest delivery; it is partitioned by ``source_file``, and every per-file step
after it (filling identifiers, numbering rows) reuses that partitioning, so
the whole workbook-to-observation chain costs one shuffle of the raw rows.

Two cleanings exist, as in the study:

* ``observations_coded`` decodes the time code into day, slot and a time
  axis, fills identifiers within a file, scores and removes implausible rows;
* ``observations_ordered`` ignores the time code, numbers observations by row
  order, reconciles KUSS with its items and repairs the PPMD items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.functions.expressions import parse_number, replace_first, row_max, row_null_count, row_sum, trunc_int
from panelframe.operators.profile import count_of_counts, null_percent, numeric_profile, value_coverage, value_shares
from panelframe.operators.reshape import q
from panelframe.operators.windows import fill_down_up, head_by, number_rows, sample_by
from panelframe.session import cut_lineage, output_dir, read_table, tune_session, write_and_reload

# PPMD items, KUSS items, then the scale totals and the intervention flag:
# the measure cells of a workbook row, in sheet order.
PPMD_ITEMS = [f"p{i}" for i in range(1, 16)]
KUSS_ITEMS = ["w", "g", "r", "b", "m"]
MEASURES = PPMD_ITEMS + KUSS_ITEMS + ["kuss", "faces", "interv"]
# The identifier cells and the time code.
ID_CELLS = ["reaI_ID", "Pseudo"]
SHEET_CELLS = ["reaI_ID", "Pseudo", "Time", *MEASURES]
FILE_COLUMNS = ["source_file", "row_no", "file_modified"]
SCALES = ["kuss", "faces", "ppmd"]

CODED_COLUMNS = ["pseudo_id", "real_id", "day", "time", "time_axis", *MEASURES, "ppmd", "kuss_sum", "weighted_score"]
ORDERED_COLUMNS = ["pseudo_id", "real_id", "time", *MEASURES, "ppmd"]


def decode_cell(c: Column) -> Column:
    """A measure cell: blank is 0, ``N`` is missing, other text is read as a
    number and truncated toward zero, anything unreadable is missing."""
    # Nearly every cell is blank, N, one character or 10: those take cheap
    # branches and only the rest go through the number pattern.
    return (
        F.when(c.isNull(), F.lit(0))
        .when(c == F.lit("N"), F.lit(None).cast("int"))
        .when(F.octet_length(c) == 1, c.try_cast("int"))
        .when(c == F.lit("10"), F.lit(10))
        .otherwise(trunc_int(parse_number(c)))
    )


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------


def workbook_ingest(sheets: DataFrame) -> DataFrame:
    """Rows of each workbook's newest delivery, each (source_file, row_no) once.

    Cell text passes through unchanged.  Rows equal in (source_file,
    file_modified, row_no) are copies of one another, so removing exact
    repeats leaves each (source_file, row_no) once.
    """
    # One window per workbook, newest delivery first, rows in order: the
    # newest time is the frame's first value and a repeated load of a row
    # directly follows its first copy.  One shuffle by source_file, one sort.
    w = Window.partitionBy("source_file").orderBy(F.col("file_modified").desc(), F.col("row_no").asc_nulls_last())
    marked = sheets.withColumns(
        {
            "_newest": F.first("file_modified").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_previous_row": F.lag("row_no").over(w),
            "_previous_time": F.lag("file_modified").over(w),
        }
    )
    repeat = (F.col("_previous_row") == F.col("row_no")) & (F.col("_previous_time") == F.col("file_modified"))
    kept = marked.where((F.col("file_modified") == F.col("_newest")) & ~F.coalesce(repeat, F.lit(False)))
    return kept.select(*[q(c) for c in sheets.columns])


def invalid_cells(workbook: DataFrame, cols=MEASURES) -> DataFrame:
    """Cell texts that are not blank, not ``N`` and not readable as numbers,
    counted per column and exact text."""
    long = workbook.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).alias("raw_value")) for c in cols])))
    bad = long.where(F.col("raw_value").isNotNull() & (F.col("raw_value") != F.lit("N")) & parse_number(F.col("raw_value")).isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("cells"))


# --------------------------------------------------------------------------
# First cleaning: time-coded observations
# --------------------------------------------------------------------------


def _digit(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]$"), c.cast("int"))


def parse_time_code(code: Column) -> tuple[Column, Column]:
    """(day, slot) from a time code: the first ``D`` is removed, ``postOP``
    becomes ``01``, then characters 1 and 2 are day and slot."""
    text = replace_first(replace_first(code, "D", ""), "postOP", "01")
    return _digit(F.substring(text, 1, 1)), _digit(F.substring(text, 2, 1))


def _measure_total(cols) -> Column:
    return row_sum([q(c) for c in cols], "zero")


def decode_sheet(sheets: DataFrame) -> DataFrame:
    """Workbook rows with their file columns, identifiers and time code as text, and decoded measures."""
    return sheets.select(
        *[c for c in FILE_COLUMNS if c in sheets.columns],
        F.col("Pseudo").alias("pseudo_id"),
        F.col("reaI_ID").alias("real_id"),
        F.col("Time").alias("time_code"),
        *[decode_cell(q(c)).alias(c) for c in MEASURES],
    )


def _coded_candidates(decoded: DataFrame, horizon: int) -> DataFrame:
    """Time-coded rows with signal, identifiers filled per file."""
    day, slot = parse_time_code(F.col("time_code"))
    # The time code is read before the window: filters on it then cannot repeat that work.
    with_signal = decoded.where(_measure_total(MEASURES) > 0).withColumns({"day": day, "time": slot})
    # One delivery is left of each file. Named first, its time gives the order that the choice
    # of the newest delivery left the rows in, so they are not sorted again.
    order = [F.desc("file_modified")] if "file_modified" in decoded.columns else []
    filled = fill_down_up(with_signal, ["source_file"], [*order, "row_no"], ["pseudo_id", "real_id"])
    timed = filled.withColumn("time_axis", F.col("day") * 3 + F.col("time")).where(F.col("time_axis") <= horizon)
    capped = timed.withColumns({c: F.when(q(c) > 0, F.lit(1)).otherwise(q(c)) for c in PPMD_ITEMS})
    kept = capped.where(_measure_total(MEASURES) > 0)
    return kept.select("pseudo_id", "real_id", "day", "time", "time_axis", *MEASURES)


def _scored(rows: DataFrame) -> DataFrame:
    """Totals and weighted score, PPMD masked at the first time point, and
    implausible rows (treated at score 0, or without any score) removed."""
    ppmd = row_sum([q(c) for c in PPMD_ITEMS], "skip")
    scored = rows.withColumns({"ppmd": ppmd, "kuss_sum": row_sum([q(c) for c in KUSS_ITEMS], "skip")})
    weighted = row_sum([F.col("kuss"), F.col("faces"), trunc_int(F.col("ppmd") * 2 / 3)], "skip")
    scored = scored.withColumn("weighted_score", weighted)
    masked = scored.withColumn("ppmd", F.when(F.col("time_axis") == 1, F.lit(None).cast("int")).otherwise(F.col("ppmd")))
    treated_without_score = F.coalesce((F.col("weighted_score") == 0) & (F.col("interv") == 1), F.lit(False))
    unscored = F.col("kuss").isNull() & F.col("faces").isNull() & F.col("ppmd").isNull()
    return masked.where(~treated_without_score & ~unscored).select(*CODED_COLUMNS)


def observations_coded(workbook: DataFrame, horizon: int = 14) -> DataFrame:
    """The longitudinal observation table of the time-coded cleaning: rows
    are decoded, kept if they carry any signal, identifiers are filled within
    each file, the time code is decoded and capped at ``horizon``, items are
    made 0/1, repeats are removed, then scores are added and implausible rows
    dropped."""
    return _scored(_coded_candidates(decode_sheet(workbook), horizon).distinct())


def newest_coded_rows(sheets: DataFrame, horizon: int = 14, repeats: bool = False) -> DataFrame:
    """``observations_coded(workbook_ingest(sheets))``, with the cells decoded
    first: each is read once, and numbers are shuffled and sorted, not texts.

    ``repeats`` leaves equal observations in.  Scoring and the row filters are
    per-row, so that only saves work where repeats do not count.
    """
    rows = _coded_candidates(workbook_ingest(decode_sheet(sheets)), horizon)
    return _scored(rows if repeats else rows.distinct())


# --------------------------------------------------------------------------
# Second cleaning: observations in row order
# --------------------------------------------------------------------------


def ordered_decoded(workbook: DataFrame) -> DataFrame:
    """Non-empty rows with both identifiers, numbered per file, cells decoded,
    KUSS reconciled with its items (the state before item repairs)."""
    non_empty = workbook.where(row_null_count([q(c) for c in ID_CELLS + MEASURES]) < len(ID_CELLS + MEASURES))
    identified = non_empty.where(F.col("Pseudo").isNotNull() & F.col("reaI_ID").isNotNull())
    # Decode before numbering: the window then stops later filters from being
    # pushed down into (and repeating) the text parsing of every cell.
    decoded = identified.select(
        "source_file",
        "row_no",
        F.col("Pseudo").alias("pseudo_id"),
        F.col("reaI_ID").alias("real_id"),
        *[decode_cell(q(c)).alias(c) for c in MEASURES],
    )
    decoded = number_rows(decoded, ["source_file"], ["row_no"], name="time").select("pseudo_id", "real_id", "time", *MEASURES)
    kuss = row_max(F.col("kuss"), row_sum([F.col(c) for c in KUSS_ITEMS], "propagate"))
    reconciled = decoded.withColumn("kuss", kuss)
    return reconciled.withColumns({c: F.when(F.col("kuss").isNotNull(), F.col(c)) for c in KUSS_ITEMS})


def ordered_capped(workbook: DataFrame) -> DataFrame:
    """``ordered_decoded`` with PPMD items above 1 set to 1."""
    decoded = ordered_decoded(workbook)
    return decoded.withColumns({c: F.when(F.col(c) > 1, F.lit(1)).otherwise(F.col(c)) for c in PPMD_ITEMS})


def observations_ordered(workbook: DataFrame) -> DataFrame:
    """Observation table of the row-order cleaning; repeated rows are kept."""
    capped = ordered_capped(workbook)
    missing = row_null_count([F.col(c) for c in PPMD_ITEMS])
    partly = (missing >= 1) & (missing <= len(PPMD_ITEMS) - 1)
    first = F.col("time") == 1
    # Partly answered rows get 0 for their gaps; the first observation has no
    # PPMD.  The strict total is then null exactly when the row is masked or
    # wholly unanswered, so it is computed from the capped items directly.
    items = {c: F.when(first, F.lit(None).cast("int")).when(partly, F.coalesce(F.col(c), F.lit(0))).otherwise(F.col(c)) for c in PPMD_ITEMS}
    total = F.when(first | (missing == len(PPMD_ITEMS)), F.lit(None).cast("int")).otherwise(row_sum([F.col(c) for c in PPMD_ITEMS], "zero"))
    return capped.select("pseudo_id", "real_id", "time", *[items[c].alias(c) for c in PPMD_ITEMS], *KUSS_ITEMS, "kuss", "faces", "interv", total.alias("ppmd"))


def partly_missing_items(workbook: DataFrame) -> DataFrame:
    """Rows with 1 to 14 unanswered PPMD items, before the gaps are filled."""
    capped = ordered_capped(workbook)
    nr = row_null_count([F.col(c) for c in PPMD_ITEMS])
    return (
        capped.withColumn("nrNA", nr)
        .where((F.col("nrNA") >= 1) & (F.col("nrNA") <= len(PPMD_ITEMS) - 1))
        .select("pseudo_id", "real_id", "time", *PPMD_ITEMS, "nrNA")
    )


def scale_total(df: DataFrame) -> Column:
    """kuss + faces + ppmd, nulls skipped, 0 if all are null."""
    return row_sum([F.col(c) for c in SCALES], "zero")


def observations_with_signal(ordered: DataFrame) -> DataFrame:
    return ordered.withColumn("sum_scales", scale_total(ordered)).where(F.col("sum_scales") > 0)


# --------------------------------------------------------------------------
# Statistics over the coded observations
# --------------------------------------------------------------------------


def _scale_long(df: DataFrame, scales=SCALES, extra=()) -> DataFrame:
    """(scale, value) rows for every observation and scale, with ``extra`` columns."""
    records = [F.struct(F.lit(s).alias("scale"), F.col(s).alias("value")) for s in scales]
    return df.select(*extra, F.inline(F.array(*records)))


def score_distribution(coded: DataFrame) -> DataFrame:
    """Percent of each scale value among observations with and without rescue
    opioid.  KUSS and FACES use every value seen in either group; PPMD is
    restricted to time-axis points after the first and to values seen without
    an intervention."""
    rows = coded.where(F.col("interv").isin(0, 1))
    ppmd_after_first = F.when(F.col("time_axis") > 1, F.col("ppmd"))
    records = [F.struct(F.lit(s).alias("scale"), v.alias("value")) for s, v in (("kuss", F.col("kuss")), ("faces", F.col("faces")), ("ppmd", ppmd_after_first))]
    counts = (
        rows.select("interv", F.inline(F.array(*records)))
        .where(F.col("value").isNotNull())
        .groupBy("scale", "value")
        .agg(F.count_if(F.col("interv") == 0).alias("n0"), F.count_if(F.col("interv") == 1).alias("n1"))
    )
    support = counts.where((F.col("scale") != "ppmd") | (F.col("n0") > 0))
    per_scale = Window.partitionBy("scale")
    pct0 = F.try_divide(F.col("n0") * F.lit(100.0), F.sum("n0").over(per_scale))
    pct1 = F.try_divide(F.col("n1") * F.lit(100.0), F.sum("n1").over(per_scale))
    shaped = support.select("scale", "value", pct0.alias("without_interv"), pct1.alias("with_interv"))
    out = shaped.select(
        "scale",
        trunc_int(F.col("value")).alias("scale_value"),
        F.inline(
            F.array(
                F.struct(F.lit("without_interv").alias("intervention"), trunc_int(F.col("without_interv")).alias("count")),
                F.struct(F.lit("with_interv").alias("intervention"), trunc_int(F.col("with_interv")).alias("count")),
            )
        ),
    )
    return out


def contrast_summary(coded: DataFrame) -> DataFrame:
    """Per scale and child seen both with and without intervention: the
    extremes and the truncated exact median of the scale under each condition.

    One grouped aggregate per (scale, child) holds both conditions, so the
    "both conditions" test needs no join.  Equal values are counted first, so a
    child has few rows however often it was observed.  These are brought together
    before the medians: otherwise nearly every row would be shuffled as a median's state.
    """
    long = _scale_long(coded.where(F.col("pseudo_id").isNotNull() & F.col("interv").isin(0, 1)), extra=["pseudo_id", "interv"])
    long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("scale", "pseudo_id", "value").agg(*[F.count_if(F.col("interv") == i).alias(f"n{i}") for i in (0, 1)])
    stats = []
    for i in (0, 1):
        n = F.col(f"n{i}")
        v = F.when(n > 0, F.col("value"))
        stats += [
            F.sum(n).alias(f"n{i}"),
            F.min(v).alias(f"min{i}"),
            trunc_int(F.percentile(v, 0.5, n)).alias(f"med{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    children = counts.repartition("scale", "pseudo_id").groupBy("scale", "pseudo_id")
    return children.agg(*stats).where((F.col("n0") > 0) & (F.col("n1") > 0))


def intervention_contrast(coded: DataFrame) -> DataFrame:
    wide = contrast_summary(coded)
    records = [
        F.struct(F.lit(i).alias("interv"), F.col(f"min{i}").alias("min"), F.col(f"med{i}").alias("med"), F.col(f"max{i}").alias("max"))
        for i in (0, 1)
    ]
    return wide.select("scale", "pseudo_id", F.inline(F.array(*records)))


def contrast_difference_quartiles(coded: DataFrame) -> DataFrame:
    """Quartiles over children of the treated-minus-untreated change in the
    min, median and max score, per scale (exact, interpolated)."""
    wide = contrast_summary(coded)
    diffs = wide.select(
        "scale",
        F.inline(
            F.array(
                *[F.struct(F.lit(f"{s}_diff").alias("variable"), (F.col(f"{s}1") - F.col(f"{s}0")).alias("d")) for s in ("min", "med", "max")]
            )
        ),
    )
    qs = diffs.groupBy("scale", "variable").agg(F.percentile(F.col("d"), [0.25, 0.5, 0.75]).alias("_q"))
    return qs.select("scale", "variable", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def scale_reliability(coded: DataFrame) -> DataFrame:
    """Cronbach's alpha of both observer scales, with and without each item, and how well each item follows the others.

    All moments come from one aggregate over the rows with complete answers.
    """
    scales = {"ppmd": PPMD_ITEMS, "kuss": KUSS_ITEMS}
    moments, rows = [], []
    for scale, items in scales.items():
        total = sum((F.col(c) for c in items[1:]), F.col(items[0]))
        # Null unless every item and the scale's own score are there.
        total = F.when(F.col(scale).isNotNull(), total)
        moments += [F.count(total).alias(f"{scale}_n"), F.var_pop(total).alias(f"{scale}_var")]
        item_variances = sum(F.col(f"{c}_var") for c in items)
        k = len(items)
        alpha = (1 - F.try_divide(item_variances, F.col(f"{scale}_var"))) * k / (k - 1)
        for c in items:
            item, rest = F.when(total.isNotNull(), F.col(c)), total - F.col(c)
            moments += [F.avg(item).alias(f"{c}_mean"), F.var_pop(item).alias(f"{c}_var"), F.var_pop(rest).alias(f"{c}_rest"), F.covar_pop(item, rest).alias(f"{c}_both")]
            without = (1 - F.try_divide(item_variances - F.col(f"{c}_var"), F.col(f"{c}_rest"))) * (k - 1) / (k - 2)
            correlation = F.try_divide(f"{c}_both", F.sqrt(F.col(f"{c}_var") * F.col(f"{c}_rest")))
            values = {"scale": F.lit(scale), "item": F.lit(c), "n": F.col(f"{scale}_n"), "mean": F.col(f"{c}_mean"), "item_rest_correlation": correlation, "alpha_without_item": without, "alpha": alpha}
            rows.append(F.struct(*[v.alias(name) for name, v in values.items()]))
    return coded.agg(*moments).select(F.inline(F.array(*rows)))


def sample_per_child(coded: DataFrame, seed: int = 123) -> DataFrame:
    """One observation per child drawn at random (repeatable by seed)."""
    return sample_by(coded, ["pseudo_id"], ["faces", "kuss", "ppmd", "interv"], seed, row_identity=CODED_COLUMNS)


def interventions_by_time_axis(coded: DataFrame) -> DataFrame:
    return coded.where(F.col("interv") == 1).groupBy("time_axis").agg(F.count(F.lit(1)).alias("n"))


def identifier_consistency(coded: DataFrame) -> DataFrame:
    """Distinct pseudonyms per hospital id, null counted as one value."""
    from panelframe.operators.aggregates import distinct_count

    return coded.groupBy("real_id").agg(distinct_count(F.col("pseudo_id")).alias("nr_pseudo_id"))


def approx_distinct_children_by_time(coded: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct children per time-axis point from mergeable
    HyperLogLog sketches (exact in their sparse range of small counts)."""
    sk = coded.groupBy("time_axis").agg(F.hll_sketch_agg(F.col("pseudo_id"), lg_config_k).alias("_sketch"))
    return sk.select("time_axis", F.hll_sketch_estimate("_sketch").alias("patients"))


def approx_score_quartiles_by_time(coded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of the weighted score per
    time-axis point (Greenwald-Khanna summaries, rank error 1/accuracy)."""
    agg = coded.groupBy("time_axis").agg(
        F.count("weighted_score").alias("n"),
        F.percentile_approx("weighted_score", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select("time_axis", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


# --------------------------------------------------------------------------
# Statistics over the ordered observations
# --------------------------------------------------------------------------


def unscored_head(ordered: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` observations without any pain score per intervention value."""
    with_total = ordered.withColumn("sum_scales", scale_total(ordered)).where(F.col("sum_scales") < 1)
    rest = [c for c in ORDERED_COLUMNS if c not in ("pseudo_id", "real_id", "time", "interv")]
    order = ["pseudo_id", "real_id", "time", *rest, "sum_scales"]
    top = head_by(with_total, ["interv"], order, n, rank_col="rank")
    return top.select("interv", "rank", "pseudo_id", "time", "kuss", "faces", "ppmd", "sum_scales")


def positive_score_counts(signal: DataFrame) -> DataFrame:
    long = _scale_long(signal, extra=["interv"])
    return long.groupBy("scale", "interv", "value").agg(F.count(F.lit(1)).alias("n"))


def score_shares(ordered: DataFrame) -> DataFrame:
    return value_shares(ordered, ["kuss", "ppmd"], "scale")


# --------------------------------------------------------------------------
# Job entry points over a data folder
# --------------------------------------------------------------------------


def load_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return workbook_ingest(read_table(spark, data_dir, "sheet_rows"))


def load_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return newest_coded_rows(read_table(spark, data_dir, "sheet_rows"))


def load_coded_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return newest_coded_rows(read_table(spark, data_dir, "sheet_rows"), repeats=True)


def load_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations_ordered(load_workbook(spark, data_dir))


def run_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "workbooks", data_dir)
    return write_and_reload(load_workbook(spark, data_dir), f"{out}/workbook_rows")


def run_invalid_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "workbooks", data_dir)
    return write_and_reload(invalid_cells(load_workbook(spark, data_dir)), f"{out}/quarantine_invalid_cells")


def run_observations_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "workbooks", data_dir)
    return write_and_reload(load_coded(spark, data_dir), f"{out}/longitudinal")


def run_observations_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "workbooks", data_dir)
    return write_and_reload(load_ordered(spark, data_dir), f"{out}/observations")


def run_score_distribution_by_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_distribution(load_coded(spark, data_dir))


def run_intervention_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervention_contrast(load_coded(spark, data_dir))


def run_contrast_difference_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrast_difference_quartiles(load_coded(spark, data_dir))


def run_observation_sample_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated rows draw the same number, so they change neither the winner nor its odds.
    return sample_per_child(load_coded_with_repeats(spark, data_dir))


def run_interventions_by_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return interventions_by_time_axis(load_coded(spark, data_dir))


def run_identifier_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated rows change no distinct count, so they need not be removed.
    return identifier_consistency(load_coded_with_repeats(spark, data_dir))


def run_approx_distinct_patients_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_children_by_time(load_coded_with_repeats(spark, data_dir))


def run_approx_score_quartiles_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_score_quartiles_by_time(load_coded(spark, data_dir))


def run_intervention_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelframe.operators.profile import cohort_reach

    return cohort_reach(load_ordered(spark, data_dir), "pseudo_id", F.col("interv") == 1, "children_with_interv", "children_total")


def run_interventions_per_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    treated = load_ordered(spark, data_dir).where(F.col("interv") == 1)
    return count_of_counts(treated, "pseudo_id", "nr_of_interv_per_children", "nr_of_children")


def run_observations_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_of_counts(load_ordered(spark, data_dir), "pseudo_id", "nr_of_obs_per_pat", "nr_of_pat")


def run_observation_missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_percent(load_ordered(spark, data_dir), label_col="procent_NA")


def run_observation_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelframe.session import cut_lineage

    cols = ["time", *MEASURES, "ppmd"]
    # The profile scans its input twice (moments, then bins): materialise the
    # observation table once instead of recomputing it from the workbooks.
    ordered = cut_lineage(load_ordered(spark, data_dir).select(*cols))
    return numeric_profile(ordered, cols, bins=8)


def run_ppmd_item_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_coverage(ordered_decoded(load_workbook(spark, data_dir)), PPMD_ITEMS)


def run_score_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_shares(load_ordered(spark, data_dir))


def run_partly_missing_ppmd_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return partly_missing_items(load_workbook(spark, data_dir))


def run_unscored_observations_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return unscored_head(load_ordered(spark, data_dir))


def run_positive_score_counts_by_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_score_counts(observations_with_signal(load_ordered(spark, data_dir)))


def run_observations_with_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with a positive score, exported as Arrow IPC files (one
    per partition) and read back from them."""
    from panelframe.sources.io import read_arrow, write_arrow

    signal = observations_with_signal(load_ordered(spark, data_dir))
    run, _ = write_arrow(signal, output_dir(spark, "arrow_exports", data_dir))
    return read_arrow(spark, run, signal.schema)


def run_intervention_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelframe.operators.logistic import fit_logistic

    return fit_logistic(intervention_contrast(load_coded(spark, data_dir)), "interv", "med", "scale")


def run_scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every moment reads the scores: compute them once.
    return scale_reliability(cut_lineage(load_coded(spark, data_dir).select("ppmd", "kuss", *PPMD_ITEMS, *KUSS_ITEMS)))
