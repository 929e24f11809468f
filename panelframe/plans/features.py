"""Feature tables per slot, per day and per surgery, built from the export.

All of them start from the latest export row per surgery, which holds every
slot and day of the surgery.  Daily and per-surgery statistics are computed
from arrays within that row: no joins, no aggregates and no shuffle beyond the
export's deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.expressions import row_max, trunc_int
from panelframe.operators.features import filled_down_up, flatten_arrays, flatten_levels, impute_mean, order_feature_columns, scale01
from panelframe.operators.profile import prune_by_percent
from panelframe.operators.reshape import explode_records, q
from panelframe.session import cut_lineage
from panelframe.plans.export import (
    BASELINE_COLUMNS,
    STUDY_DAYS,
    assigned_scale,
    baseline_table,
    daily_exposures_from_panel,
    day_panel,
    day_records,
    load_ingest,
    number_column,
    slot_panel,
    slot_records,
)

# Time slots of a day.
SLOTS = 3
DAILY_VALUES = ["kuss", "faces", "ppmd", "Dipi"]
EXPOSURES = ["Metamizol", "Ibuprofen", "Paracetamol", "Infusion", "PONV"]
STAT_NAMES = ["min", "median", "max", "sum", "range"]
# Baseline attributes left out of feature tables (they summarise the opioid
# outcome itself), and the one renamed for brevity.
OUTCOME_SUMMARIES = ["Dipidolor_01", "Sum_Dipigabe"]
BASELINE_RENAMES = {"Dipi_Indik.nicht_erhalten": "Indikation_aber_nicht"}


def bolus_count(dose: Column, repeat: Column) -> Column:
    """Doses given in a slot: the first dose as 0/1 plus the repeat flag."""
    return F.when(dose > 1, F.lit(1)).otherwise(dose) + repeat


def slot_features(slots: DataFrame) -> DataFrame:
    """Per-slot scores with the slot's doses and bolus count."""
    return slots.select(
        "ID", "day", "time", "scale", "kuss", "kuss_repeat", "faces", "faces_repeat", "ppmd", "Dipi", "Dipi_repeat",
        bolus_count(F.col("Dipi"), F.col("Dipi_repeat")).alias("Dipi_boli"),
    )


def _doubles(values: list[Column]) -> Column:
    return F.array(*[v.cast("double") for v in values])


def _cap_positive(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).otherwise(c)


def daily_features(ingest: DataFrame) -> DataFrame:
    """One row per (ID, day): strict daily score statistics, per-slot values
    and the day's exposure flags; every value truncated to an integer.

    A day's record holds its slots' values as arrays, so the statistics need
    no aggregate.
    """
    slots, days = slot_records(ingest), day_records(ingest)
    records = []
    for i, day in enumerate(days):
        of_day = [{**s, "Dipi": bolus_count(s["Dipi"], s["Dipi_repeat"])} for s in slots[SLOTS * i : SLOTS * (i + 1)]]
        flags = {name: _cap_positive(day[name]) for name in ("Metamizol", "Ibuprofen", "Paracetamol", "Infusion")}
        flags["PONV"] = row_max(day["Erbrechen"], day["Vomex"])
        records.append({"day": day["day"], **{v: _doubles([s[v] for s in of_day]) for v in DAILY_VALUES}, **flags})
    rows = explode_records(ingest, ["ID", assigned_scale(ingest).alias("scale")], records)
    flat = flatten_arrays(rows, ["ID", "day", "scale", *EXPOSURES], DAILY_VALUES, range(SLOTS), strict=True, level_prefix="time")
    ordered = [f"{v}_{s}" for v in DAILY_VALUES for s in STAT_NAMES]
    ordered += [f"{v}_time{t}" for v in DAILY_VALUES for t in range(SLOTS)] + EXPOSURES
    return flat.selectExpr("ID", "day", "scale", *[f"try_cast(`{c}` AS INT) AS `{c}`" for c in ordered])


def _filled(values: Column) -> Column:
    """``values`` with every gap filled by the last value before it, or else by the first one after it.

    A loop over the array: with one expression per item, a reader of single items would repeat them all.
    """
    return F.transform(values, lambda _, i: F.coalesce(F.try_element_at(F.array_compact(F.slice(values, 1, i + 1)), F.lit(-1)), F.get(F.array_compact(values), F.lit(0))))


def score_panel_filled(ingest: DataFrame) -> DataFrame:
    """Scores filled within each child in (day, time) order, with a 0/1
    rescue-opioid flag per slot (missing dose -> 0).

    The gaps are filled while the slots are still arrays of one row, so the
    panel, with a row per slot, is never sorted.
    """
    slots, scores = slot_records(ingest), ["ppmd", "kuss", "faces"]
    dose = F.array(*[F.coalesce(_cap_positive(s["Dipi"]), F.lit(0)) for s in slots])
    rows = ingest.select("ID", assigned_scale(ingest).alias("scale"), *[_doubles([s[v] for s in slots]).alias(v) for v in scores], dose.alias("Dipi"))
    rows = rows.withColumns({v: _filled(F.col(v)) for v in scores})
    records = [{"day": s["day"], "time": s["time"], **{v: F.get(v, F.lit(i)) for v in [*scores, "Dipi"]}} for i, s in enumerate(slots)]
    return explode_records(rows, ["ID", "scale"], records).select("ID", "day", "time", "scale", *scores, "Dipi")


def exposure_flatten(exposures: DataFrame, days=STUDY_DAYS) -> DataFrame:
    """Daily exposure flags (nulls as 0) flattened to one row per ID."""
    zeroed = exposures.select("ID", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in EXPOSURES])
    flat = flatten_levels(zeroed, "ID", "day", EXPOSURES, list(days), "day")
    ordered = ["ID"]
    for v in EXPOSURES:
        ordered += [f"{v}_day{d}" for d in days] + [f"{v}_{s}" for s in STAT_NAMES]
    return flat.select(*[F.col(c).cast("double").alias(c) if c != "ID" else F.col(c) for c in ordered])


def baseline_features(baseline: DataFrame) -> DataFrame:
    """Baseline attributes (without the outcome summaries) with gaps filled by
    column means, truncated, and prefixed ``NR_`` for joining."""
    kept = baseline.drop(*OUTCOME_SUMMARIES)
    numeric = [c for c in kept.columns if c != "ID"]
    filled = impute_mean(kept, numeric)
    return filled.select("ID", *[trunc_int(q(c)).alias("NR_" + BASELINE_RENAMES.get(c, c)) for c in numeric])


def baseline_prefixed(baseline: DataFrame) -> DataFrame:
    """Baseline attributes as they are (gaps kept), prefixed ``NR_``."""
    kept = baseline.drop(*OUTCOME_SUMMARIES)
    return kept.select("ID", *[trunc_int(q(c)).alias("NR_" + BASELINE_RENAMES.get(c, c)) for c in kept.columns if c != "ID"])


def fluids_scaled(fluids: DataFrame) -> DataFrame:
    scaled = scale01(fluids, ["Trinkmenge", "Infusion", "TotalFluids"], skip_nulls=True)
    return scaled.select("ID", "day", "Trinkmenge", "Infusion", "TotalFluids")


def entity_features(ingest: DataFrame, imputed: bool = False, prune_above: float | None = None) -> DataFrame:
    """One wide feature row per surgery (with its scale): every slot cell,
    the five statistics per day and overall for each score and the opioid
    flag, the daily exposure flags with their statistics, and the baseline.

    ``imputed=False`` keeps gaps, uses strict extremes and also covers retests
    and repeat doses.  ``imputed=True`` fills score gaps within each child,
    treats a missing dose and missing exposures as 0 and fills the baseline
    with column means.  Values are truncated to integers.

    ``prune_above`` drops the columns with more than this percentage of
    missing or zero values.  By default none is dropped, as a schema that
    depends on the data would not be stable across runs.

    A surgery is one row from beginning to end, so nothing is shuffled beyond
    the export's deduplication.
    """
    scores = ["kuss", "faces", "ppmd"]
    values = [*scores, "Dipi"] if imputed else [*scores, "Dipi", "kuss_repeat", "faces_repeat", "Dipi_repeat"]
    slots = [{**s, "Dipi": _cap_positive(s["Dipi"])} for s in slot_records(ingest)]
    days = [
        {name: _flag(day[name]) for name in ("Metamizol", "Ibuprofen", "Paracetamol", "Infusion")}
        | {"PONV": row_max(_flag(day["Erbrechen"]), _flag(day["Vomex"]))}
        for day in day_records(ingest)
    ]
    baseline = {
        "NR_" + BASELINE_RENAMES.get(name, name): trunc_int(number_column(ingest, source))
        for source, name in BASELINE_COLUMNS.items()
        if name not in OUTCOME_SUMMARIES and source in ingest.columns
    }
    rows = ingest.select(
        "ID",
        assigned_scale(ingest).alias("scale"),
        *[_doubles([s[v] for s in slots]).alias(v) for v in values],
        *[_doubles([d[v] for d in days]).alias(v) for v in EXPOSURES],
        *[c.alias(name) for name, c in baseline.items()],
    )
    if imputed:
        # The means need a pass of their own: keep the narrow rows instead of reading the export twice.
        rows = impute_mean(cut_lineage(rows), list(baseline))
        rows = rows.withColumns({v: filled_down_up(F.col(v), len(slots)) for v in scores})
        rows = rows.withColumns({v: F.transform(v, lambda x: F.coalesce(x, F.lit(0.0))) for v in ["Dipi", *EXPOSURES]})
    keep = ["ID", "scale", *baseline]
    flat = flatten_arrays(rows, [*keep, *EXPOSURES], values, STUDY_DAYS, range(SLOTS), strict=not imputed, level_prefix="day_")
    flat = flatten_arrays(flat, [c for c in flat.columns if c not in EXPOSURES], EXPOSURES, STUDY_DAYS, strict=not imputed)
    typed = flat.selectExpr("ID", "scale", *[f"try_cast(`{c}` AS INT) AS `{c}`" for c in flat.columns if c not in ("ID", "scale")])
    table = order_feature_columns(typed, ["ID", "scale"], ["kuss", "faces", "ppmd", "Dipi", "Meta", "Para", "Ibu", "Infusion", "PONV", "NR_"])
    return table if prune_above is None else prune_by_percent(cut_lineage(table), prune_above)


def _flag(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).when(c <= 0, F.lit(0))


# --------------------------------------------------------------------------
# Job entry points over a data folder
# --------------------------------------------------------------------------


def run_slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_features(slot_panel(load_ingest(spark, data_dir)))


def run_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_features(load_ingest(spark, data_dir))


def run_score_panel_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_panel_filled(load_ingest(spark, data_dir))


def run_daily_exposure_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_flatten(daily_exposures_from_panel(day_panel(load_ingest(spark, data_dir))))


def run_baseline_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    # Means and fill are two passes: materialise the small baseline once
    # instead of deduplicating the wide export twice.
    return baseline_features(cut_lineage(baseline_table(load_ingest(spark, data_dir))))


def run_fluids_min_max_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelframe.plans.export import daily_fluids

    return fluids_scaled(cut_lineage(daily_fluids(load_ingest(spark, data_dir))))


def run_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_features(load_ingest(spark, data_dir), imputed=False)


def run_entity_features_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_features(load_ingest(spark, data_dir), imputed=True)

