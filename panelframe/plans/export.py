"""Wide surgery export -> tidy per-slot and per-day tables.

The export holds one wide row per surgery and export run.  ``export_ingest``
keeps the latest run of each surgery, partitioned by the surgery ID; every
panel below is then derived from that row by a narrow ``inline`` of per-slot
or per-day records.  The weight divisor sits in the same row, so no join is
needed, and the ID partitioning survives into the panels: per-ID and
per-(ID, day) aggregation downstream runs without another shuffle.

Study layout (the export's header scheme) is configuration kept here:
slots ``awr``, ``h4``, ``h8`` are day 0, time 0-2; ``tag{d}_mo``, ``tag{d}_mi``,
``tag{d}_a`` are day d, time 0-2; day codes ``op_tag`` (day 0) and ``tag{d}``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.functions.expressions import composite_key, parse_number, row_max, trunc_int
from panelframe.operators.reshape import explode_records, q
from panelframe.session import output_dir, read_table, tune_session, write_and_reload

# Days kept by the study (days 4 and 5 are mostly empty and ignored).
STUDY_DAYS = (0, 1, 2, 3)
# Time-slot codes of day 0, in time order.
DAY0_SLOTS = ("awr", "h4", "h8")
# Time-slot suffixes of later days, in time order: morning, midday, evening.
LATER_SLOT_SUFFIXES = ("mo", "mi", "a")


def slot_code(day: int, time: int) -> str:
    return DAY0_SLOTS[time] if day == 0 else f"tag{day}_{LATER_SLOT_SUFFIXES[time]}"


def day_code(day: int) -> str:
    return "op_tag" if day == 0 else f"tag{day}"


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def number_column(df: DataFrame, name: str) -> Column:
    """A numeric export column; text columns are parsed, absent ones are null."""
    if not _has(df, name):
        return F.lit(None).cast("double")
    if df.schema[name].dataType.simpleString() == "string":
        return parse_number(q(name))
    return q(name).cast("double")


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------


def surgery_id(pseudonym: Column, datum: Column) -> Column:
    """Surgery ID ``{pseudonym}::{yyyy-MM-dd}``."""
    return composite_key([pseudonym, F.date_format(datum, "yyyy-MM-dd")])


def export_ingest(export: DataFrame) -> DataFrame:
    """Latest export row per surgery ID, ID first, all export columns kept.

    A later export run corrects earlier ones, so the row with the greatest
    ``exported_at`` (then ``nr``) wins.  Rows are shuffled by ID before the
    window: few are ever replaced, and a group limit ahead of the shuffle would
    hold and sort a whole file split of wide rows in memory to find these.
    """
    with_id = export.withColumn("ID", surgery_id(F.col("pseudonym"), F.col("datum"))).repartition("ID")
    latest = Window.partitionBy("ID").orderBy(F.col("exported_at").desc(), F.col("nr").desc())
    return (
        with_id.withColumn("_run_rank", F.row_number().over(latest))
        .where(F.col("_run_rank") == 1)
        .select("ID", *[q(c) for c in export.columns])
    )


def weight_divisor(df: DataFrame) -> Column:
    """Body weight truncated toward zero; the divisor of every per-kg value."""
    return trunc_int(q("gewicht"))


def per_kg(amount: Column, weight: Column, factor: float = 1.0, truncate: bool = True) -> Column:
    """``amount * factor / weight``; null if either is null or weight is 0."""
    scaled = amount * F.lit(factor) if factor != 1.0 else amount
    value = F.try_divide(scaled, weight)
    return trunc_int(value) if truncate else value


# --------------------------------------------------------------------------
# Header map
# --------------------------------------------------------------------------

_SLOT_RE = re.compile(r"^(awr|h4|h8)_(.+)$")
_LATER_SLOT_RE = re.compile(r"^tag(\d)_(mo|mi|a)_(.+)$")
_DAY0_RE = re.compile(r"^op_tag_(.+)$")
_DAY_RE = re.compile(r"^tag(\d)_(.+)$")
# Header spellings that name another measure: recorder variants of the first
# recovery-room dose, the Metamizol brand name, and a misspelt Paracetamol.
MEASURE_SYNONYMS = {
    "dipi_mg_nach_score2": "dipi_mg",
    "dipi_mg_pflege": "dipi_mg",
    "novalgin_mg": "metamizol_mg",
    "paractamol_mg": "paracetamol_mg",
}
# Columns outside the slot/day scheme that still hold a day measure.
EXTRA_DAY_COLUMNS = {"novalgin_tag_1_mg": (1, None, "metamizol_mg")}


def decode_header(name: str) -> tuple[int, int | None, int, str] | None:
    """(day, slot, attempt, measure) of an export header, or None."""
    if name in EXTRA_DAY_COLUMNS:
        day, slot, measure = EXTRA_DAY_COLUMNS[name]
        return day, slot, 1, measure
    m = _SLOT_RE.match(name)
    if m:
        day, slot, rest = 0, DAY0_SLOTS.index(m.group(1)), m.group(2)
    elif (m := _LATER_SLOT_RE.match(name)) is not None:
        day, slot, rest = int(m.group(1)), LATER_SLOT_SUFFIXES.index(m.group(2)), m.group(3)
    elif (m := _DAY0_RE.match(name)) is not None:
        day, slot, rest = 0, None, m.group(1)
    elif (m := _DAY_RE.match(name)) is not None:
        day, slot, rest = int(m.group(1)), None, m.group(2)
    else:
        return None
    attempt = 2 if re.search(r"(^|_)15(_|$)", rest) else 1
    measure = re.sub(r"_15(?=_|$)", "", rest)
    measure = re.sub(r"^15_", "", measure)
    measure = MEASURE_SYNONYMS.get(measure, measure)
    return day, slot, attempt, measure


def export_header_map(spark: SparkSession, export: DataFrame) -> DataFrame:
    """Decode the export's slot and day headers from its schema."""
    rows = []
    for name in export.columns:
        decoded = decode_header(name)
        if decoded is not None:
            rows.append((name, *decoded))
    return spark.createDataFrame(rows, "column_name string, day int, slot int, attempt int, measure string")


# --------------------------------------------------------------------------
# Per-slot panel: opioid doses and pain scores
# --------------------------------------------------------------------------


def _first_dose_mg(df: DataFrame, slot: str) -> Column:
    if slot == "awr":
        return row_max(number_column(df, "awr_dipi_mg_nach_score2"), number_column(df, "awr_dipi_mg_pflege"))
    return number_column(df, f"{slot}_dipi_mg")


def _given(dose: Column, flag: Column) -> Column:
    """1 if a dose was recorded, the recorded flag if the dose is 0 or less,
    null if there is no dose value."""
    return F.when(dose > 0, F.lit(1)).when(dose <= 0, trunc_int(flag))


def slot_records(df: DataFrame, days=STUDY_DAYS) -> list[dict[str, Column]]:
    """One record per (day, time) with every per-slot measure of the study."""
    w = weight_divisor(df)
    records = []
    for day in days:
        for time in range(3):
            s = slot_code(day, time)
            u1 = per_kg(_first_dose_mg(df, s), w, 1000.0)
            u2 = per_kg(number_column(df, f"{s}_dipi_15_mg"), w, 1000.0)
            g1 = _given(u1, number_column(df, f"{s}_dipi_gabe"))
            g2 = _given(u2, number_column(df, f"{s}_dipi_15_gabe"))
            repeat = F.when(g1.isNotNull() | g2.isNotNull(), F.when(F.coalesce(g1, F.lit(0)) + F.coalesce(g2, F.lit(0)) > 1, 1).otherwise(0))
            kuss, faces = number_column(df, f"{s}_kuss"), number_column(df, f"{s}_faces")
            records.append(
                {
                    "day": F.lit(day),
                    "time": F.lit(time),
                    "kuss": kuss,
                    "kuss_repeat": number_column(df, f"{s}_kuss_15") - kuss,
                    "faces": faces,
                    "faces_repeat": number_column(df, f"{s}_faces_15") - faces,
                    "ppmd": number_column(df, f"{s}_ppmd"),
                    "Dipi": u1,
                    "Dipi_repeat": repeat.cast("int"),
                }
            )
    return records


def assigned_scale(df: DataFrame, days=STUDY_DAYS) -> Column:
    """'KUSS' if the child's KUSS cells (first and retest) hold more distinct
    values than its FACES cells, null counting as one value; else 'FACES'."""
    cells = {"kuss": [], "faces": []}
    for day in days:
        for time in range(3):
            s = slot_code(day, time)
            for scale in cells:
                cells[scale].append(number_column(df, f"{s}_{scale}"))
                cells[scale].append(number_column(df, f"{s}_{scale}_15"))
    kuss_levels = F.size(F.array_distinct(F.array(*cells["kuss"])))
    faces_levels = F.size(F.array_distinct(F.array(*cells["faces"])))
    return F.when(kuss_levels > faces_levels, F.lit("KUSS")).otherwise(F.lit("FACES"))


def slot_panel(ingest: DataFrame, measures=None, with_scale: bool = True) -> DataFrame:
    """All per-slot measures: 12 rows per surgery, partitioned like ``ingest``.

    ``measures`` restricts the records to the named measures, so the scan
    reads only their export columns.
    """
    records = slot_records(ingest)
    if measures is not None:
        records = [{k: v for k, v in rec.items() if k in ("day", "time") or k in measures} for rec in records]
    keep = ["ID", assigned_scale(ingest).alias("scale")] if with_scale else ["ID"]
    return explode_records(ingest, keep, records)


def dose_panel(ingest: DataFrame) -> DataFrame:
    """Weight-normalised first rescue-opioid dose (µg/kg) and repeat flag per slot."""
    return slot_panel(ingest, measures=("Dipi", "Dipi_repeat"), with_scale=False).select("ID", "day", "time", "Dipi", "Dipi_repeat")


def score_panels(ingest: DataFrame) -> DataFrame:
    """Per-slot pain scores with the child's assigned scale and retest deltas."""
    measures = ("kuss", "kuss_repeat", "faces", "faces_repeat", "ppmd")
    return slot_panel(ingest, measures=measures).select("ID", "day", "time", "scale", *measures)


# --------------------------------------------------------------------------
# Per-day panel: non-opioid analgesics, fluids, nausea
# --------------------------------------------------------------------------


def _metamizol_sources(df: DataFrame, day: int) -> list[Column]:
    if day == 0:
        recovery_room = row_max(number_column(df, "awr_metamizol_mg"), number_column(df, "awr_novalgin_mg"))
        return [number_column(df, "op_tag_metamizol_mg"), recovery_room]
    if day == 1:
        return [row_max(number_column(df, "tag1_metamizol_mg"), number_column(df, "novalgin_tag_1_mg"))]
    return [number_column(df, f"tag{day}_metamizol_mg")]


def _paracetamol_source(df: DataFrame, day: int) -> Column:
    name = f"{day_code(day)}_paracetamol_mg"
    if not _has(df, name) and _has(df, f"{day_code(day)}_paractamol_mg"):
        name = f"{day_code(day)}_paractamol_mg"
    return number_column(df, name)


def _daily_sum(sources: list[Column], w: Column) -> Column:
    total = F.lit(0)
    for src in sources:
        total = total + F.coalesce(per_kg(src, w), F.lit(0))
    return total


def day_records(df: DataFrame, days=STUDY_DAYS) -> list[dict[str, Column]]:
    """One record per day with every per-day measure of the study."""
    w = weight_divisor(df)
    records = []
    for day in days:
        d = day_code(day)
        drink = per_kg(trunc_int(number_column(df, f"{d}_trinkmenge_ml")), w, truncate=False)
        infusion = per_kg(trunc_int(number_column(df, f"{d}_infusion_ml")), w, truncate=False)
        records.append(
            {
                "day": F.lit(day),
                "Metamizol": _daily_sum(_metamizol_sources(df, day), w),
                "Ibuprofen": _daily_sum([number_column(df, f"{d}_ibu_mg")], w),
                "Paracetamol": _daily_sum([_paracetamol_source(df, day)], w),
                "Trinkmenge": drink,
                "Infusion": infusion,
                "TotalFluids": drink + infusion,
                "Erbrechen": F.coalesce(trunc_int(number_column(df, f"{d}_erbrechen")), F.lit(0)),
                "Vomex": F.coalesce(trunc_int(number_column(df, f"{d}_vomex")), F.lit(0)),
            }
        )
    return records


def day_panel(ingest: DataFrame) -> DataFrame:
    """All per-day measures: 4 rows per surgery, partitioned like ``ingest``."""
    return explode_records(ingest, ["ID"], day_records(ingest))


def daily_medication(ingest: DataFrame) -> DataFrame:
    """Daily Metamizol, Ibuprofen and Paracetamol in mg/kg, each source
    truncated before the daily sum; a day without records is 0."""
    return day_panel(ingest).select("ID", "day", "Metamizol", "Ibuprofen", "Paracetamol")


def daily_fluids(ingest: DataFrame) -> DataFrame:
    """Daily oral and infused fluid per kg and nausea flags."""
    return day_panel(ingest).select("ID", "day", "Trinkmenge", "Infusion", "TotalFluids", "Erbrechen", "Vomex")


def _flag(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).when(c <= 0, F.lit(0))


def daily_exposures(medication: DataFrame, fluids: DataFrame) -> DataFrame:
    """0/1 exposure flags per (ID, day) from the medication and fluid tables,
    full-joined so that keys from either side survive."""
    joined = medication.alias("m").join(fluids.alias("f"), on=["ID", "day"], how="full")
    return joined.select(
        "ID",
        "day",
        _flag(F.col("Metamizol")).alias("Metamizol"),
        _flag(F.col("Ibuprofen")).alias("Ibuprofen"),
        _flag(F.col("Paracetamol")).alias("Paracetamol"),
        _flag(F.col("Infusion")).alias("Infusion"),
        row_max(_flag(F.col("Erbrechen")), _flag(F.col("Vomex"))).alias("PONV"),
    )


def daily_exposures_from_panel(days: DataFrame) -> DataFrame:
    """Exposure flags from a combined day panel (both sides share their keys,
    so the full join reduces to a projection and needs no shuffle)."""
    return days.select(
        "ID",
        "day",
        _flag(F.col("Metamizol")).alias("Metamizol"),
        _flag(F.col("Ibuprofen")).alias("Ibuprofen"),
        _flag(F.col("Paracetamol")).alias("Paracetamol"),
        _flag(F.col("Infusion")).alias("Infusion"),
        row_max(_flag(F.col("Erbrechen")), _flag(F.col("Vomex"))).alias("PONV"),
    )


# --------------------------------------------------------------------------
# Baseline attributes
# --------------------------------------------------------------------------

# Export column -> baseline attribute name, in output order.
BASELINE_COLUMNS = {
    "alter_monate": "Age_in_months",
    "geschlecht": "Gender",
    "gewicht": "Weight",
    "fa_assistenzarzt": "FA_Assistenzarzt",
    "fieber": "Fieber",
    "nachblutung": "Nachblutung",
    "anz_der_umstechungen": "Umstechungen",
    "entlassungtag_post_op": "Entlassungtag",
    "dipi_0nein_1ja": "Dipidolor_01",
    "haufigkeit_der_dipigabe": "Sum_Dipigabe",
    "indikation_fur_dipi_aber_nicht_erhalten": "Dipi_Indik.nicht_erhalten",
}


def baseline_table(ingest: DataFrame, prune_below: int | None = None) -> DataFrame:
    """Static attributes per surgery, truncated to integers.

    ``prune_below`` optionally keeps only columns with fewer missing-or-zero
    values than the cutoff (an absolute count, as the original study used);
    by default every attribute is kept, since a count cutoff does not scale.
    """
    table = ingest.select("ID", *[trunc_int(number_column(ingest, src)).alias(dst) for src, dst in BASELINE_COLUMNS.items() if _has(ingest, src)])
    if prune_below is not None:
        from panelframe.operators.profile import prune_by_count

        table = prune_by_count(table, prune_below)
    return table


# --------------------------------------------------------------------------
# Job entry points over a data folder
# --------------------------------------------------------------------------


def load_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return export_ingest(read_table(spark, data_dir, "study_export"))


def run_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ingest(spark, data_dir)


def run_export_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_header_map(spark, read_table(spark, data_dir, "study_export"))


def run_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_table(load_ingest(spark, data_dir))


def run_dose_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "tidy_tables", data_dir)
    return write_and_reload(dose_panel(load_ingest(spark, data_dir)), f"{out}/dipidolor")


def run_daily_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "tidy_tables", data_dir)
    return write_and_reload(daily_medication(load_ingest(spark, data_dir)), f"{out}/ains")


def run_score_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "tidy_tables", data_dir)
    return write_and_reload(score_panels(load_ingest(spark, data_dir)), f"{out}/scores")


def run_daily_fluids(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "tidy_tables", data_dir)
    return write_and_reload(daily_fluids(load_ingest(spark, data_dir)), f"{out}/fluids")


def run_daily_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "tidy_tables", data_dir)
    days = day_panel(load_ingest(spark, data_dir))
    return write_and_reload(daily_exposures_from_panel(days), f"{out}/ains_fluids")
