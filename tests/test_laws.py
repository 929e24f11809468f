"""Laws of the jobs whose output is not fixed row by row: resampling,
random draws, approximate aggregates, file round trips, model outputs."""

from __future__ import annotations

import math
import os
import statistics

from pyspark.sql import functions as F

from panelframe.plans import observations
from panelframe.sources.io import read_arrow, write_arrow


def test_sample_rows_come_from_their_child(spark, small_dir):
    coded = observations.load_coded(spark, small_dir)
    sample = observations.sample_per_child(coded, seed=7)
    assert sample.count() == coded.select("pseudo_id").distinct().count()
    cols = ["pseudo_id", "faces", "kuss", "ppmd", "interv"]
    assert sample.select(*cols).exceptAll(coded.select(*cols)).count() == 0


def test_approximate_aggregates(spark, small_dir):
    coded = observations.load_coded(spark, small_dir)
    exact = dict(coded.groupBy("time_axis").agg(F.count_distinct("pseudo_id")).collect())
    approx = dict(observations.approx_distinct_children_by_time(coded).collect())
    for t, e in exact.items():
        assert approx[t] == e if e < 100 else abs(approx[t] - e) <= 0.05 * e
    quart = observations.approx_score_quartiles_by_time(coded).collect()
    for r in quart:
        values = sorted(v for (v,) in coded.where(F.col("time_axis") == r.time_axis).select("weighted_score").collect() if v is not None)
        assert r.n == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            slack = 0.01 * r.n + 1
            assert positions and positions[0] - slack <= q * r.n <= positions[-1] + slack


def test_arrow_round_trip(spark, small_dir, scratch_dir):
    signal = observations.observations_with_signal(observations.load_ordered(spark, small_dir))
    run, rows = write_arrow(signal, f"file:{scratch_dir}")
    assert rows == signal.count() and not os.path.exists("file:")
    back = read_arrow(spark, run, signal.schema)
    assert back.exceptAll(signal).count() == 0 and signal.exceptAll(back).count() == 0


def test_logistic_matches_a_direct_fit(spark, small_dir):
    fits = {(r.scale, r.term): r for r in observations.run_intervention_logistic_fit(spark, small_dir).collect()}
    contrast = observations.intervention_contrast(observations.load_coded(spark, small_dir)).where("scale = 'kuss'").collect()
    xs = [r.med for r in contrast]
    ys = [r.interv for r in contrast]
    a, b = fits[("kuss", "(Intercept)")].estimate, fits[("kuss", "med")].estimate
    grad_a = sum(y - 1 / (1 + math.exp(-(a + b * x))) for x, y in zip(xs, ys))
    grad_b = sum((y - 1 / (1 + math.exp(-(a + b * x)))) * x for x, y in zip(xs, ys))
    assert abs(grad_a) < 1e-6 * len(xs) and abs(grad_b) < 1e-6 * len(xs) * max(map(abs, xs))


def test_forest_imputation_keeps_observed_cells(spark, small_dir):
    from panelframe.operators.forests import impute_forest
    from panelframe.plans.export import baseline_table, load_ingest

    base = baseline_table(load_ingest(spark, small_dir))
    cols = [c for c in base.columns if c != "ID"]
    filled = impute_forest(base, cols, "ID", trees=5, max_iter=1, depth=3)
    assert filled.count() == base.count()
    joined = base.alias("a").join(filled.alias("b"), "ID")
    for c in cols:
        assert joined.where(F.col(f"b.`{c}`").isNull()).count() == 0
        assert joined.where(F.col(f"a.`{c}`").isNotNull() & (F.col(f"a.`{c}`").cast("double") != F.col(f"b.`{c}`"))).count() == 0
        observed = {r[0] for r in base.where(f"`{c}` is not null").select(F.col(f"`{c}`").cast("double")).distinct().collect()}
        assert {r[0] for r in filled.select(f"`{c}`").distinct().collect()} <= observed


def test_forest_imputation_follows_a_planted_dependence(spark, monkeypatch):
    from panelframe.operators import forests

    monkeypatch.setattr(forests, "DONOR_ROWS", 90)  # several ranges of donors
    rows = [(i, float(i % 10), None if i % 7 == 0 else float(i % 10 > 4), None, float(-i)) for i in range(600)]
    df = spark.createDataFrame(rows, "ID long, x double, `is.high` double, empty double, other double")
    filled = forests.impute_forest(df, df.columns[1:], "ID", trees=10, max_iter=2, depth=4, exclude=["other"]).collect()
    assert len(filled) == 600 and all(r.empty is None and r["is.high"] in (0.0, 1.0) for r in filled)
    assert sum(r["is.high"] == float(r.x > 4) for r in filled) >= 595


def test_boruta_confirms_a_planted_signal(spark):
    # Made-up rows: y depends on x1 only; x2 and x3 are noise.
    import random

    rng = random.Random(5)
    rows = []
    for i in range(400):
        x1, x2, x3 = rng.random(), rng.random(), rng.random()
        rows.append((f"id{i}", 10 * x1 + rng.gauss(0, 0.1), x1, x2, x3))
    df = spark.createDataFrame(rows, "ID string, y double, x1 double, x2 double, x3 double")
    from panelframe.operators.forests import boruta

    out = {r.predictor: r for r in boruta(df, "y", ["x1", "x2", "x3"], "ID", max_runs=40, trees=20, depth=5).collect()}
    assert out["x1"].decision == "Confirmed"
    assert out["x2"].decision != "Confirmed" and out["x3"].decision != "Confirmed"
    from panelframe.operators.forests import relevance_scores

    best = relevance_scores(spark.createDataFrame(list(out.values()))).orderBy("score", ascending=False).first()
    assert (best.predictor, best.score) == ("x1", 1.0)


def test_boruta_compares_predictors_on_several_blocks_of_rows(spark, monkeypatch):
    from panelframe.operators import forests

    monkeypatch.setattr(forests, "BLOCK_ROWS", 150)
    rows = [(i, float(i % 2), float(i % 2) if i % 5 else None, float(i * 7919 % 101)) for i in range(600)]
    df = spark.createDataFrame(rows, "ID long, y double, `near.y` double, noise double")
    out, again = ([tuple(r) for r in forests.boruta(d, "y", ["near.y", "noise"], "ID", max_runs=30, trees=6, depth=3).collect()] for d in (df, df.repartition(3)))
    assert out == again
    assert {r[1]: r[-1] for r in out}["near.y"] == "Confirmed" and {r[1]: r[-1] for r in out}["noise"] != "Confirmed"


def test_header_map_decodes_slots_and_days(spark, small_dir):
    from panelframe.plans.export import run_export_header_map

    got = {r.column_name: (r.day, r.slot, r.attempt, r.measure) for r in run_export_header_map(spark, small_dir).collect()}
    assert got["awr_dipi_mg_nach_score2"] == (0, 0, 1, "dipi_mg")
    assert got["h4_dipi_15_gabe"] == (0, 1, 2, "dipi_gabe")
    assert got["tag3_a_kuss_15"] == (3, 2, 2, "kuss")
    assert got["op_tag_trinkmenge_ml"] == (0, None, 1, "trinkmenge_ml")
    assert got["tag2_paractamol_mg"] == (2, None, 1, "paracetamol_mg")
    assert got["awr_novalgin_mg"] == (0, 0, 1, "metamizol_mg")
    assert got["novalgin_tag_1_mg"] == (1, None, 1, "metamizol_mg")
    assert "pseudonym" not in got and "novalgin_perioperativ_mg" not in got


def test_entity_features_agree_with_daily_tables(spark, small_dir):
    from panelframe.plans import export, features

    ingest = export.load_ingest(spark, small_dir)
    wide = features.entity_features(ingest, imputed=False)
    daily = features.daily_features(ingest)
    exposures = export.daily_exposures_from_panel(export.day_panel(ingest))
    assert wide.count() == ingest.count()
    for d in (0, 1, 2, 3):
        day = daily.where(F.col("day") == d).select("ID", *[F.col(f"kuss_{s}").alias(f"d_{s}") for s in ("min", "median", "max", "sum", "range")])
        cols = ["ID"] + [F.col(f"kuss_{s}_day_{d}").alias(f"d_{s}") for s in ("min", "median", "max", "sum", "range")]
        assert wide.select(*cols).exceptAll(day).count() == 0
        exp_day = exposures.where(F.col("day") == d).select("ID", F.col("Metamizol").alias("m"), F.col("PONV").alias("p"))
        assert wide.select("ID", F.col(f"Metamizol_day{d}").alias("m"), F.col(f"PONV_day{d}").alias("p")).exceptAll(exp_day).count() == 0
    imputed = features.entity_features(ingest, imputed=True)
    assert imputed.where(F.col("NR_Weight").isNull()).count() == 0
    assert imputed.where(F.col("Metamizol_sum").isNull()).count() == 0


def test_feature_selection_reads_every_feature_of_each_scale(spark, small_dir, monkeypatch):
    from panelframe.plans import relevance

    monkeypatch.setattr(relevance, "BORUTA_RUNS", 1)
    monkeypatch.setattr(relevance, "FOREST_TREES", 2)
    found = {}
    for r in relevance.run_boruta_feature_selection(spark, small_dir).collect():
        found.setdefault(r.scale, set()).add(r.predictor)
    kinds = {"kuss", "faces", "ppmd", "Dipi", "Metamizol", "Ibuprofen", "Paracetamol", "Infusion", "PONV", "NR"}
    assert {scale: {p.split("_")[0] for p in names} for scale, names in found.items()} == {"KUSS": kinds, "FACES": kinds}
    # Only the sums of the other scale have values: they are 0.
    assert "kuss_0_0" in found["KUSS"] - found["FACES"] and "faces_0_0" in found["FACES"] - found["KUSS"]
