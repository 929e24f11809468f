"""Random-forest imputation and Boruta-style feature relevance on MLlib.

The trees of a forest are grown on blocks of rows in parallel, so every fit
scales with the rows; the driver only loops over columns, sweeps and runs and
keeps trees and small summaries.

* ``impute_forest`` fills gaps column by column, repeatedly (chained
  equations in the manner of missForest, Stekhoven and Buehlmann 2012),
  starting from column means.  The rows are written once: tasks fill their
  gaps anew with the forests grown so far.
  Observed cells never change; an imputed cell takes the observed value of a row
  with nearly the same prediction (predictive mean matching, Little 1988).
* ``boruta`` compares each predictor's importance with that of shuffled
  "shadow" copies of all predictors (Kursa and Rudnicki 2010), counting hits
  over runs and deciding by a Bonferroni-adjusted binomial test.  Importances
  are those of impurity (normalised to sum 1), not permutation Z-scores, and
  all shadows of a run share one row permutation within each block.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.operators.reshape import q
from panelframe.operators.trees import Tree, binned, grow_tree, matrix, predict
from panelframe.session import cut_lineage

#: Rows that one task sorts to find donors.
DONOR_ROWS = 200_000
#: Rows on which one task grows trees; a forest that predicts has no more blocks than trees.
BLOCK_ROWS = 10_000


def in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` written in ``blocks`` random partitions, in the same order in every run."""
    return cut_lineage(rows.withColumn("_dice", F.xxhash64(*map(q, rows.columns))).repartition(blocks, "_dice").sortWithinPartitions("_dice").drop("_dice"))


def match_donors(rows: DataFrame, settled: DataFrame, value: str, missing: str, prediction: str, key: str, n: int, seed: int) -> DataFrame:
    """``rows`` with the missing cells of ``value`` taken from donors: rows with an observed value and a close ``prediction``.

    A cell takes the value of the nearest donor below or above it.  Predictions are told apart by a
    tiny hashed amount first, so of many donors with the same one each is as likely.  The rows are
    sorted in ranges of about ``DONOR_ROWS``, each with donors of its own, so no task sorts the whole table.
    The ranges are taken from ``settled``, the same ``n`` rows in a table already written.
    """
    jitter = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    near = F.col(prediction) + jitter * (F.abs(F.col(prediction)) + 1) * 1e-9
    rows, pieces = rows.withColumn("_near", near), n // DONOR_ROWS + 1
    limits = []
    if pieces > 1:
        donors = settled.where(~F.col(missing)).select(near.alias("_near"))
        # Ranges begin at a donor; what lies below the first one belongs to its range.
        limits = sorted(set(donors.approxQuantile("_near", [i / pieces for i in range(pieces)], 0.1 / pieces)))[1:]
    rows = rows.withColumn("_range", sum(((F.col("_near") >= x).cast("int") for x in limits), F.lit(0)))
    donor = F.last(F.when(~F.col(missing), F.struct("_near", F.col(value).alias("value"))), ignorenulls=True)
    below = donor.over(Window.partitionBy("_range").orderBy("_near"))
    above = donor.over(Window.partitionBy("_range").orderBy(F.desc("_near")))
    distance = [F.abs(F.col(c)["_near"] - F.col("_near")) for c in ("_below", "_above")]
    nearest = F.when(distance[0] <= distance[1], F.col("_below")["value"]).otherwise(F.coalesce(F.col("_above")["value"], F.col("_below")["value"]))
    found = rows.withColumn("_below", below).withColumn("_above", above)
    return found.withColumn(value, F.when(F.col(missing), nearest).otherwise(F.col(value))).drop("_near", "_range", "_below", "_above")


#: A column, the columns that predict it, and its forest.
Model = tuple[int, list[int], list[Tree]]


def fill_gaps(x: np.ndarray, means: np.ndarray, models: Sequence[Model]) -> np.ndarray:
    """``x`` with its gaps filled by the means, then by each model in turn."""
    missing = np.isnan(x)
    x = np.where(missing, means, x)
    for column, others, forest in models:
        gaps = missing[:, column]
        x[gaps, column] = predict(forest, x[gaps][:, others])
    return x


def grow_forest(cols: Sequence[str], means: np.ndarray, models: Sequence[Model], column: int, others: list[int], trees: int, depth: int, seed: int):
    """Task function: trees that predict ``column`` where it is known, once gaps are filled by ``models``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, block = matrix(batches, cols), TaskContext.get().partitionId()
        known = ~np.isnan(data[:, column])
        if not known.any():
            return
        bins, limits = binned(fill_gaps(data, means, models)[known][:, others])
        dice = np.random.default_rng([seed, column, block])
        for number in range(trees):
            tree, _ = grow_tree(bins, limits, data[known, column], depth, dice)
            yield pa.RecordBatch.from_pydict({"block": [block], "number": [number]} | {k: [v] for k, v in zip(("feature", "cut", "value"), tree, strict=True)})

    return run


def sweep_change(cols: Sequence[str], means: np.ndarray, before: Sequence[Model], after: Sequence[Model]):
    """Task function: summed squares of what the models ``after`` change in the gaps filled by ``before``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix([batch], cols)
            yield pa.RecordBatch.from_pydict({"change": [float(np.nansum((fill_gaps(x, means, after) - fill_gaps(x, means, before)) ** 2))]})

    return run


def predicted_rows(cols: Sequence[str], means: np.ndarray, models: Sequence[Model], last: Sequence[Model]):
    """Task function: rows with their gaps filled by ``models`` and then ``last``, and the latter's predictions for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix([batch], cols)
            missing, x, out = np.isnan(x), fill_gaps(x, means, models), {}
            for column, others, forest in last:
                prediction = predict(forest, x[:, others])
                x[:, column] = np.where(missing[:, column], prediction, x[:, column])
                out |= {f"_miss{column}": pa.array(missing[:, column]), f"_pred{column}": pa.array(prediction)}
            filled = {c: pa.array(x[:, i], from_pandas=True) for i, c in enumerate(cols)}
            yield pa.RecordBatch.from_pydict({"_key": batch["_key"]} | filled | out)

    return run


def impute_forest(
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    trees: int = 100,
    max_iter: int = 10,
    depth: int = 8,
    seed: int = 42,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Fill every gap of the numeric ``cols`` from forests trained on the
    other columns; ``key`` identifies rows and is carried unchanged.

    Each filled value is an observed value of its column, so flags stay 0 or 1.
    Columns in ``exclude`` are filled but predict nothing; a column without any
    value stays empty."""
    names = list(cols)
    # Positional names, so any header (dots included) is safe.
    cols = [f"_c{i}" for i in range(len(names))]
    numbers = [q(n).cast("double") for n in names]
    base = cut_lineage(df.select(q(key).alias("_key"), *[F.when(~F.isnan(v), v).alias(c) for v, c in zip(numbers, cols)]))
    found = base.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols], *[F.count(c).alias(f"n{c}") for c in cols]).first()
    n, means = found["n"], np.array([np.nan if found[c] is None else found[c] for c in cols])
    blocks = min(trees, n // BLOCK_ROWS + 1)
    rows = in_blocks(base, blocks)
    filled = [i for i, c in enumerate(cols) if found[c] is not None]
    order = sorted([i for i in filled if found[f"n{cols[i]}"] < n], key=lambda i: n - found[f"n{cols[i]}"])
    sweeps: list[list[Model]] = []
    previous_change = None
    for sweep in range(max_iter if order else 0):
        before = [m for s in sweeps for m in s]
        models: list[Model] = []
        for i in order:
            others = [o for o in filled if o != i and names[o] not in exclude]
            forest: list[Tree] = [(np.array([-1]), np.array([np.inf]), means[[i]])]
            if others:
                task = grow_forest(cols, means, before + models, i, others, -(-trees // blocks), depth, seed + sweep)
                grown = rows.mapInArrow(task, "block long, number long, feature array<long>, cut array<double>, value array<double>").collect()
                forest = [tuple(map(np.array, t[2:])) for t in sorted(grown, key=lambda t: t[:2])]
            models.append((i, others, forest))
        # Stop when the imputed values stop getting closer (missForest's rule).
        change = rows.mapInArrow(sweep_change(cols, means, before, before + models), "change double").agg(F.sum("change")).first()[0]
        if previous_change is not None and change >= previous_change:
            break
        previous_change = change
        sweeps.append(models)
    earlier, last = [m for s in sweeps[:-1] for m in s], sweeps[-1] if sweeps else []
    kind = base.schema["_key"].dataType.simpleString()
    schema = ", ".join([f"_key {kind}", *[f"{c} double" for c in cols], *[f"_miss{i} boolean, _pred{i} double" for i, *_ in last]])
    current = cut_lineage(rows.mapInArrow(predicted_rows(cols, means, earlier, last), schema))
    matched = current
    for i, *_ in last:
        matched = match_donors(matched, current, cols[i], f"_miss{i}", f"_pred{i}", "_key", n, seed + i)
    return matched.select(F.col("_key").alias(key), *[F.col(c).alias(n) for c, n in zip(cols, names)])


def _binom_tail_ge(k: int, n: int) -> float:
    """P(X >= k) for X ~ Binomial(n, 1/2)."""
    return sum(math.comb(n, i) for i in range(k, n + 1)) / 2.0**n


def shadow_importances(predictors: Sequence[str], runs: range, trees: int, depth: int, seed: int):
    """Task function: importance of each predictor, then of its shadow, summed over ``trees`` trees for each of ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, block = matrix(batches, ["_y", *predictors]), TaskContext.get().partitionId()
        if not len(data):
            return
        y, (bins, limits) = data[:, 0], binned(data[:, 1:])
        for number in runs:
            dice = np.random.default_rng([seed, number, block])
            both, total = np.hstack([bins, bins[dice.permutation(len(y))]]), np.zeros(2 * len(predictors))
            for _ in range(trees):
                _, gains = grow_tree(both, np.vstack([limits, limits]), y, depth, dice)
                total += gains / (gains.sum() or 1)
            yield pa.RecordBatch.from_pydict({"run": np.full(len(total), number), "at": np.arange(len(total)), "importance": total})

    return run


def runs_to_decision(hits: int, runs: int, level: float) -> int:
    """The fewest further runs after which a predictor with so many hits can be decided."""
    more = 1
    while min(_binom_tail_ge(hits + more, runs + more), _binom_tail_ge(runs - hits + more, runs + more)) >= level:
        more += 1
    return more


def boruta(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    key: str,
    max_runs: int = 20,
    p_value: float | None = None,
    trees: int = 50,
    depth: int = 6,
    seed: int = 111,
) -> DataFrame:
    """Per predictor: mean, median, min and max importance over runs, the
    share of runs it beat the best shadow (``norm_hits``) and a decision
    (Confirmed, Tentative or Rejected).  Runs go on until every predictor is
    decided, ``max_runs`` at most; rejected predictors take no further part.
    Runs after which nothing can be decided yet share one pass over the rows.
    Rows need a non-null target; gaps in predictors are treated as missing by
    the forest, which has at least ``trees`` trees and one for each block of rows."""
    predictors = [p for p in predictors if p != target]
    names = {p: f"_x{i}" for i, p in enumerate(predictors)}
    rows = df.where(q(target).isNotNull()).select(q(key).alias("_key"), q(target).cast("double").alias("_y"), *[q(p).cast("double").alias(x) for p, x in names.items()])
    n = rows.count()
    blocks = n // BLOCK_ROWS + 1
    rows = in_blocks(rows, blocks).drop("_key")
    if p_value is None:
        p_value = min(1.0 / max(len(predictors) * max(n, 1), 1), 0.01)
    adjusted = p_value / max(len(predictors), 1)
    importances: dict[str, list[float]] = {p: [] for p in predictors}
    hits = {p: 0 for p in predictors}
    decisions = {p: "Tentative" for p in predictors}
    done = 0
    while n and done < max_runs and "Tentative" in decisions.values():
        active = [p for p in predictors if decisions[p] != "Rejected"]
        pending = min(runs_to_decision(hits[p], done, adjusted) for p in active if decisions[p] == "Tentative")
        runs = range(done, min(done + pending, max_runs))
        task = shadow_importances([names[p] for p in active], runs, -(-trees // blocks), depth, seed)
        found = rows.select("_y", *[names[p] for p in active]).mapInArrow(task, "run long, at long, importance double")
        # Sums of fractions depend on their order in the last digits.
        found = found.groupBy("run", "at").agg(F.round(F.sum("importance"), 9).alias("importance")).orderBy("run", "at").toPandas()
        for imp in found["importance"].to_numpy().reshape(len(runs), -1):
            imp = imp / (imp.sum() or 1)
            best_shadow = max(imp[len(active):])
            for p, value in zip(active, imp):
                importances[p].append(float(value))
                hits[p] += int(value > best_shadow)
        done = runs.stop
        for p in active:
            if _binom_tail_ge(hits[p], done) < adjusted:
                decisions[p] = "Confirmed"
            elif _binom_tail_ge(done - hits[p], done) < adjusted:
                decisions[p] = "Rejected"
    out = []
    for p in predictors:
        vals = importances[p]
        summary = (sum(vals) / len(vals), statistics.median(vals), min(vals), max(vals), hits[p] / len(vals)) if vals else (None,) * 5
        out.append((target, p, *summary, decisions[p]))
    schema = "target string, predictor string, mean_imp double, median_imp double, min_imp double, max_imp double, norm_hits double, decision string"
    return df.sparkSession.createDataFrame(out, schema)


def relevance_scores(stats: DataFrame) -> DataFrame:
    """Score per (target, predictor): 0 if rejected, else median importance
    times hit rate; min-max scaled within each target, so the best predictor scores 1."""
    raw = F.when(F.col("decision") == "Rejected", F.lit(0.0)).otherwise(F.col("median_imp") * F.col("norm_hits"))
    per_target = Window.partitionBy("target")
    scored = stats.withColumn("_s", raw)
    lo, hi = F.min("_s").over(per_target), F.max("_s").over(per_target)
    scaled = F.try_divide(F.col("_s") - lo, hi - lo)
    return scored.select("target", "predictor", scaled.alias("score"))
