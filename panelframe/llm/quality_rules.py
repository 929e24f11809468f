"""Quality rules: text statistics, a base rule, and an ordered list of learned conditions.

The decision list is learned by sequential covering.  A rule grows by one
threshold condition at a time, then loses the conditions that a separate part of
the labelled rows does not support; the rows it covers are set aside and the
next rule is learned from the rest.  The list becomes one CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import WORD, settle
from panelframe.session import read_table

#: Words per window when counting repeated words.
REPEAT_WINDOW = 5

#: What the conditions may look at: shares that do not depend on a text's length, and its length.
MEASURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
}

#: Thresholds tried per measure, conditions per rule, rules per list.
THRESHOLDS, MOST_CONDITIONS, MOST_RULES = 24, 3, 8
#: A rule must be right for this share of the labelled rows it covers, and cover this share of the bad ones.
PRECISION, COVERAGE = 0.95, 0.01


@dataclass(frozen=True)
class Condition:
    """``measure`` above (or else at most) ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.expr(MEASURES[self.measure]) > self.threshold if self.above else F.expr(MEASURES[self.measure]) <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


def text_statistics(docs: DataFrame, window: int = REPEAT_WINDOW) -> DataFrame:
    """Word, symbol and repetition counts of every text of ``docs`` (doc_id, text); null counts as empty.

    Repeated words are those in windows of ``window`` words that the text has
    twice or more, the first one included.  Sorting the windows by hash brings
    equal ones together; each start of a repeated window then covers the words
    up to the next start, ``window`` at most.
    """
    text = F.coalesce("text", F.lit(""))
    length = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    same_before = lambda x, k: F.get("placed", k - 1)["hash"].eqNullSafe(x["hash"])
    same_after = lambda x, k: F.get("placed", k + 1)["hash"].eqNullSafe(x["hash"])
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            length("[^#*$%&|<>]+").alias("n_symbols"),
            length("[^A-Z]+").alias("n_upper"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
        )
        .withColumn(
            "windows",
            F.when(F.col("n_words") >= window, F.transform(F.sequence(F.lit(1), F.size("words") - (window - 1)), lambda i: F.xxhash64(F.slice("words", i, window)))),
        )
        .drop("words")
        .withColumn(
            "placed",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ),
        )
        .drop("windows")
        .withColumn("again", F.transform("placed", lambda x, k: F.when(same_before(x, k) | same_after(x, k), x["at"])))
        .drop("placed")
        .withColumn("again", F.array_sort(F.filter("again", lambda at: at.isNotNull())))
        .withColumn("covered", F.transform("again", lambda at, k: F.least(F.lit(window), F.coalesce(F.get("again", k + 1) - at, F.lit(window)))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate("covered", F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)))
        .drop("again", "covered")
    )


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def all_of(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Information that a condition adds about the bad rows it keeps."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before))) if bad else 0.0


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the largest gain until no good row is covered or nothing is gained.

    Each step is one grouped count of the remaining rows by measure and interval
    between thresholds; only those counts reach the driver.
    """
    interval = lambda m: F.size(F.filter(F.array(*[F.lit(t) for t in thresholds[m]]), lambda t: t < F.expr(MEASURES[m])))
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), interval(m).alias("interval")) for m in thresholds]))
    conditions: list[Condition] = []
    while len(conditions) < MOST_CONDITIONS:
        counts = rows.filter(all_of(conditions)).select("bad", cells.alias("cell")).groupBy("cell.measure", "cell.interval").agg(F.sum("bad"), F.count("*")).collect()
        table = {(m, i): (bad, n - bad) for m, i, bad, n in counts}
        best, choice, pure = 1e-9, None, True
        for m, edges in thresholds.items():
            cell = [table.get((m, i), (0, 0)) for i in range(len(edges) + 1)]
            bad_all, good_all = sum(b for b, _ in cell), sum(g for _, g in cell)
            pure = not good_all or not bad_all
            if pure:
                break
            bad = good = 0
            for i, edge in enumerate(edges):
                bad, good = bad + cell[i][0], good + cell[i][1]
                for above, b, g in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                    if (gain := _gain(b, g, bad_all, good_all)) > best:
                        best, choice = gain, Condition(m, above, edge)
        if pure or choice is None:
            break
        conditions.append(choice)
    return conditions


def _prune(rows: DataFrame, conditions: list[Condition]) -> tuple[list[Condition], float, int]:
    """Drop last conditions while that improves the rule on ``rows``; returns its precision and bad rows there."""
    sums = []
    for n in range(1, len(conditions) + 1):
        hit = all_of(conditions[:n]).cast("int")
        sums += [F.sum(hit * F.col("bad")), F.sum(hit)]
    found = [x or 0 for x in rows.agg(*sums).first()]
    worth = [((2 * found[2 * i] - found[2 * i + 1]) / max(found[2 * i + 1], 1), -i) for i in range(len(conditions))]
    n = -max(worth)[1]
    return conditions[: n + 1], found[2 * n] / max(found[2 * n + 1], 1), found[2 * n]


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """A decision list for the bad rows of ``labelled`` (doc_id, bad 0/1, the text statistics).

    Two thirds of the rows grow the rules, the others prune and accept them.
    Rows without a label or without bad examples give an empty list.
    """
    rows = settle(labelled.filter("bad is not null").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3))), "labelled-statistics")
    shares = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    # Bad and good rows both suggest thresholds, or those of the rarer kind would be coarse.
    suggested = rows.groupBy("bad").agg(*[F.percentile_approx(F.expr(v), shares, 1000).alias(m) for m, v in MEASURES.items()]).collect()
    thresholds = {m: sorted({float(t) for row in suggested for t in row[m] or []}) for m in MEASURES}
    total = rows.filter("part = 0").agg(F.sum("bad")).first()[0] or 0
    rules: list[list[Condition]] = []
    rest = rows
    while total and len(rules) < MOST_RULES:
        conditions = _grow(rest.filter("part > 0"), thresholds)
        if not conditions:
            break
        conditions, precision, found = _prune(rest.filter("part = 0"), conditions)
        if precision < PRECISION or found < COVERAGE * total:
            break
        rules.append(conditions)
        rest = rest.filter(~all_of(conditions))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The first rule that a row meets, as text; null if it meets none."""
    out = F.lit(None).cast("string")
    for conditions in reversed(rules):
        out = F.when(all_of(conditions), " and ".join(map(str, conditions))).otherwise(out)
    return out


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rule and the learned rules, with the counts behind it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and failed_rule (null if no learned rule applies).
    """
    stats = settle(text_statistics(read_table(spark, data_dir, "documents")), "text-statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).cast("int").alias("bad"))
    rules = learn_rules(stats.filter(~base_failed()).join(labels, "doc_id"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & verdict(rules).isNull()).alias("kept"), verdict(rules).alias("failed_rule"),
    )
