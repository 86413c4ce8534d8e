"""Comparison of models on the rows that both have scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoframe.operators.prefix import prefix_sums
from glucoframe.operators.sizing import materialize

PAIR = ["run_a", "run_b"]


def run_pairs(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Pairs of runs that share a ``key``: structs a and b of run_id and ``columns``, a.run_id < b.run_id.

    ``rows`` holds each run and key once. Runs are paired within each key, whose rows are as few as
    the runs, so no table is joined with itself.
    """
    runs = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("run_id", *columns))).alias("runs"))
    later = F.transform("runs", lambda a, i: F.transform(
        F.slice("runs", i + 2, F.size("runs")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return runs.select(F.explode(F.flatten(later)).alias("pair")).select("pair.*")


def shared_scores(scored: DataFrame, key: str) -> DataFrame:
    """How many rows two runs share, by label and both scores: run_a, run_b, label, score_a, score_b, n.

    ``scored`` holds run_id, the row's ``key``, label (0 or 1) and raw_score. A key that one run scored
    several times is left out of it.
    """
    once = scored.groupBy("run_id", key).agg(F.count("*").alias("n"), F.max("label").alias("label"), F.max("raw_score").alias("score"))
    pairs = run_pairs(once.where("n = 1"), key, "label", "score").where("a.label = b.label")
    return pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"), "a.label",
                         F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b")).agg(F.count("*").alias("n"))


def auc_differences(scored: DataFrame, key: str, critical: float = 1.96) -> DataFrame:
    """Whether the ROC AUCs of two runs differ by more than chance on the rows both have scored.

    Each row is placed among the shared rows of the other label: the share of them that its run
    ranks on the right side of it, ties counting half. The mean place of label-1 rows is the AUC,
    and the spread of the differences between a row's two places gives the standard error of the
    difference of AUCs. Places are kept as whole numbers of half rows, so equal ones are exactly equal.

    One row per pair of runs that share at least two rows of each label: run_a < run_b, positives,
    negatives, auc_a, auc_b, standard_error, z and differs, both NULL where the standard error is 0.
    """
    pairs = materialize(shared_scores(scored, key))
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])).alias("s")
    counts = pairs.select(*PAIR, "label", "n", sides).groupBy(*PAIR, "s.side", "s.score").agg(
        *[F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for label, name in ((1, "pos"), (0, "neg"))])
    below = prefix_sums(counts, [*PAIR, "side"], "score", ["pos", "neg"])
    for s in "ab":
        # Twice the number of rows of the other label with a lower score, ties counting half.
        places = below.where(F.col("side") == s).select(
            *PAIR, F.col("score").alias(f"score_{s}"), (2 * F.col("neg_below") + F.col("neg")).alias(f"negatives_{s}"),
            (2 * F.col("pos_below") + F.col("pos")).alias(f"positives_{s}"))
        pairs = pairs.join(places, [*PAIR, f"score_{s}"])

    positive, n = F.col("label") == 1, F.col("n")
    moments = []
    for label, other in ((1, "negatives"), (0, "positives")):
        d = F.when(F.col("label") == label, (F.col(f"{other}_a") - F.col(f"{other}_b")).cast("double"))
        moments += [F.sum(F.when(F.col("label") == label, n)).alias(f"n{label}"), F.sum(n * d).alias(f"sum{label}"),
                    F.sum(n * d * d).alias(f"squares{label}"), (F.min(d) == F.max(d)).alias(f"constant{label}")]
    halves = [F.sum(F.when(positive, n * F.col(f"negatives_{s}"))).alias(f"halves_{s}") for s in "ab"]
    found = pairs.groupBy(*PAIR).agg(*moments, *halves).where("n1 >= 2 and n0 >= 2")

    def variance_of_mean(label: int, other: int) -> Column:
        n, total, squares = (F.col(f"{c}{label}") for c in ("n", "sum", "squares"))
        variance = F.when(F.col(f"constant{label}"), 0.0).otherwise((squares - total * total / n) / (n - 1))
        return variance / F.pow(2.0 * F.col(f"n{other}"), 2) / n
    found = found.select(
        *PAIR, F.col("n1").alias("positives"), F.col("n0").alias("negatives"),
        *[(F.col(f"halves_{s}") / (2.0 * F.col("n0") * F.col("n1"))).alias(f"auc_{s}") for s in "ab"],
        F.sqrt(variance_of_mean(1, 0) + variance_of_mean(0, 1)).alias("standard_error"))
    z = F.try_divide(F.col("auc_a") - F.col("auc_b"), F.col("standard_error"))
    return found.withColumn("z", z).withColumn("differs", F.abs("z") > critical)
