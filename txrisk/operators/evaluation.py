"""Model evaluation on scored rows, aggregated on Spark (nothing is collected).

Input: one row per (model, transaction) with ``label`` (1 = fraud) and a
score column. Curves and ranking metrics share one table of positives and
negatives per distinct score with running totals from the top score down.
Running totals are computed per score bucket (partitioned by model and
bucket) plus carried totals of the higher buckets, so no single task has to
walk all of a model's distinct scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL = "model_name"
SCORE_BUCKETS = 1 << 16
KNOWN_MODELS = ("logistic_regression", "random_forest", "gradient_boosted_trees")


def _div0(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _nulldiv(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def score_table(scored: DataFrame, score: str = "fraud_probability", group: str = MODEL,
                buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per (group, distinct score s): pos, neg, tp = positives with score >= s,
    fp = negatives with score >= s, and the group's P and N."""
    per = scored.groupBy(group, F.col(score).alias("s")).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("neg"))
    b = F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(-1)), F.lit(buckets)).cast("long")
    per = per.withColumn("_b", b)
    within = Window.partitionBy(group, "_b").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per = per.withColumns({"_tp": F.sum("pos").over(within), "_fp": F.sum("neg").over(within)})
    totals = per.groupBy(group, "_b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    higher = Window.partitionBy(group).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy(group)
    offsets = totals.select(
        group, "_b",
        F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("_on"),
        F.sum("bp").over(everything).alias("P"),
        F.sum("bn").over(everything).alias("N"))
    out = per.join(offsets, [group, "_b"], "inner")
    return out.select(group, "s", "pos", "neg",
                      (F.col("_tp") + F.col("_op")).cast("long").alias("tp"),
                      (F.col("_fp") + F.col("_on")).cast("long").alias("fp"),
                      F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N"))


def class_counts(scored: DataFrame, group: str = MODEL) -> DataFrame:
    return scored.groupBy(group).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("P"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("N"))


def roc_curve(table: DataFrame, group: str = MODEL) -> DataFrame:
    pts = table.select(group, F.col("s").alias("threshold"),
                       _nulldiv(F.col("fp"), F.col("N")).alias("fpr"),
                       _nulldiv(F.col("tp"), F.col("P")).alias("tpr"))
    start = table.select(group).distinct().select(
        group, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def pr_curve(table: DataFrame, group: str = MODEL) -> DataFrame:
    pts = table.select(group, F.col("s").alias("threshold"),
                       (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                       _nulldiv(F.col("tp"), F.col("P")).alias("recall"))
    end = table.select(group).distinct().select(
        group, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def roc_auc(table: DataFrame, group: str = MODEL) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    below = F.col("N") - F.col("fp")
    term = F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / F.lit(2.0))
    return table.groupBy(group).agg(
        F.sum(term).alias("_num"), F.first("P").alias("P"), F.first("N").alias("N")
    ).select(group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                           F.col("_num") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"))


def average_precision(table: DataFrame, group: str = MODEL) -> DataFrame:
    """Sum over distinct scores of (recall step) x precision; null when P = 0."""
    term = F.col("pos") / F.col("P") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return table.groupBy(group).agg(
        F.sum(F.when(F.col("P") > 0, term)).alias("average_precision"),
        F.first("P").alias("P")
    ).select(group, F.when(F.col("P") > 0, F.col("average_precision")).alias("average_precision"))


def confusion_matrix(scored: DataFrame, group: str = MODEL, flag: Column | None = None) -> DataFrame:
    """TN, FP, FN, TP; ``flag`` defaults to the model's own prediction (1.0)."""
    flag = flag if flag is not None else (F.col("prediction") == 1.0)
    pos = F.col("label") == 1
    return scored.groupBy(group).agg(
        F.count_if(~flag & ~pos).alias("tn"), F.count_if(flag & ~pos).alias("fp"),
        F.count_if(~flag & pos).alias("fn"), F.count_if(flag & pos).alias("tp"))


def classification_report(confusion: DataFrame, group: str = MODEL) -> DataFrame:
    """Per class precision, recall, F1, support; macro and weighted means;
    accuracy on every row. Zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def f1(p, r):
        return _div0(F.lit(2.0) * p * r, p + r)

    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    s0, s1 = tn + fp, tp + fn
    c = confusion.select(group, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                         s0.alias("s0"), s1.alias("s1"), total.alias("n"),
                         _div0(tp + tn, total).alias("accuracy"))
    c = c.withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    n = F.col("n")

    def wavg(a, b):
        return _div0(a * F.col("s0") + b * F.col("s1"), n)

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", wavg(F.col("p0"), F.col("p1")), wavg(F.col("r0"), F.col("r1")),
            wavg(F.col("f0"), F.col("f1")), n))
    return c.select(group, "accuracy", F.explode(rows).alias("r")).select(
        group, "r.row_name", "r.precision", "r.recall", "r.f1", "r.support", "accuracy")


def business_cost(confusion: DataFrame, cost_fn: int = 100, cost_fp: int = 1,
                  group: str = MODEL) -> DataFrame:
    return confusion.select(
        group,
        (F.lit(cost_fn) * F.col("fn") + F.lit(cost_fp) * F.col("fp")).cast("long").alias("cost"),
        F.col("tp").cast("long").alias("frauds_caught"),
        _nulldiv(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("catch_rate"))


def score_density(scored: DataFrame, bins: int = 50, score: str = "fraud_probability",
                  group: str = MODEL) -> DataFrame:
    """Density histogram per (group, label), each class over its own range."""
    x = scored.select(group, "label", F.col(score).alias("_x"))
    rng = x.groupBy(group, "label").agg(F.min("_x").alias("mn"), F.max("_x").alias("mx"),
                                         F.count(F.lit(1)).alias("n"))
    same = F.col("mn") == F.col("mx")
    rng = rng.select(group, "label", "n",
                     F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    raw = F.least(F.greatest(F.floor((F.col("_x") - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    b = F.when((raw > 1) & (F.col("_x") < F.col("lo") + (raw - 1) * F.col("w")), raw - 1).otherwise(raw)
    b = F.when((b < bins) & (F.col("_x") >= F.col("lo") + b * F.col("w")), b + 1).otherwise(b)
    # One row per (model, label) on the small side: broadcast.
    counts = (x.join(F.broadcast(rng), [group, "label"]).withColumn("bin", b.cast("int"))
              .groupBy(group, "label", "bin").agg(F.count(F.lit(1)).alias("tx_count")))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, [group, "label", "bin"], "left").withColumn(
        "tx_count", F.coalesce(F.col("tx_count"), F.lit(0)).cast("long"))
    return out.select(
        group, F.col("label").cast("int"), F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"), "tx_count",
        (F.col("tx_count") / (F.col("n") * F.col("w"))).alias("density"))


def threshold_sweep(scored: DataFrame, steps: int = 100, cost_fn: int = 100, cost_fp: int = 1,
                    score: str = "fraud_probability", group: str = MODEL) -> DataFrame:
    """Confusion counts and cost at thresholds i / (steps - 1); flag when score >= t.

    Each row is counted once in the grid cell of the highest threshold it
    reaches; running sums over the (steps)-row grid give the counts.
    """
    last = steps - 1
    s = F.col(score)
    i0 = F.least(F.greatest(F.floor(s * last), F.lit(-1)), F.lit(last))
    i1 = F.when((i0 < last) & ((i0 + 1) / F.lit(float(last)) <= s), i0 + 1).otherwise(i0)
    cell = F.when((i1 >= 0) & (i1 / F.lit(float(last)) > s), i1 - 1).otherwise(i1).cast("int")
    cells = scored.groupBy(group, cell.alias("i")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    grid = scored.select(group).distinct().withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(last))))
    g = grid.join(cells, [group, "i"], "left").fillna(0, ["pos", "neg"])
    tot = cells.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    at_or_above = Window.partitionBy(group).orderBy(F.col("i").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    g = g.join(tot, group).withColumns({"tp": F.sum("pos").over(at_or_above),
                                        "fp": F.sum("neg").over(at_or_above)})
    g = g.withColumns({"fn": F.col("P") - F.col("tp"), "tn": F.col("N") - F.col("fp")})
    return g.select(
        group, F.col("i").cast("int"), (F.col("i") / F.lit(float(last))).alias("threshold"),
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        (F.lit(cost_fn) * F.col("fn") + F.lit(cost_fp) * F.col("fp")).cast("long").alias("cost"))


def optimal_threshold(sweep: DataFrame, group: str = MODEL) -> DataFrame:
    """Cheapest threshold per group; the lowest threshold wins ties."""
    best = F.min(F.struct("cost", "threshold", "tp", "fp")).alias("b")
    return sweep.groupBy(group).agg(best).select(group, "b.threshold", "b.cost", "b.tp", "b.fp")


def model_priority(name: Column, known=KNOWN_MODELS) -> Column:
    expr = F.lit(len(known))
    for i, k in reversed(list(enumerate(known))):
        expr = F.when(name == k, F.lit(i)).otherwise(expr)
    return expr


def best_model(auc: DataFrame, group: str = MODEL) -> DataFrame:
    """The model with the highest ROC AUC; ties by the known model order, then name."""
    return auc.orderBy(F.col("roc_auc").desc_nulls_last(), model_priority(F.col(group)),
                       F.col(group)).limit(1)


def voting_ensemble(scores: DataFrame, models=KNOWN_MODELS) -> DataFrame:
    """Mean of the models' probabilities for transactions scored by all of them."""
    s = scores.filter(F.col(MODEL).isin(list(models)))
    agg = s.groupBy("transaction_id").agg(
        F.count_distinct(MODEL).alias("_m"), F.first("label").alias("label"),
        F.avg("fraud_probability").alias("ensemble_probability"))
    agg = agg.filter(F.col("_m") == len(models))
    return agg.select(
        "transaction_id", F.col("label").cast("int"), "ensemble_probability",
        F.when(F.col("ensemble_probability") > 0.5, 1.0).otherwise(0.0).alias("ensemble_prediction"))


def calibration_curve(scores: DataFrame, bins: int = 10, group: str = MODEL) -> DataFrame:
    """Mean score and observed fraud rate per score bin, with each model's calibration error."""
    # comparing with every border avoids rounding in score * bins
    at = sum((F.when(F.col("fraud_probability") >= b / bins, 1).otherwise(0) for b in range(1, bins)), F.lit(0))
    curve = scores.groupBy(group, at.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.avg("fraud_probability").alias("mean_probability"),
        F.avg((F.col("label") == 1).cast("int")).alias("fraud_rate"))
    per_model = Window.partitionBy(group)  # at most ``bins`` rows
    gap = F.col("tx_count") * F.abs(F.col("mean_probability") - F.col("fraud_rate"))
    return curve.withColumn("calibration_error", F.sum(gap).over(per_model) / F.sum("tx_count").over(per_model))


def model_ab_test(scores: DataFrame, cost_fn: int = 100, cost_fp: int = 1, z: float = 1.96) -> DataFrame:
    """Costs of every two models on the transactions both scored, and the winner if the difference is not chance."""
    cost = (F.when((F.col("label") == 1) & (F.col("prediction") == 0.0), cost_fn)
            .when((F.col("label") == 0) & (F.col("prediction") == 1.0), cost_fp).otherwise(0))
    costs = scores.select("transaction_id", F.col(MODEL).alias("model_a"), cost.alias("a"))
    pairs = costs.join(costs.withColumnsRenamed({"model_a": "model_b", "a": "b"}), "transaction_id").where("model_a < model_b")
    diff = F.col("a") - F.col("b")
    out = pairs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("a").alias("cost_a"), F.sum("b").alias("cost_b"),
        F.avg(diff).alias("mean_diff"), (F.stddev_samp(diff) / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
    clear = F.abs("mean_diff") > z * F.col("std_error")
    return out.withColumn("winner", F.when(clear, F.when(F.col("mean_diff") < 0, F.col("model_a")).otherwise(F.col("model_b"))))
