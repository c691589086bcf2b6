"""Classifier evaluation over (score, label) rows: loss, counts, curves and threshold tuning.

Curves need running counts over scores sorted from high to low. Instead of one
global window (a single task at scale), scores are first reduced to one row per
distinct value, then cut into fixed score ranges: running totals are taken
within each range (bounded by distinct scores in it) and across the ranges
(a fixed, small number of rows). The threshold sweep uses the same idea with
its 91 fixed thresholds, so no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.functions.frames import attach_row

EPS = 1e-15
SCORE_RANGES = 1024


def log_loss(scored: DataFrame, p="p", y="y") -> DataFrame:
    """Mean negative log likelihood with probabilities clipped to [1e-15, 1 - 1e-15]."""
    pc = F.least(F.greatest(F.col(p), F.lit(EPS)), F.lit(1 - EPS))
    yy = F.col(y).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg(-(yy * F.log(pc) + (1 - yy) * F.log(1 - pc))).alias("log_loss"),
    )


def confusion_counts(scored: DataFrame, threshold: float = config.DEFAULT_THRESHOLD,
                     p="p", y="y") -> DataFrame:
    pred = F.col(p) >= threshold
    won = F.col(y) == 1
    return scored.agg(
        F.count_if(pred & won).alias("tp"),
        F.count_if(pred & ~won).alias("fp"),
        F.count_if(~pred & won).alias("fn"),
        F.count_if(~pred & ~won).alias("tn"),
    )


def _f1(prec, rec):
    return F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)


def _ratio0(num, den):
    return F.coalesce(X.safe_divide(num, den), F.lit(0.0))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp

    def wavg(a, b):
        return _ratio0(a * s0 + b * s1, total)

    def row(label, prec, rec, f1, support):
        return F.struct(
            F.lit(label).alias("label"), prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio0(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), total),
    )
    return counts.select(F.inline(rows))


def score_counts(scored: DataFrame, p="p", y="y") -> DataFrame:
    """One row per distinct score with positives and negatives at it, and the running
    counts at or above it (``pos_ge``, ``neg_ge``) and strictly below (``neg_lt``)."""
    per_score = scored.groupBy(F.col(p).alias("score")).agg(
        F.count_if(F.col(y) == 1).alias("pos"),
        F.count_if(F.col(y) == 0).alias("neg"),
    )
    rng = F.least(F.greatest(F.floor(F.col("score") * SCORE_RANGES), F.lit(-1)), F.lit(SCORE_RANGES))
    per_score = per_score.withColumn("_r", rng.cast("int"))
    ranges = per_score.groupBy("_r").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    above = Window.orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "_r",
        F.coalesce(F.sum("_rp").over(above), F.lit(0)).alias("_pos_above"),
        F.coalesce(F.sum("_rn").over(above), F.lit(0)).alias("_neg_above"),
    )
    within = Window.partitionBy("_r").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    j = per_score.join(F.broadcast(ranges), "_r")
    out = j.select(
        "score", "pos", "neg",
        (F.col("_pos_above") + F.sum("pos").over(within)).alias("pos_ge"),
        (F.col("_neg_above") + F.sum("neg").over(within)).alias("neg_ge"),
    )
    totals = per_score.agg(F.sum("neg").alias("_N"))
    return attach_row(out, totals).select(
        "score", "pos", "neg", "pos_ge", "neg_ge", (F.col("_N") - F.col("neg_ge")).alias("neg_lt")
    )


def class_totals(scored: DataFrame, y="y") -> DataFrame:
    return scored.agg(F.count_if(F.col(y) == 1).alias("P"), F.count_if(F.col(y) == 0).alias("N"))


def roc_auc(scored: DataFrame, p="p", y="y") -> DataFrame:
    """Mann-Whitney AUC: share of (won, lost) pairs ranked correctly, ties counting half."""
    counts = score_counts(scored, p, y)
    pairs = counts.agg(F.sum(F.col("pos") * (F.col("neg_lt") + 0.5 * F.col("neg"))).alias("_good"))
    tot = class_totals(scored, y)
    return attach_row(tot, pairs).select(
        F.col("P").alias("positives"), F.col("N").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_good") / (F.col("P") * F.col("N")))
        .alias("auc"),
    )


def roc_curve(scored: DataFrame, p="p", y="y") -> DataFrame:
    counts = score_counts(scored, p, y)
    tot = class_totals(scored, y)
    return attach_row(counts, tot).select(
        "score",
        X.safe_divide("neg_ge", "N").alias("fpr"),
        X.safe_divide("pos_ge", "P").alias("tpr"),
    )


def pr_curve(scored: DataFrame, p="p", y="y") -> DataFrame:
    counts = score_counts(scored, p, y)
    tot = class_totals(scored, y)
    return attach_row(counts, tot).select(
        "score",
        X.safe_divide("pos_ge", F.col("pos_ge") + F.col("neg_ge")).alias("precision"),
        X.safe_divide("pos_ge", "P").alias("recall"),
        X.safe_divide("P", F.col("P") + F.col("N")).alias("base_rate"),
    )


def score_distribution(scored: DataFrame, p="p", y="y") -> DataFrame:
    return scored.groupBy(F.col(y).alias("is_won")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.min(p).alias("min_p"),
        F.median(p).alias("median_p"),
        F.avg(p).alias("mean_p"),
        F.max(p).alias("max_p"),
    )


def threshold_grid(spark, lo: int = 5, hi: int = 95) -> DataFrame:
    """Thresholds lo/100 .. hi/100 as exact two-place values."""
    return spark.range(lo, hi + 1).select(
        F.col("id").cast("int").alias("_k"), F.round(F.col("id") / 100.0, 2).alias("threshold")
    )


def threshold_sweep(scored: DataFrame, fn_cost: float = config.FN_COST, fp_cost: float = config.FP_COST,
                    p="p", y="y", lo: int = 5, hi: int = 95) -> DataFrame:
    """Precision, recall, F1 and cost at each grid threshold, predicting won when p >= t."""
    spark = scored.sparkSession
    s = F.col(p)
    k0 = F.floor(s * 100).cast("int")
    # Index of the largest grid value t = k/100 with s >= t, exact in doubles.
    k1 = F.when(s < k0 / 100.0, k0 - 1).otherwise(k0)
    k = F.when(s >= (k1 + 1) / 100.0, k1 + 1).otherwise(k1)
    bucket = F.least(k, F.lit(hi))
    per_k = (
        scored.where(s.isNotNull()).select(bucket.alias("_k"), F.col(y).alias("_y"))
        .where(F.col("_k") >= lo)
        .groupBy("_k").agg(F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
    )
    tot = class_totals(scored, y)
    grid = threshold_grid(spark, lo, hi).join(per_k, "_k", "left").na.fill(0, ["_pos", "_neg"])
    from_top = Window.orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = grid.select(
        "_k", "threshold",
        F.sum("_pos").over(from_top).alias("tp"),
        F.sum("_neg").over(from_top).alias("fp"),
    )
    g = attach_row(g, tot)
    prec = _ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio0(F.col("tp"), F.col("P"))
    return g.select(
        "threshold", F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("P") - F.col("tp")).cast("long").alias("fn"),
        prec.alias("precision"), rec.alias("recall"), _f1(prec, rec).alias("f1"),
        (fn_cost * (F.col("P") - F.col("tp")) + fp_cost * F.col("fp")).cast("double").alias("cost"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Best-F1 and least-cost thresholds, the lowest threshold winning ties."""
    agg = sweep.agg(
        F.min_by(F.struct("threshold", "f1"), F.struct((-F.col("f1")).alias("a"), F.col("threshold").alias("b")))
        .alias("bf"),
        F.min_by(F.struct("threshold", "cost"), F.struct(F.col("cost").alias("a"), F.col("threshold").alias("b")))
        .alias("bc"),
    )
    return agg.select(
        F.col("bf.threshold").alias("best_f1_threshold"), F.col("bf.f1").alias("best_f1"),
        F.col("bc.threshold").alias("min_cost_threshold"), F.col("bc.cost").alias("min_cost"),
        F.round(F.col("bc.threshold"), 4).alias("chosen_threshold"),
    )


def pick_examples(scored: DataFrame, won_target: float = 0.85, lost_target: float = 0.35,
                  p="p", y="y", id_col="opportunity_id") -> DataFrame:
    """The won deal scored nearest 0.85 and the lost deal nearest 0.35; ties to the smaller id."""
    def pick(label, target):
        part = scored.where(F.col(y) == label)
        return part.agg(
            F.min_by(F.struct(F.col(id_col).alias("opportunity_id"), F.col(p).alias("win_probability")),
                     F.struct(F.abs(F.col(p) - target).alias("d"), F.col(id_col).alias("i"))).alias("x"),
            F.count(F.lit(1)).alias("_n"),
        ).where(F.col("_n") > 0).select(
            F.lit("won" if label == 1 else "lost").alias("example"), "x.opportunity_id", "x.win_probability"
        )
    return pick(1, won_target).unionByName(pick(0, lost_target))


def class_weights(split: DataFrame) -> DataFrame:
    """Won rows weigh lost/won, lost rows 1, over the training split."""
    train = split.where(F.col("ml_split") == "train")
    counts = train.groupBy(F.col("target_is_won").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    tot = train.agg(
        F.count_if(F.col("target_is_won") == 1).alias("_won"),
        F.count_if(F.col("target_is_won") == 0).alias("_lost"),
    )
    return attach_row(counts, tot).select(
        F.col("label").cast("int").alias("label"), "rows",
        F.when(F.col("label") == 1, X.safe_divide("_lost", "_won")).otherwise(F.lit(1.0)).alias("weight"),
    )
