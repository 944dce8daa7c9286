"""Model evaluation as aggregations: exact ROC area and curve, classification report, regression errors.

The ROC computations group customers by distinct score with their positive
and negative counts, then take running sums over the distinct scores with
:func:`shopsight.operators.ranking.running_sums`, so no single task ever holds
all scores.  The area is the Mann-Whitney statistic with ties counted half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.ranking import running_sums


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: positives, negatives and the exact area under the ROC curve (null if a class is empty)."""
    counts = _score_counts(scored, score, label)
    below = running_sums(counts, ["score"], ["neg"])
    # Twice the number of (positive, negative) pairs ordered correctly, ties counted once.
    pairs2 = F.col("pos").cast("decimal(38,0)") * (F.col("before_neg") * 2 + F.col("neg"))
    agg = below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(pairs2).alias("_pairs2"),
    )
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0
    return agg.select(
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_pairs2").cast("double") / denom,
        ).alias("auc"),
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t: the shares of positives and negatives scoring at least t."""
    counts = _score_counts(scored, score, label)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    above = running_sums(counts, ["score"], ["pos", "neg"], descending=True)
    # One-row totals table, broadcast to every task.
    out = above.crossJoin(F.broadcast(totals))
    return out.select(
        F.col("score").cast("double").alias("threshold"),
        F.try_divide((F.col("before_neg") + F.col("neg")).cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide((F.col("before_pos") + F.col("pos")).cast("double"), F.col("_P")).alias("tpr"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, accuracy, macro and weighted means.

    An empty ratio is 0.  The accuracy row holds the accuracy in ``f1``.
    """
    y, p = F.col(label), F.col(prediction)
    cm = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("a1"),
        F.count_if(y == 0).alias("a0"),
        F.count_if(p == 1).alias("p1"),
        F.count_if(p == 0).alias("p0"),
        F.count_if((y == 1) & (p == 1)).alias("t1"),
        F.count_if((y == 0) & (p == 0)).alias("t0"),
    )
    per = {}
    for c in ("0", "1"):
        prec = _ratio(F.col(f"t{c}"), F.col(f"p{c}"))
        rec = _ratio(F.col(f"t{c}"), F.col(f"a{c}"))
        f1 = _ratio(prec * 2 * rec, prec + rec)
        per[c] = (prec, rec, f1, F.col(f"a{c}"))
    n = F.col("n")

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(i):
        return _ratio(per["0"][i] * per["0"][3] + per["1"][i] * per["1"][3], n)

    rows = F.array(
        row("0", *per["0"]),
        row("1", *per["1"]),
        row("accuracy", F.lit(None), F.lit(None), _ratio(F.col("t0") + F.col("t1"), n), n),
        row("macro avg", *[(per["0"][i] + per["1"][i]) / 2 for i in range(3)], n),
        row("weighted avg", weighted(0), weighted(1), weighted(2), n),
    )
    return cm.select(F.explode(rows).alias("r")).select("r.*")


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, MAE, RMSE and R^2 (null when the actual values do not vary)."""
    err = F.col(actual) - F.col(predicted)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "rows",
        "mae",
        "rmse",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
