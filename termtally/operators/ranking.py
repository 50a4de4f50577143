"""One-vs-rest ranking metrics based on per-class score margins.

A document's margin for a class is its score for that class minus its highest score for any other class, rounded to
6 decimals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numeric import safe_divide
from termtally.functions.scores import margins
from termtally.operators.scoring import Scorer
from termtally.sources.scratch import materialize

_MARGIN_DECIMALS = 6


def margin_curves(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute one-vs-rest counts for each class (``label``), using each distinct ``margin`` as a threshold.

    ``pos`` and ``neg`` count the positive and negative documents at the margin, ``tp`` and ``fp`` count those at or
    above it, and ``n_pos`` and ``n_neg`` are the totals.

    Every class ranks every document, so a window partitioned by class would sort the whole table in one task. Instead,
    margins are bucketed into bands of width 1, each with at most a million distinct values. Cumulative sums are
    computed within each band, then offset by the totals of the higher bands.
    """
    true_slot = scorer.slot_of("label").alias("own")
    scored = materialize(
        scorer.score(docs).select(true_slot, margins("scores").alias("margins"))
    )
    is_positive = F.col("own") == F.col("slot")
    margin_rows = scored.select(
        "own", F.posexplode("margins").alias("slot", "exact")
    ).select(
        "slot",
        F.round("exact", _MARGIN_DECIMALS).alias("margin"),
        is_positive.alias("is_own"),
    )
    margin_rows = margin_rows.withColumn("band", F.floor("margin"))
    count_aggs = [
        F.count_if("is_own").alias("pos"),
        F.count_if(~F.col("is_own")).alias("neg"),
    ]

    class_window = Window.partitionBy("slot")
    higher_bands = class_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands = margin_rows.groupBy("slot", "band").agg(*count_aggs)
    bands = bands.select(
        "slot",
        "band",
        *(
            F.coalesce(F.sum(name).over(higher_bands), F.lit(0)).alias(f"{name}_above")
            for name in ("pos", "neg")
        ),
        *(F.sum(name).over(class_window).alias(f"n_{name}") for name in ("pos", "neg")),
    )

    band_window = (
        Window.partitionBy("slot", "band")
        .orderBy(F.desc("margin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    points = (
        margin_rows.groupBy("slot", "band", "margin")
        .agg(*count_aggs)
        .join(bands, ["slot", "band"])
    )
    return points.select(
        scorer.label_at("slot").alias("label"),
        "margin",
        "pos",
        "neg",
        (F.col("pos_above") + F.sum("pos").over(band_window)).alias("tp"),
        (F.col("neg_above") + F.sum("neg").over(band_window)).alias("fp"),
        "n_pos",
        "n_neg",
    )


def ranking_quality(curves: DataFrame) -> DataFrame:
    """Return ``label, n_pos, n_neg, auc, average_precision``. Tied margins get half credit in the ROC AUC."""
    pos = F.col("pos").cast("double")
    concordant_pairs = F.sum(pos * (F.col("n_neg") - F.col("fp") + F.col("neg") / 2))
    precision_sum = F.sum(pos * F.col("tp") / (F.col("tp") + F.col("fp")))
    return curves.groupBy("label", "n_pos", "n_neg").agg(
        safe_divide(
            concordant_pairs, F.col("n_pos").cast("double") * F.col("n_neg")
        ).alias("auc"),
        safe_divide(precision_sum, "n_pos").alias("average_precision"),
    )


def best_thresholds(curves: DataFrame) -> DataFrame:
    """Return ``label, threshold, tp, fp, fn, f1`` at each class's best F1. Ties go to the highest threshold."""
    points = curves.filter(F.col("n_pos") > 0).withColumn(
        "fn", F.col("n_pos") - F.col("tp")
    )
    f1 = 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))
    best = F.max(
        F.struct(f1.alias("f1"), F.col("margin").alias("threshold"), "tp", "fp", "fn")
    )
    return (
        points.groupBy("label")
        .agg(best.alias("best"))
        .select("label", "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1")
    )
