"""Model validation and hyperparameter tuning.

Counts can be added and subtracted, so all models in an experiment come from one scan of the training texts. They are
scored together and identified by a ``version`` column. Inputs are labelled document tables with a ``doc_id``.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.times import utc_month, year_month
from termtally.operators.counting import count_documents, count_by_part
from termtally.operators.documents import term_frequencies
from termtally.operators.evaluation import accuracy, class_metrics, confusion_counts
from termtally.operators.history import build_count_history, point_in_time_scorer
from termtally.operators.model import CountModel
from termtally.operators.scoring import (
    TERM_FREQUENCY,
    Scorer,
    add_one_scorer,
    scorer_for,
)
from termtally.operators.weights import WeightTable, class_weight_at
from termtally.sources.scratch import materialize
from termtally.sources.tables import create_literal_df


def _explode_literals(values: Sequence[float], name: str) -> Column:
    return F.explode(F.lit(list(values))).alias(name)


def _fold_scorer(counts: DataFrame, n_folds: int) -> Scorer:
    """Build a scorer from per-fold counts, where ``version`` i is trained on every fold except fold i."""
    fold_counts = [F.col("by_part")[i] for i in range(n_folds)]

    def count_out_of_fold(df: DataFrame) -> DataFrame:
        folds = df.select("*", F.posexplode("by_part").alias("version", "n_in_fold"))
        return folds.withColumn("n", sum(fold_counts) - F.col("n_in_fold")).filter(
            F.col("n") > 0
        )

    # A fold only needs weights for the terms it contains. This prunes most rows, since most terms occur in few folds.
    term_in_fold = F.array(
        *(F.max(n).over(Window.partitionBy("term")) > 0 for n in fold_counts)
    )
    train_counts = count_out_of_fold(
        counts.filter(F.col("term").isNotNull()).withColumn("held", term_in_fold)
    )
    return add_one_scorer(
        train_counts.filter(F.get("held", "version")),
        CountModel(count_out_of_fold(counts)).classes,
    )


def cross_validate(docs: DataFrame, n_folds: int) -> DataFrame:
    """Run k-fold cross-validation and return ``fold, n_test, n_correct, accuracy, macro_f1``."""
    fold = F.pmod("doc_id", F.lit(n_folds)).cast("int")
    scorer = _fold_scorer(materialize(count_by_part(docs, fold, n_folds)), n_folds)
    predictions = scorer.predict(docs.withColumn("version", fold))
    n_test = F.sum(F.col("tp") + F.col("fn"))
    n_correct = F.sum("tp")
    return (
        class_metrics(confusion_counts(predictions, ["version"]))
        .groupBy(F.col("version").alias("fold"))
        .agg(
            n_test.alias("n_test"),
            n_correct.alias("n_correct"),
            (n_correct / n_test).alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
        )
    )


def leave_one_out(docs: DataFrame, model: CountModel) -> DataFrame:
    """Run leave-one-out cross-validation on the documents that ``model`` was trained on.

    Returns ``doc_id, label, predicted, log_score, disagrees``. Holding out a document only changes the likelihoods of
    its true class, so that class's score is recomputed with the document's counts subtracted.
    """
    classes = model.classes
    scorer = replace(
        scorer_for(model), features=term_frequencies, amount=TERM_FREQUENCY
    )
    remaining_count = F.rint(F.expm1(class_weight_at(F.col("own")))) - F.col("tf")
    loo_totals = {
        "own_weight": F.coalesce(F.col("tf") * F.log1p(remaining_count), F.lit(0.0)),
        "length": F.col("amount"),
        "n_unique": F.when(remaining_count == 0, 1).otherwise(0),
    }
    sums = scorer.evidence(
        docs.select("doc_id", "label", scorer.slot_of("label").alias("own"), "tokens"),
        loo_totals,
    )

    n_docs = classes.vector(lambda c: c.n_docs)
    remaining_tokens = F.get(classes.vector(lambda c: c.n_tokens), "own") - F.col(
        "length"
    )
    remaining_terms = F.get(classes.vector(lambda c: c.vocab_size), "own") - F.col(
        "n_unique"
    )
    loo_evidence = F.col("own_weight") - F.col("length") * F.log(
        remaining_tokens + remaining_terms
    )
    remaining_docs = max(sum(c.n_docs for c in classes.stats) - 1, 1)

    def compute_score(evidence: Column, slot: Column) -> Column:
        true_class_score = F.when(
            remaining_tokens > 0,
            F.log((n_docs[slot] - 1) / remaining_docs) + loo_evidence,
        )
        return F.when(slot == F.col("own"), true_class_score).otherwise(
            F.log(n_docs[slot] / remaining_docs) + evidence
        )

    scored = scorer.with_winner(
        sums.select(
            "doc_id", "label", F.transform("evidence", compute_score).alias("scores")
        )
    )
    predictions = scored.drop("scores").filter(F.col("predicted").isNotNull())
    return predictions.withColumn("disagrees", F.col("predicted") != F.col("label"))


def monthly_backtest(docs: DataFrame) -> DataFrame:
    """Evaluate each month of ``written_at`` with a model trained on all earlier months.

    Returns ``year_month, n_train, n_test, n_correct, accuracy``.
    """
    dated = docs.filter(F.col("written_at").isNotNull())
    dated = dated.select(
        "doc_id", "label", utc_month("written_at").alias("version"), "tokens"
    )
    monthly_counts = materialize(count_documents(dated, by=["version"]))
    deltas = monthly_counts.select(
        F.add_months("version", 1).alias("since"), "label", "term", "n"
    )
    history = materialize(build_count_history(deltas.drop("since").limit(0), deltas))
    scorer = point_in_time_scorer(
        history, monthly_counts.select("version", "term").distinct()
    )
    metrics = accuracy(scorer.predict(dated), ["version"]).filter(
        scorer.classes.total(lambda c: c.vocab_size) > 0
    )
    n_train = scorer.classes.total(lambda c: c.n_docs)
    return metrics.select(
        year_month("version").alias("year_month"),
        n_train.alias("n_train"),
        "n_test",
        "n_correct",
        "accuracy",
    )


def learning_curve(
    train: DataFrame, test: DataFrame, n_parts: int, sizes: Sequence[int]
) -> DataFrame:
    """Split ``train`` into ``n_parts`` equal parts and evaluate a model trained on the first k for each k in ``sizes``.

    Returns ``parts, n_train, n_test, n_correct, accuracy``.
    """
    sizes = sorted(sizes)
    size_bucket = sum(
        (F.pmod("doc_id", F.lit(n_parts)) >= size).cast("int") for size in sizes
    )
    counts = materialize(count_by_part(train, size_bucket, len(sizes)))
    running_totals = accumulate(F.col("by_part")[i] for i in range(len(sizes)))
    by_size = F.explode(
        F.map_from_arrays(F.lit(sizes), F.array(*running_totals))
    ).alias("version", "n")
    models = CountModel(counts.select("label", "term", by_size).filter(F.col("n") > 0))
    predictions = scorer_for(models).predict(
        test.select("*", _explode_literals(sizes, "version"))
    )
    n_train = models.classes.total(lambda c: c.n_docs)
    return accuracy(
        predictions,
        ["version"],
        create_literal_df(test.sparkSession, _explode_literals(sizes, "version")),
    ).select(
        F.col("version").alias("parts"),
        n_train.alias("n_train"),
        "n_test",
        "n_correct",
        "accuracy",
    )


def pruning_curve(
    model: CountModel, test: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Return ``min_count, model_rows, n_test, n_correct, accuracy`` after pruning term counts below each minimum.

    All pruned models reuse the full model's weights and ignore those below their cutoff during aggregation.
    """
    versions = _explode_literals(min_counts, "version")
    is_retained = F.col("term").isNull() | (F.col("n") >= F.col("version"))
    classes = CountModel(model.counts.select("*", versions).filter(is_retained)).classes
    cutoffs = (
        F.struct(F.lit(n).alias("version"), F.log1p(F.lit(n)).alias("cutoff"))
        for n in min_counts
    )
    scorer = add_one_scorer(model.term_counts, classes)
    scorer = replace(
        scorer,
        weight="if({w} >= cutoff, {w}, 0d)",
        settings=F.inline(F.array(*cutoffs)),
    )
    predictions = scorer.predict(test)
    model_rows = classes.total(lambda c: c.vocab_size)
    return accuracy(
        predictions, ["version"], create_literal_df(test.sparkSession, versions)
    ).select(
        F.col("version").alias("min_count"),
        model_rows.alias("model_rows"),
        "n_test",
        "n_correct",
        "accuracy",
    )


def smoothing_grid(
    model: CountModel, test: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Run a grid search over additive smoothing, with the likelihoods (n + alpha) / (N + alpha * V).

    Returns ``alpha, vocabulary, n_test, n_correct, accuracy``.

    V is the size of either the ``class`` or the ``global`` vocabulary. That choice only affects the per-token penalty,
    so both options reuse the same sums, and all values of alpha share one table of raw counts.
    """
    classes = model.classes
    alpha_col = _explode_literals([float(alpha) for alpha in alphas], "alpha")
    scorer = Scorer(
        classes,
        WeightTable.from_cells(model.term_counts, classes, F.col("n")),
        slope=lambda c: 0.0,
        features=term_frequencies,
        amount=TERM_FREQUENCY,
        weight="if({w} > 0, ln(1 + {w} / alpha), 0d)",
        settings=alpha_col,
    )
    partial_scores = scorer.score(test.withColumn("length", F.size("tokens")))
    vocabulary_col = F.explode(F.lit(["class", "global"])).alias("vocabulary")
    n_tokens = classes.vector(lambda c: c.n_tokens)
    class_vocab_sizes = classes.vector(lambda c: c.vocab_size)

    def compute_score(total: Column, slot: Column) -> Column:
        vocab_size = F.when(
            F.col("vocabulary") == "class", class_vocab_sizes[slot]
        ).otherwise(model.vocabulary_size)
        return total - F.col("length") * F.log(
            n_tokens[slot] / F.col("alpha") + vocab_size
        )

    scored = partial_scores.select("*", vocabulary_col).withColumn(
        "scores", F.transform("scores", compute_score)
    )
    grid = create_literal_df(test.sparkSession, alpha_col, vocabulary_col)
    return accuracy(scorer.with_winner(scored), grid.columns, grid)
