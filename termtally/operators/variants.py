"""Naive Bayes variants. Each trains on a ``(label, text)`` DataFrame and returns a classifier."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators.class_parts import partition_by_class
from termtally.operators.classes import ClassStats, collect_per_class
from termtally.operators.counting import (
    add_counts,
    class_doc_counts,
    class_term_counts,
    count_documents,
    count_table,
)
from termtally.operators.documents import (
    filter_labelled,
    occurrences,
    term_frequencies,
    explode_terms_and_flagged_bigrams,
    explode_terms_and_bigrams,
    tokenize,
)
from termtally.operators.model import CountModel
from termtally.operators.scoring import KNOWN_TERMS, Scorer, scorer_for
from termtally.operators.weights import WeightTable
from termtally.sources.scratch import materialize


def _sum_across_classes(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("term"))


def _distinct_tokens(docs: DataFrame) -> DataFrame:
    return docs.withColumn("tokens", F.array_distinct("tokens"))


def presence_model(texts: DataFrame) -> CountModel:
    """Fit a model on document frequencies instead of term frequencies."""
    return CountModel(
        materialize(
            count_documents(_distinct_tokens(tokenize(filter_labelled(texts), "label")))
        )
    )


def global_vocabulary_scorer(texts: DataFrame) -> Scorer:
    """Train with add-one smoothing over the global vocabulary. Ignore unknown terms, which favour small classes."""
    model = CountModel.fit(texts)
    return replace(
        scorer_for(model),
        slope=lambda c: -math.log(c.n_tokens + model.vocabulary_size),
        amount=KNOWN_TERMS,
    )


def complement_scorer(texts: DataFrame) -> Scorer:
    """Train Complement Naive Bayes (Rennie et al., 2003), without class priors.

    A class scores higher the worse a document fits all other classes combined. If a class lacks a term, its complement
    count is the term's total. That baseline is shared by all classes, and the weights store only the offsets from it,
    so they stay as sparse as the counts.
    """
    model = CountModel.fit(texts)
    total_tokens = sum(c.n_tokens for c in model.classes.stats)
    term_counts = model.term_counts.withColumn("total", _sum_across_classes("n"))
    term_counts = term_counts.withColumn("log_total", F.log1p("total"))
    weight = F.col("log_total") - F.log1p(F.col("total") - F.col("n"))
    return Scorer(
        model.classes,
        WeightTable.from_cells(
            term_counts, model.classes, weight, attributes=["log_total"]
        ),
        intercept=lambda c: 0.0,
        slope=lambda c: math.log(total_tokens - c.n_tokens + model.vocabulary_size),
        amount=KNOWN_TERMS,
        shared="coalesce(-log_total, 0d)",
    )


def bernoulli_scorer(texts: DataFrame, alpha: float) -> Scorer:
    """Train Bernoulli Naive Bayes, which scores term presence and absence with p = (d + alpha) / (D + 2 alpha).

    The intercept is the score of a document with every term absent. Each term present then adds its log odds,
    so scoring only needs the document's own terms rather than the full vocabulary.
    """
    model = presence_model(texts)
    term_counts = model.classes.attach(model.term_counts)
    absence_weight = F.log1p(-F.col("n") / (F.col("n_docs") + alpha))
    absence_sums = dict(
        collect_per_class(term_counts.groupBy("label").agg(F.sum(absence_weight)))
    )

    def intercept(c: ClassStats) -> float:
        return (
            c.log_prior
            + absence_sums[c.label]
            + model.vocabulary_size * math.log1p(-alpha / (c.n_docs + 2 * alpha))
        )

    return Scorer(
        model.classes,
        WeightTable.from_cells(
            term_counts, model.classes, F.log1p(F.col("n") / alpha) - absence_weight
        ),
        intercept=intercept,
        slope=lambda c: math.log(alpha / (c.n_docs + alpha)),
        features=lambda docs: occurrences(_distinct_tokens(docs)),
        amount=KNOWN_TERMS,
    )


def tfidf_scorer(texts: DataFrame) -> Scorer:
    """Train the standard scorer on TF-IDF weights, (1 + ln tf) * (1 + ln((1 + D) / (1 + df))), instead of counts.

    D is the number of training documents and df is the term's document frequency. Unknown terms are ignored.
    """
    texts = filter_labelled(texts)
    doc_counts = class_doc_counts(texts)
    log_tf = (
        term_frequencies(tokenize(texts, "label"))
        .filter(F.col("position").isNotNull())
        .groupBy("label", "term")
        .agg(F.sum(1 + F.log("tf")).alias("damped"), F.count("*").alias("n_holding"))
    )
    idf = 1 + F.log(
        (1 + doc_counts.select(F.sum("n_docs")).scalar())
        / (1 + _sum_across_classes("n_holding"))
    )
    tfidf = log_tf.withColumn("idf", idf).select(
        "label", "term", (F.col("damped") * F.col("idf")).alias("n"), "idf"
    )
    model = CountModel(materialize(count_table(doc_counts, tfidf)))
    return Scorer(
        model.classes,
        WeightTable.from_cells(
            model.term_counts, model.classes, F.log1p("n"), attributes=["idf"]
        ),
        features=term_frequencies,
        amount="coalesce((1 + ln(tf)) * idf, 0d)",
    )


def _is_bigram() -> Column:
    return F.coalesce(F.col("term").contains(" "), F.lit(False))


def _terms_and_phrases(docs: DataFrame, table: WeightTable) -> DataFrame:
    """Explode documents into unigrams and bigrams, dropping unknown bigrams before scoring shuffles them to the tail.

    Unknown bigrams account for most head misses and do not affect the score. Bigrams repeated within a document are
    left to scoring, which pre-aggregates them before the shuffle to avoid skew.
    """
    if table.tail is None:
        return explode_terms_and_bigrams(docs)
    terms = WeightTable(table.head).attach(explode_terms_and_flagged_bigrams(docs))
    needs_tail_lookup = F.col("is_lone_pair") & F.col("weights").isNull()
    # Scoring only uses position to identify a document's first term, which is never a bigram.
    candidates = terms.filter(needs_tail_lookup).drop(
        "weights", "is_lone_pair", "position"
    )
    tail_bigrams = candidates.join(
        table.tail.filter(_is_bigram()), "term", "semi"
    ).withColumn("position", F.lit(1))
    return (
        terms.filter(~needs_tail_lookup)
        .drop("weights", "is_lone_pair")
        .unionByName(tail_bigrams)
    )


def phrase_scorer(texts: DataFrame, min_count: int) -> Scorer:
    """Train the standard scorer on all unigrams plus the bigrams that occur at least ``min_count`` times.

    Most bigrams are rare, so their count table is larger than the input text. The texts are therefore partitioned by
    class first, so that the counts are shuffled only once, by term.
    """
    partitioned, n_partitions = partition_by_class(filter_labelled(texts))
    counts = class_term_counts(
        explode_terms_and_bigrams(tokenize(partitioned, "part", "label")), by=["part"]
    )
    counts = counts.drop("part").repartition(n_partitions, "term")
    pruned = counts.withColumn("total", _sum_across_classes("n")).filter(
        ~_is_bigram() | (F.col("total") >= min_count)
    )
    scorer = scorer_for(CountModel(materialize(add_counts(pruned))))
    return replace(
        scorer,
        features=lambda docs: _terms_and_phrases(docs, scorer.table),
        amount="if(weights IS NOT NULL OR NOT contains(term, ' '), 1d, 0d)",
    )
