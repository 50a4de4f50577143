"""Vocabulary analysis: discriminative terms, feature selection, class similarity, drift and coverage.

Windows in this module partition a count table by term, so each window partition has at most one row per class.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numeric import safe_divide
from termtally.joins import broadcast_if_few_rows
from termtally.operators.counting import explode_terms_with_doc_marker
from termtally.operators.model import CountModel
from termtally.operators.top_k import top_k
from termtally.operators.weights import class_sums, label_array, term_vectors
from termtally.sources.scratch import materialize


def count_in_other_classes() -> Column:
    """For each row of term counts, return the term's total count across all other classes."""
    return F.sum("n").over(Window.partitionBy("term")) - F.col("n")


def telling_terms(model: CountModel, k: int) -> DataFrame:
    """Return the top ``k`` terms per class by one-vs-rest odds, as ``label, rank, term, n, n_other, log_ratio``."""
    counts = model.term_counts.withColumn("n_other", count_in_other_classes())
    top_terms = top_k(
        counts, "label", k, ((F.col("n") + 1) / (F.col("n_other") + 1)).desc(), "term"
    )
    class_denominator = F.col("n_tokens") + model.vocabulary_size
    other_denominator = (
        sum(c.n_tokens for c in model.classes.stats)
        - F.col("n_tokens")
        + model.vocabulary_size
    )
    log_ratio = F.log((F.col("n") + 1) / class_denominator) - F.log(
        (F.col("n_other") + 1) / other_denominator
    )
    return model.classes.attach(top_terms).select(
        "label", "rank", "term", "n", "n_other", log_ratio.alias("log_ratio")
    )


def chi_square_terms(model: CountModel, k: int) -> DataFrame:
    """Return the top ``k`` positively associated terms per class, ranked by chi-square statistic.

    ``model`` must hold document frequencies. Returns ``label, rank, term, docs_in_class, docs_elsewhere, chi2``.
    """
    total_docs = F.lit(sum(c.n_docs for c in model.classes.stats))
    counts = model.classes.attach(
        model.term_counts.withColumn("docs_elsewhere", count_in_other_classes())
    )
    class_docs = F.col("n_docs")
    term_docs = F.col("n") + F.col("docs_elsewhere")

    def exact_product(a: Column, b: Column) -> Column:
        return a.cast("decimal(18, 0)") * b.cast("decimal(18, 0)")

    # Determinant of the 2x2 contingency table. Its products overflow 64 bits on a large corpus and nearly cancel.
    determinant = (
        exact_product(F.col("n"), total_docs) - exact_product(term_docs, class_docs)
    ).cast("double")
    marginal_product = (
        class_docs * (total_docs - class_docs) * term_docs * (total_docs - term_docs)
    )
    scored = counts.withColumn("excess", determinant).filter(F.col("excess") > 0)
    scored = scored.withColumn(
        "chi2", total_docs * F.col("excess") * F.col("excess") / marginal_product
    )
    return top_k(scored, "label", k, F.round("chi2", 6).desc(), "term").select(
        "label",
        "rank",
        "term",
        F.col("n").alias("docs_in_class"),
        "docs_elsewhere",
        "chi2",
    )


def _shared_mass(p: str, q: str) -> str:
    """Build SQL for a term's contribution to 1 - Jensen-Shannon divergence (bits), from probabilities ``p``, ``q``."""
    return f"if({p} > 0 AND {q} > 0, ({p} * log2(1 + {q} / {p}) + {q} * log2(1 + {p} / {q})) / 2, 0d)"


def _divergence(shared_mass: Column) -> Column:
    return F.greatest(1 - shared_mass, F.lit(0.0))


def class_similarity(model: CountModel) -> DataFrame:
    """Compute the Jensen-Shannon divergence, in bits, for each pair of classes that have terms.

    Returns ``label_a, label_b, shared_terms, divergence``. Each class is aggregated against a term's full probability
    vector, so the row count never exceeds that of the model.
    """
    labels = model.classes.labels
    probabilities = model.classes.attach(model.term_counts).withColumn(
        "weight", F.col("n") / F.col("n_tokens")
    )
    vectors = term_vectors(probabilities, model.classes)
    explode_fn = (
        F.posexplode
        if dict(vectors.dtypes)["weights"].startswith("array")
        else F.explode
    )
    exploded = vectors.select(
        "weights", explode_fn("weights").alias("a", "share")
    ).filter(F.col("share") > 0)
    sums = class_sums(
        exploded,
        ["a"],
        len(labels),
        {"shared": "sign({w})", "mass": _shared_mass("share", "{w}")},
    )
    pairs = sums.select(
        "a", "mass", F.posexplode("shared").alias("b", "shared_terms")
    ).filter(F.col("a") < F.col("b"))
    return pairs.select(
        F.get(label_array(labels), "a").alias("label_a"),
        F.get(label_array(labels), "b").alias("label_b"),
        F.col("shared_terms").cast("bigint"),
        _divergence(F.get("mass", "b")).alias("divergence"),
    )


def model_drift(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Compare two term count tables and return ``label, kept_terms, new_terms, gone_terms, divergence``.

    Duplicate keys are summed. The Jensen-Shannon divergence is in bits, and null for a class missing from either side.
    """
    old, new = F.col("n_old"), F.col("n_new")
    unioned = old_counts.select(
        "label", "term", F.col("n").cast("double").alias("n_old")
    ).unionByName(
        new_counts.select("label", "term", F.col("n").cast("double").alias("n_new")),
        allowMissingColumns=True,
    )
    counts = materialize(
        unioned.groupBy("label", "term").agg(
            F.sum(old).alias("n_old"), F.sum(new).alias("n_new")
        )
    )
    totals = counts.groupBy("label").agg(
        F.sum(old).alias("old_total"), F.sum(new).alias("new_total")
    )
    probabilities = counts.join(broadcast_if_few_rows(totals), "label").withColumns(
        {"p": old / F.col("old_total"), "q": new / F.col("new_total")}
    )
    in_both_models = (F.count(old) > 0) & (F.count(new) > 0)
    return probabilities.groupBy("label").agg(
        F.count(old + new).alias("kept_terms"),
        F.count_if(old.isNull()).alias("new_terms"),
        F.count_if(new.isNull()).alias("gone_terms"),
        F.when(
            in_both_models, _divergence(F.sum(F.expr(_shared_mass("p", "q"))))
        ).alias("divergence"),
    )


def unknown_term_rates(docs: DataFrame, known_terms: DataFrame, by: str) -> DataFrame:
    """Compute the out-of-vocabulary rate per value of ``by``, against the ``term`` column of ``known_terms``.

    Returns ``n_docs, n_tokens, unknown_tokens, unknown_terms, unknown_rate``. Both sides are reduced to distinct
    terms before the join, so frequent terms cause no skew.
    """
    counts = (
        docs.select(by, explode_terms_with_doc_marker())
        .groupBy(by, "term")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = known_terms.select("term").distinct().withColumn("known", F.lit(True))
    is_term = F.col("term").isNotNull()
    is_unknown = is_term & F.col("known").isNull()

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    totals = (
        counts.join(vocabulary, "term", "left")
        .groupBy(by)
        .agg(
            sum_counts_if(~is_term).alias("n_docs"),
            sum_counts_if(is_term).alias("n_tokens"),
            sum_counts_if(is_unknown).alias("unknown_tokens"),
            F.count_if(is_unknown).alias("unknown_terms"),
        )
    )
    return totals.withColumn("unknown_rate", safe_divide("unknown_tokens", "n_tokens"))
