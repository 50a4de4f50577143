"""Cluster unlabelled documents using a mixture of count models fitted by expectation maximization (EM).

On text, standard EM barely moves from its initialization because rare terms bias a document towards its current
class. Scoring each document with leave-one-out counts lets the classes form within a few iterations. Terms count once
per document, so that one heavily repeated word cannot create a class. Likelihoods are smoothed towards the corpus
distribution, since uniform smoothing would favour large classes until they absorbed the small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.numeric import constant
from termtally.functions.scores import array_sum, best_score_index, posteriors
from termtally.joins import broadcast_if_few_rows
from termtally.operators.caching import cached_term_sets
from termtally.operators.documents import occurrences, term_frequencies
from termtally.operators.semi_supervised import SoftModel, one_hot_membership
from termtally.operators.top_k import top_k
from termtally.sources.scratch import materialize

# Mean smoothing pseudocount per term.
_ALPHA = 0.3

# Added to the repeat count so that terms occurring only once can still be ranked by inverse document frequency.
_SINGLE_OCCURRENCE = 0.01


def _seed_memberships(docs: DataFrame, n_classes: int) -> DataFrame:
    """Initialize each document's class by hashing its top term, ranked by repeat count times squared IDF.

    Random initialization would give near-identical classes on a large corpus. Content-based ones differ at any scale.
    """
    term_sets = docs.select(
        F.array_distinct("tokens").alias("tokens"), F.array(F.lit(1.0)).alias("weights")
    )
    corpus_model = SoftModel.fit(["all"], term_sets)
    idf_squared = (
        F.log(sum(c.n_docs for c in corpus_model.classes.stats) / F.col("total")) ** 2
    )
    top_term = F.max(
        F.struct((F.col("tf") - 1 + _SINGLE_OCCURRENCE) * idf_squared, "term")
    )["term"]
    terms = corpus_model.table(lambda n: n).attach(term_frequencies(docs))
    assignments = terms.groupBy("doc_id").agg(
        F.pmod(F.xxhash64(top_term), F.lit(n_classes)).alias("slot")
    )
    return materialize(
        assignments.select(
            "doc_id", one_hot_membership(F.col("slot"), n_classes).alias("weights")
        )
    )


def _update_memberships(
    docs: DataFrame, memberships: DataFrame, model: SoftModel
) -> DataFrame:
    """Compute each document's class probabilities, excluding its own contribution to the model (leave-one-out)."""
    stats = model.classes.stats
    total_pseudocount = _ALPHA * max((c.vocab_size for c in stats), default=0)
    pseudocount = (
        F.nullif("total", F.lit(0))
        * total_pseudocount
        / (sum(c.n_tokens for c in stats) or 1)
    )
    weighted_docs = docs.join(memberships.withColumnRenamed("weights", "own"), "doc_id")
    sums = model.table(lambda n: n).sums(
        occurrences(weighted_docs),
        ["doc_id"],
        len(stats),
        per_class={
            "sums": "if({w} > own[{slot}], ln(1 + ({w} - own[{slot}]) / added), 0d)"
        },
        totals={"length": F.col("added").isNotNull().cast("int")},
        derived={"added": pseudocount},
    )
    n_docs = constant([c.n_docs for c in stats], "array<double>")
    denominators = constant(
        [c.n_tokens + total_pseudocount for c in stats], "array<double>"
    )

    def score_class(term_sum: Column, class_index: Column) -> Column:
        own_tokens = F.col("weights")[class_index] * F.col("length")
        return (
            F.log1p(n_docs[class_index])
            + term_sum
            - F.col("length") * F.log(denominators[class_index] - own_tokens)
        )

    scored = sums.join(memberships, "doc_id").withColumn(
        "scores", F.transform("sums", score_class)
    )
    return materialize(scored.select("doc_id", posteriors("scores").alias("weights")))


def _typical_terms(model: SoftModel, k: int) -> DataFrame:
    """Return ``class_id, typical_terms``: the terms contributing most to each class's KL divergence from the corpus."""
    total_tokens = sum(c.n_tokens for c in model.classes.stats) or 1
    token_shares = constant(
        [c.n_tokens / total_tokens for c in model.classes.stats], "array<double>"
    )
    term_counts = (
        model.vectors.filter(F.col("term").isNotNull())
        .withColumn("total", array_sum("weights"))
        .select("term", "total", F.posexplode("weights").alias("class_id", "n"))
        .filter(F.col("n") >= 0.5)
    )
    kl_contribution = F.col("n") * F.log(
        F.col("n") / (F.col("total") * token_shares[F.col("class_id")])
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    top_terms = top_k(term_counts, "class_id", k, kl_contribution.desc(), "term")
    return top_terms.groupBy("class_id").agg(
        F.array_join(ranked_terms, " ").alias("typical_terms")
    )


def discover_classes(
    docs: DataFrame, n_classes: int, n_iterations: int, n_terms: int
) -> DataFrame:
    """Cluster a document table with a unique ``doc_id``, returning ``doc_id, class_id, probability, typical_terms``.

    Produces at most ``n_classes`` classes. Initialization depends only on the texts, so the classes are reproducible.
    """
    docs = docs.select("doc_id", "tokens")
    labels = [str(class_id) for class_id in range(n_classes)]
    memberships = _seed_memberships(docs, n_classes)
    with cached_term_sets(docs) as term_sets:
        model = SoftModel.fit(labels, term_sets.join(memberships, "doc_id"))
        for _ in range(n_iterations):
            memberships = _update_memberships(term_sets, memberships, model)
            model = SoftModel.fit(labels, term_sets.join(memberships, "doc_id"))
    assignments = memberships.select(
        "doc_id",
        best_score_index("weights").alias("class_id"),
        F.array_max("weights").alias("probability"),
    )
    with_terms = assignments.join(
        broadcast_if_few_rows(_typical_terms(model, n_terms)), "class_id", "left"
    )
    return with_terms.select(
        "doc_id", "class_id", "probability", "typical_terms"
    ).fillna({"typical_terms": ""})
