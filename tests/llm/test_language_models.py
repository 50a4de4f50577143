import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termtally.llm.bit_mixing import (
    INITIAL_WEIGHTS,
    BitMixer,
    count_grams,
    learn_weights,
)
from termtally.llm.context_mixing import ContextMixingModel
from termtally.llm.unigram import UnigramModel
from tests.llm.corpora import documents, edge_case_rows, prose
from tests.support import assert_rows, measured

TRAINING = [*((i, prose(i, 150, 400)) for i in range(60)), *edge_case_rows(300)]


def words(text):
    return (text or "").encode().lower().split()


def byte_ngrams(text):
    stream = b"\n" * 4 + b"".join(word + b" " for word in words(text)) + b"\n"
    return np.array(
        [
            int.from_bytes(stream[start : start + 5], "little")
            for start in range(len(stream) - 4)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(documents(spark, TRAINING))


@pytest.mark.parametrize("head_bytes", [0, 3000, 1 << 20])
def test_unigram_scores_match_brute_force_for_any_broadcast_size(spark, head_bytes):
    counts = Counter(token for _, text in TRAINING for token in [*words(text), None])
    rows = [(1, prose(1, 150, 400).upper()), *edge_case_rows(30_000)]
    expected = []
    for doc_id, text in set(rows):
        token_counts = [counts[token] for token in [*words(text), None]]
        score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(n > 0 for n in token_counts), score)
        )
    baseline = UnigramModel.fit(documents(spark, TRAINING), head_bytes)
    assert (baseline.n_tokens, baseline.n_distinct) == (counts.total(), len(counts))
    assert_rows(baseline.score(documents(spark, rows)).drop("doc"), expected)


def test_counts_all_ngrams_without_crossing_text_boundaries():
    texts = [text for _, text in TRAINING]
    assert dict(zip(*count_grams(pa.array(texts)))) == Counter(
        ngram for text in texts for ngram in byte_ngrams(text)
    )


@pytest.mark.parametrize("context", [b" w12", b"\n\n\n\n", b"\xff\x00zq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    logits = model.mixer.votes(
        np.arange(256) << 32 | int.from_bytes(context, "little")
    ).sum(axis=0)
    assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum() == pytest.approx(1, abs=1e-5)


def reference_code_length(mixer, text, rate=0.2):
    gains = np.ones(5)
    squared_gradient_sums = np.full(5, 300.0**2)
    n_bits = 0
    ngrams = byte_ngrams(text)
    for start in range(0, len(ngrams), 256):
        logits = mixer.votes(ngrams[start : start + 256]).reshape(5, -1)
        probabilities = 1 / (1 + np.exp(-gains @ logits))
        n_bits -= np.log2(probabilities).sum()
        gradient = logits @ (1 - probabilities)
        squared_gradient_sums += gradient**2
        gains += rate * gradient / np.sqrt(squared_gradient_sums)
    return n_bits


def test_texts_are_scored_independently(spark, model):
    rows = [
        *((i, prose(100 + i, 7 * i, 400)) for i in range(40)),
        *edge_case_rows(200_000),
    ]
    actual = sorted(
        (row.n_bytes, row.n_bits)
        for row in model.score(documents(spark, rows)).collect()
    )
    expected = sorted(
        (len(byte_ngrams(text)), reference_code_length(model.mixer, text))
        for _, text in rows
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-4)


def noise(seed, n_letters):
    """Generate synthetic text of random letters, in which nearly every long context is unique."""
    return "".join(
        np.random.default_rng(seed).choice(
            list("abcdefghijklmnopqrstuvwxyzé "), n_letters
        )
    )


def context_bit_pairs(ngram):
    """Return a (context, bit) pair per order and bit position, where the context is the preceding bytes and bits."""
    *prefix, byte = int(ngram).to_bytes(5, "little")
    bits = f"{byte:08b}"
    return [
        ((bytes(prefix[4 - order :]), bits[:n]), int(bits[n]))
        for order in range(5)
        for n in range(8)
    ]


def test_logits_match_context_counts_and_are_zero_for_unseen_contexts(spark):
    training_text = noise(1, 20_000)
    query_ngrams = byte_ngrams(noise(1, 300) + noise(2, 1000))
    pair_counts = Counter(
        pair
        for ngram in byte_ngrams(training_text)
        for pair in context_bit_pairs(ngram)
    )
    counts = [
        [
            (pair_counts[context, bit], pair_counts[context, 1 - bit])
            for context, bit in context_bit_pairs(g)
        ]
        for g in query_ngrams
    ]
    n_matching, n_opposite = np.reshape(counts, (-1, 5, 8, 2)).transpose(3, 1, 0, 2)
    mixer = ContextMixingModel.fit(documents(spark, [(1, training_text)])).mixer
    logits = mixer.votes(query_ngrams)
    is_unseen = n_matching + n_opposite == 0
    assert is_unseen.sum() > 5000 and np.count_nonzero(logits[is_unseen]) == 0
    levels = np.minimum(
        np.log1p(2.5 * (n_matching + n_opposite)) / math.log(3), 7
    ).astype(int)
    weights = mixer.weights.T[:, 8 * levels[4] + levels[3]]
    np.testing.assert_allclose(
        logits, weights * np.log((n_matching + 0.2) / (n_opposite + 0.2)), atol=1e-5
    )


def test_learn_weights_applies_newton_step_per_gate(model):
    ngram_counts = Counter(ngram for _, text in TRAINING for ngram in byte_ngrams(text))
    pair_counts = Counter(
        pair for ngram in ngram_counts.elements() for pair in context_bit_pairs(ngram)
    )
    sample = list(ngram_counts)[::40]
    gradients = np.zeros((64, 5))
    hessians = np.tile(20 * np.eye(5), (64, 1, 1))
    for ngram in sample:
        counts = [
            (pair_counts[context, bit] - 1, pair_counts[context, 1 - bit])
            for context, bit in context_bit_pairs(ngram)
        ]
        for n_matching, n_opposite in np.reshape(counts, (5, 8, 2)).transpose(1, 2, 0):
            levels = np.minimum(
                np.log1p(2.5 * (n_matching + n_opposite)) / math.log(3), 7
            ).astype(int)
            gate = 8 * levels[4] + levels[3]
            inputs = np.log((n_matching + 0.2) / (n_opposite + 0.2))
            error = ngram_counts[ngram] / (1 + math.exp(INITIAL_WEIGHTS[gate] @ inputs))
            gradients[gate] += error * inputs
            hessians[gate] += error * np.outer(inputs, inputs)
    steps = np.clip(
        [np.linalg.solve(*system) for system in zip(hessians, gradients)], -0.25, 0.25
    )
    actual = learn_weights(
        np.array(sample),
        np.array([ngram_counts[ngram] for ngram in sample]),
        model.mixer.tables,
    )
    np.testing.assert_allclose(actual, INITIAL_WEIGHTS + steps, atol=1e-5)


def test_rare_context_lookups_are_deduplicated_across_documents(spark):
    docs = documents(spark, [(i, prose(i, 200, 100)) for i in range(500)]).checkpoint()
    no_broadcast_model = ContextMixingModel.fit(docs, head_bytes=0)
    with measured(spark) as metrics:
        n_bytes = sum(row.n_bytes for row in no_broadcast_model.score(docs).collect())
    assert metrics.bytes_shuffled < n_bytes


@pytest.mark.parametrize("head_bytes", [0, 30_000])
def test_context_mixing_scores_are_independent_of_broadcast_size(
    spark, model, head_bytes
):
    rows = [
        *((i, prose(100 + i, 30 * i, 900)) for i in range(9)),
        (9, noise(3, 999)),
        *edge_case_rows(3000),
    ]
    docs = documents(spark, rows)
    split_model = ContextMixingModel.fit(
        documents(spark, TRAINING), head_bytes=head_bytes
    )
    head = split_model.counts.head
    assert head_bytes / 10 <= head.keys.nbytes + head.counts.nbytes <= head_bytes
    assert model.counts.tail is None and not split_model.counts.tail.isEmpty()
    np.testing.assert_allclose(split_model.mixer.weights, model.mixer.weights)
    actual, expected = (
        sorted((row.n_bytes, row.n_bits) for row in m.score(docs).collect())
        for m in (split_model, model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_training_reduces_code_length_of_held_out_text(model):
    held_out = prose(500, 2000, 400)
    n_bits, n_bytes = model.mixer.code_lengths(pa.array([held_out, held_out[::-1]]))
    assert math.log2(400) < n_bits[0] / 2000 < 1.05 * math.log2(400)
    assert (
        2 * n_bits[0]
        < n_bits[1]
        < 0.8 * reference_code_length(model.mixer, held_out[::-1], rate=0)
    )
    untrained = BitMixer(model.mixer.tables, INITIAL_WEIGHTS)
    assert reference_code_length(model.mixer, held_out, 0) < reference_code_length(
        untrained, held_out, 0
    )


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "ab c")])
    model = ContextMixingModel.fit(empty_docs)
    baseline = UnigramModel.fit(empty_docs)
    assert_rows(model.score(docs).drop("doc"), [(1, 6, 48.0, 8.0)])
    assert_rows(baseline.score(docs).drop("doc"), [(1, 3, 0, 0.0)])
    assert (
        model.score(empty_docs).collect() == baseline.score(empty_docs).collect() == []
    )
