import copy
import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from termtally.llm import factorization, language_id
from termtally.llm.factorization import FactorizationMachine, SparseRows
from termtally.llm.language_id import LanguageIdentifier
from termtally.llm.quality import QualityClassifier, extract_features
from tests.llm.corpora import documents, edge_case_rows
from tests.support import assert_rows, create_df

# Synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu te ra",
    "bb": "ka sch ung ei te ber",
    "cc": "да не то ка ли мо",
}


def generate_text(language, seed, n_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_text(language, i, 80), language)
        for i, language in enumerate([*SYLLABLES, "aa"] * 15)
    ]
    rows += [
        (70, None, "dd"),
        (71, "123", "dd"),
        (72, "unlabelled", None),
        (None, *rows[0][1:]),
        rows[0],
    ]
    return LanguageIdentifier.fit(
        create_df(spark, "doc_id bigint, text string, lang string", rows),
        sample_docs=12,
    )


def test_identifies_language_of_unseen_texts(spark, identifier):
    assert identifier.languages == ("aa", "bb", "cc")
    expected = dict(enumerate([*SYLLABLES] * 10))
    rows = [
        (i, generate_text(language, 100 + i, 25).upper())
        for i, language in expected.items()
    ]
    rows += [
        rows[0],
        (50, generate_text("aa", 1, 2000) + generate_text("bb", 2, 200_000)),
    ]
    actual = identifier.identify(
        documents(spark, rows).withColumn("lang", F.lit("cc"))
    ).collect()
    assert_rows(
        [row[:3] for row in actual],
        [(i, expected.get(i, "bb"), expected.get(i, "bb")) for i, _ in rows],
    )
    assert all(0.9 < row.score <= 1 for row in actual)


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark, identifier):
    actual = identifier.identify(
        documents(spark, [(1, "qzx"), (2, None), (3, ""), (None, "12 + 3 🙂")])
    )
    assert_rows(
        actual,
        [
            (1, "und", "aa", 1 / 3, 0.0),
            *((i, "und", "und", 0.0, 0.0) for i in (2, 3, None)),
        ],
    )


def test_predictions_match_direct_compression(spark, identifier):
    def get_compressed_size(text, content):
        parameters = zstandard.ZstdCompressionParameters(**language_id._COMPRESSION)
        padded = f" {text} ".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return sum(
            len(compressor.compress(padded[start : start + 2048]))
            for start in range(0, len(padded), 2048)
        )

    rows = [
        (i, f"{generate_text('aa', i, 1 + i**3)} {generate_text('bb', i, 1 + i**3)}")
        for i in range(10)
    ]
    expected = []
    for doc_id, text in rows:
        sizes = [
            get_compressed_size(text, content) for content in identifier.dictionaries
        ]
        best, second, _ = sorted(sizes)
        closest = identifier.languages[sizes.index(best)]
        margin = 1 - best / second
        score = 1 / sum(
            math.exp((best - n_bytes) / language_id._BYTES_PER_NAT) for n_bytes in sizes
        )
        expected.append(
            (
                doc_id,
                closest if margin >= language_id.MIN_MARGIN else "und",
                closest,
                score,
                margin,
            )
        )
    assert_rows(identifier.identify(documents(spark, rows)), expected)


def test_language_identification_with_empty_tables(spark, identifier):
    assert identifier.identify(documents(spark, [])).collect() == []
    empty_model = LanguageIdentifier.fit(
        documents(spark, []).withColumn("lang", F.lit("aa"))
    )
    assert_rows(
        empty_model.identify(documents(spark, [(1, "ka")])),
        [(1, "und", "und", 0.0, 0.0)],
    )


def test_logits_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=9), rng.normal(size=(3, 9)))
    rows = SparseRows(
        np.array([0, 1, 6]), np.array([4, 0, 2, 4, 7, 8]), rng.normal(size=6)
    )
    for logit, start, end in zip(model.logits(rows), rows.offsets, rows.offsets[1:]):
        x = dict(zip(rows.features[start:end], rows.values[start:end]))
        interactions = sum(
            model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
            for i, j in combinations(x, 2)
        )
        assert logit == pytest.approx(
            0.5 + sum(model.weights[i] * x[i] for i in x) + interactions
        )


def test_gradient_step_matches_numerical_gradient(monkeypatch):
    monkeypatch.setattr(factorization, "_WEIGHT_DECAY", 0)
    rng = np.random.default_rng(0)
    targets = np.array([1.0, 0.0])
    model = FactorizationMachine(
        np.array(0.1), rng.normal(size=5) / 4, rng.normal(size=(2, 5)) / 4
    )
    rows = SparseRows(
        np.array([0, 2, 6]), np.array([0, 3, 0, 1, 2, 3]), rng.normal(size=6) / 2
    )
    updated = copy.deepcopy(model)
    updated._descend(rows, targets, rate=1.0)

    def loss(name, index, delta):
        perturbed = copy.deepcopy(model)
        getattr(perturbed, name)[index] += delta
        return np.mean(
            np.logaddexp(0, perturbed.logits(rows)) - targets * perturbed.logits(rows)
        )

    for name in ("bias", "weights", "factors"):
        for index, step in np.ndenumerate(
            getattr(model, name) - getattr(updated, name)
        ):
            assert step == pytest.approx(
                (loss(name, index, 1e-6) - loss(name, index, -1e-6)) / 2e-6, abs=1e-8
            )


@pytest.mark.parametrize(
    ("n_rows", "n_passes", "n_visits"), [(30_001, 2, 2), (100, 2, 200)]
)
def test_fit_visits_every_row_equally_often(monkeypatch, n_rows, n_passes, n_visits):
    visits = Counter()
    monkeypatch.setattr(
        FactorizationMachine,
        "_descend",
        lambda _, rows, *__: visits.update(rows.features.tolist()),
    )
    rows = SparseRows(np.arange(n_rows + 1), np.arange(n_rows), np.ones(n_rows))
    FactorizationMachine.fit(rows, np.zeros(n_rows), n_rows, rank=1, n_passes=n_passes)
    assert visits == dict.fromkeys(range(n_rows), n_visits)


def reference_features(text):
    raw = text.encode()
    words = text.encode().lower().split()
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:?'\"()-",
        "!#$%&*+/<=>@[\\]^_`{|}~",
        "\n",
        " ",
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(words)
    word_stats = (
        sum(len(word) <= 3 for word in words),
        max(counts.values(), default=1) - 1,
        sum(a == b for a, b in zip(words, words[1:])),
        len(words) - len(counts),
        len(trigrams) - len(set(trigrams)),
    )
    ratios = [
        sum(chr(byte) in char_class for byte in raw) / max(len(raw), 1)
        for char_class in char_classes
    ]
    ratios += [count / max(len(words), 1) for count in word_stats]
    buckets = Counter(xxhash.xxh3_64_intdigest(word + b" ") >> 48 for word in words)
    statistics = dict(enumerate([*map(math.sqrt, ratios), math.log1p(len(words))]))
    return statistics | {
        len(statistics) + bucket: math.sqrt(n / len(words))
        for bucket, n in buckets.items()
    }


def test_batch_features_match_per_text_reference():
    texts = [
        *map(sample_text, range(12)),
        "(1) a-b, a-b",
        "a-b a-b",
        *(text or "" for _, text in edge_case_rows(3000)),
    ]
    rows = extract_features(pa.array(texts), np.empty((len(texts), 0), np.int64))
    for text, start, end in zip(texts, rows.offsets, rows.offsets[1:]):
        assert dict(
            zip(rows.features[start:end], rows.values[start:end])
        ) == pytest.approx(reference_features(text))


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


def sample_text(i):
    """Generate synthetic text, deliberately corrupted when ``i`` is a multiple of three."""
    text = generate_text("aa" if i % 2 else "bb", i, 30 + i % 90)
    all_caps = text.upper().replace(" ", "!! ")
    repetitive = f"{text.split()[0]} " * 60
    corrupted = [
        all_caps,
        text.replace(" ", " | "),
        repetitive,
        text.replace(" ", "# "),
    ]
    return text if i % 3 else corrupted[i // 3 % 4]


@pytest.fixture(scope="module")
def classifier(spark):
    label_rows = [
        *((i, int(i % 3 > 0)) for i in range(150)),
        (1, 1),
        (2, None),
        (None, 0),
        (901, 0),
        (908, 1),
        (908, 0),
    ]
    docs = documents(
        spark, [*((i, sample_text(i)) for i in range(150)), *edge_case_rows(300)]
    )
    return QualityClassifier.fit(docs, labels(spark, label_rows), sample_docs=120)


def test_filters_unseen_documents_by_quality(spark, classifier):
    rows = [(i, sample_text(i)) for i in range(200, 300)]
    assert_rows(
        classifier.keep_good(documents(spark, rows)),
        documents(spark, [row for row in rows if row[0] % 3]),
    )


def test_scores_every_edge_case_row_independently(spark, classifier):
    scores = classifier.score(documents(spark, edge_case_rows())).collect()
    assert len(scores) == len(edge_case_rows(1)) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[901] == dict(scores)[902]
    subset = [row for row in edge_case_rows(1) if row[0] == 907]
    assert_rows(
        classifier.score(documents(spark, subset)),
        [row for row in scores if row.doc_id == 907],
    )


def test_quality_threshold_is_inclusive(spark, classifier):
    docs = documents(spark, [(1, sample_text(1))])
    score = classifier.score(docs).first().score
    assert [
        classifier.keep_good(docs, threshold).count()
        for threshold in (score, math.nextafter(score, 2))
    ] == [1, 0]


def test_learns_interactions_between_word_and_metadata_features(spark):
    rows = [
        (i, "left" if i % 2 else "rite", None if i // 2 % 2 else "host")
        for i in range(80)
    ]
    docs = create_df(spark, "doc_id bigint, text string, host string", rows)
    label_rows = [(i, int(i % 4 in (0, 3))) for i in range(80)]
    scored = QualityClassifier.fit(
        docs, labels(spark, label_rows), [F.col("host")]
    ).score(docs)
    assert_rows(
        scored.select("doc_id", (F.col("score") >= 0.7).cast("int")), label_rows
    )


def test_quality_with_empty_tables(spark, classifier):
    assert classifier.score(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "text")])
    assert_rows(QualityClassifier.fit(docs, labels(spark, [])).score(docs), [(1, 1.0)])
