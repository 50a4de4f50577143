"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary made from a sample of its text. A text is compressed with every
dictionary and assigned the language with the smallest output. The prediction is rejected if the runner-up is too close.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.llm.rows import bounded_sample, text_or_empty
from termtally.llm.tasks import Columns, map_texts, text_column
from termtally.llm.words import Words
from termtally.sources.scratch import materialize
from termtally.sources.tables import require_columns

UNDETERMINED = "und"
SAMPLE_DOCS = 400
DICTIONARY_BYTES = 128 << 10
MIN_MARGIN = 0.02

_MAX_LANGUAGES = 256
_PASSAGE_BYTES = 128

# Number of extra compressed bytes that reduces a language's likelihood by a factor of e.
_BYTES_PER_NAT = 1.0

# Allow short matches, which distinguish languages, and omit frame fields that would be identical for all languages.
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 2,
    "min_match": 4,
    "write_content_size": False,
    "write_dict_id": False,
}

# Compress long texts in chunks. Otherwise back-references into the text itself would soon outperform any dictionary.
_CHUNK_BYTES = 2048


def _split_passages(batch: pa.RecordBatch) -> Iterator[Columns]:
    for language, text in zip(
        batch["lang"].to_pylist(), Words.folded(batch["text"]).texts()
    ):
        passages = [
            text[start : start + _PASSAGE_BYTES]
            for start in range(0, len(text), _PASSAGE_BYTES)
        ]
        yield [language] * len(passages), passages


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors


def compressed_sizes(texts: pa.Array, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Return the compressed size in bytes of each text's lowercased words under each dictionary."""
    chunked_texts = [
        [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        for text in (b" %b " % text for text in Words.folded(texts).texts())
    ]
    sizes = [
        [sum(map(len, map(c.compress, text))) for text in chunked_texts]
        for c in _build_compressors(dictionaries)
    ]
    return np.array(sizes).T


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier holding ``languages`` in descending order of frequency and their compression ``dictionaries``."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_docs: int = SAMPLE_DOCS,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> Self:
        """Fit on the ``(doc_id, text, lang)`` rows that have a non-null language and at least one letter.

        Each dictionary is built from passages sampled uniformly from the full text of at most ``sample_docs``
        documents. Passages are deduplicated so that repeated text does not dominate. Raises ``InvalidInputError`` if
        there are more than 256 languages.
        """
        require_columns(docs, {"doc_id": None, "text": None, "lang": None})
        rows = docs.select(
            "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
        )
        valid_df = rows.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        language_counts = rows.dropna(subset="lang").groupBy("lang").count()
        top_languages = (
            language_counts.orderBy(F.desc("count"), "lang")
            .limit(_MAX_LANGUAGES + 1)
            .collect()
        )
        if len(top_languages) > _MAX_LANGUAGES:
            raise InvalidInputError(f"there are more than {_MAX_LANGUAGES} languages")
        sample = bounded_sample(valid_df, F.col("lang"), sample_docs)
        passages = materialize(
            map_texts(sample, _split_passages, "lang string, passage binary").distinct()
        )
        sampled_passages = bounded_sample(
            passages, F.col("lang"), max(dictionary_bytes // _PASSAGE_BYTES, 1)
        )
        passages_by_lang = dict(
            sampled_passages.groupBy("lang")
            .agg(F.sort_array(F.collect_list("passage")))
            .collect()
        )
        languages = tuple(
            row.lang for row in top_languages if row.lang in passages_by_lang
        )
        return cls(
            languages,
            tuple(
                b" %b " % b" ".join(passages_by_lang[language])
                for language in languages
            ),
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Return ``doc_id, lang, closest, score, margin`` for every row, based only on its full text.

        ``closest`` is the language with the smallest compressed size, with ties going to the more frequent language.
        ``score`` is its normalized likelihood, from 0 to 1. ``margin`` is its relative size reduction over the
        runner-up, or 1 if there is no other language. ``lang`` is ``closest``, or ``und`` if the margin is below
        ``min_margin``.

        Both are ``und``, with a score and margin of 0, if the text is null or has no letters, or if the model has no
        languages. Duplicate rows get the same result. Empty input returns no rows.
        """
        require_columns(docs, {"doc_id": None, "text": None})
        result = F.struct(
            F.lit(UNDETERMINED).alias("closest"),
            F.lit(0.0).alias("score"),
            F.lit(0.0).alias("margin"),
        )
        if self.languages:
            broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
            prediction = text_column(
                docs.sparkSession,
                lambda batch: broadcast_model.value._judge(batch["text"]),
                "struct<closest: string, score: double, margin: double>",
                text=text_or_empty(),
            )
            result = F.when(text_or_empty().rlike(r"\p{L}"), prediction).otherwise(
                result
            )
        language = F.when(
            F.col("verdict.margin") >= min_margin, F.col("verdict.closest")
        ).otherwise(UNDETERMINED)
        return docs.select("doc_id", result.alias("verdict")).select(
            "doc_id", language.alias("lang"), "verdict.*"
        )

    def _judge(self, texts: pa.Array) -> list[tuple[str, float, float]]:
        sizes = compressed_sizes(texts, self.dictionaries)
        sorted_sizes = np.sort(
            np.column_stack([sizes, np.full(len(sizes), np.inf)]), axis=1
        )
        scores = 1 / np.exp((sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_NAT).sum(
            axis=1
        )
        closest = (self.languages[best_idx] for best_idx in sizes.argmin(axis=1))
        return list(zip(closest, scores, 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]))
