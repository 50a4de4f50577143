"""A word unigram model with add-one smoothing, used as an exact baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words, up to a size limit, are
broadcast for a map-side lookup. They are the hot keys and cover nearly all tokens, so only rare words need the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.rows import DOC_FIELD, keyed_texts
from termtally.llm.tasks import Columns, map_texts
from termtally.llm.words import ASCII_LOWER, Words
from termtally.sources.scratch import materialize

HEAD_BYTES = 16 << 20

# Words are stored with a trailing space, so they cannot collide with the end token.
_END_TOKEN = b""
_ENTRY_OVERHEAD_BYTES = 16
_SLICE_BYTES = 4 << 20


def _count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
    vocab, word_ids = Words.split(batch["text"], ASCII_LOWER).vocabulary()
    yield vocab, np.bincount(word_ids)
    yield [_END_TOKEN], [len(batch)]


def _look_up_head_tokens(
    batch: pa.RecordBatch, head: pa.Table, n_docs: int
) -> Iterator[Columns]:
    """For each text, yield a subtotal row for its head words and end token, plus one row per distinct other word."""
    words = Words.split(batch["text"], ASCII_LOWER)
    (vocab, word_ids), text_indices = words.vocabulary(), words.owners()
    matches = pc.index_in(head["token"].cast(vocab.type), vocab)
    counts = np.zeros(len(vocab), np.int64)
    counts[matches.drop_null().to_numpy()] = (
        head["n"].filter(matches.is_valid()).to_numpy()
    )
    in_head = (counts > 0)[word_ids]
    nulls = pa.nulls(len(batch))
    n_known = np.bincount(text_indices[in_head], minlength=len(batch)) + (n_docs > 0)
    log_count_sum = np.bincount(
        text_indices, np.log10(counts + 1)[word_ids], len(batch)
    ) + math.log10(n_docs + 1)
    yield batch["doc"], nulls, words.counts + 1, n_known, log_count_sum
    pairs, pair_counts = np.unique(
        text_indices[~in_head] << 32 | word_ids[~in_head], return_counts=True
    )
    nulls = pa.nulls(len(pairs))
    yield batch["doc"].take(pairs >> 32), vocab.take(
        pairs & (1 << 32) - 1
    ), pair_counts, nulls, nulls


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model over words split on ASCII whitespace, with A-Z lowercased and an end token after each text.

    ``head`` holds the ``token, n`` counts of the frequent tokens, and ``tail`` holds the rest.
    """

    head: pa.Table
    tail: DataFrame
    n_docs: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame, head_bytes: int = HEAD_BYTES) -> Self:
        """Count the tokens in all rows. ``head_bytes`` limits the broadcast size and does not affect scores."""
        partials = map_texts(
            keyed_texts(docs).select("text"),
            _count_tokens,
            "token binary, n bigint",
            _SLICE_BYTES,
        )
        counts = materialize(partials.groupBy("token").agg(F.sum("n").alias("n")))
        bucket = F.floor(4 * F.log2("n"))
        summary = counts.groupBy(bucket.alias("band")).agg(
            F.sum(F.octet_length("token") + _ENTRY_OVERHEAD_BYTES).alias("n_bytes"),
            F.sum(F.when(F.col("token") == _END_TOKEN, F.col("n")).otherwise(0)).alias(
                "n_docs"
            ),
            F.sum("n").alias("n_tokens"),
            F.count("*").alias("n_distinct"),
        )
        buckets = sorted(summary.collect(), reverse=True)
        n_head_buckets = np.searchsorted(
            np.cumsum([row.n_bytes for row in buckets]), head_bytes, side="right"
        )
        in_head = bucket.isin([row.band for row in buckets[:n_head_buckets]])
        totals = (
            sum(row[name] for row in buckets)
            for name in ("n_docs", "n_tokens", "n_distinct")
        )
        return cls(
            counts.filter(in_head).toArrow().combine_chunks(),
            counts.filter(~in_head),
            *totals,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc, doc_id, n_tokens, n_known, log10_probability`` for each distinct document.

        ``doc`` is the document key. A token with training count ``c`` is known if ``c > 0`` and has probability
        ``(c + 1) / (N + V + 1)``, where ``N`` is the total token count and ``V`` the vocabulary size. Null and blank
        texts contain only the end token, and long texts are not truncated. Empty input produces no rows.
        """
        head = docs.sparkSession.sparkContext.broadcast(self.head)
        n_docs = self.n_docs
        schema = f"{DOC_FIELD}, token binary, n_tokens bigint, n_known bigint, evidence double"
        partials = map_texts(
            keyed_texts(docs),
            lambda batch: _look_up_head_tokens(batch, head.value, n_docs),
            schema,
            _SLICE_BYTES,
        )
        # Avoid skew on the null token: give subtotal rows per-document join keys that cannot match a word.
        join_key = F.coalesce(
            "token", F.col("doc.digest").cast("string").cast("binary")
        )
        joined = partials.withColumn("key", join_key).join(
            self.tail.toDF("key", "n").hint("merge"), "key", "left"
        )
        is_subtotal = F.col("token").isNull()
        n_copies = F.count_if(is_subtotal)
        n_known = F.coalesce(
            "n_known", F.when(F.col("n").isNotNull(), F.col("n_tokens"))
        )
        log_count_sum = F.coalesce(
            "evidence", F.col("n_tokens") * F.log10(F.col("n") + 1)
        )
        totals = joined.groupBy("doc").agg(
            F.max(F.when(is_subtotal, F.col("n_tokens"))).alias("n_tokens"),
            (F.sum(n_known) / n_copies).cast("bigint").alias("n_known"),
            (F.sum(log_count_sum) / n_copies).alias("evidence"),
        )
        log_prob = F.col("evidence") - F.col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        return totals.select(
            "doc",
            "doc.doc_id",
            "n_tokens",
            "n_known",
            log_prob.alias("log10_probability"),
        )
