"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and reads full tables.

==============  ==========================================
``documents``   ``doc_id, text, lang, source, n_chars``
``labels``      ``doc_id, quality`` for some documents
``benchmark``   ``item_id, text``
``embeddings``  ``vec_id, embedding, label``
==============  ==========================================

Jobs that train a model hold out the documents where ``crc32(cast(doc_id as string)) % n_folds == 2`` and flag them as
``held_out``, so the model can be evaluated on unseen documents.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm import quality
from termtally.llm.collocations import mine_collocations
from termtally.llm.context_mixing import ContextMixingModel
from termtally.llm.decontamination import find_contamination
from termtally.llm.embedding_dedup import find_near_duplicate_vectors
from termtally.llm.language_id import UNDETERMINED, LanguageIdentifier
from termtally.llm.packing import pack_documents
from termtally.llm.repeated_lines import find_repeated_lines
from termtally.llm.repeated_passages import find_repeated_passages
from termtally.llm.simhash import find_near_duplicate_groups
from termtally.llm.token_files import (
    is_sorted_by_id,
    read_token_files,
    write_token_files,
)
from termtally.llm.tokenization import tokenizer_path
from termtally.llm.unigram import UnigramModel
from termtally.sources.scratch import new_scratch_path
from termtally.sources.tables import read_parquet, read_texts

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"

_CLASSIFIER_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, f"{data_dir}/documents.parquet", key=["doc_id"])


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(
        _HELD_OUT_FOLD
    )


def fit_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.QualityClassifier:
    """Fit the classifier on labelled documents outside the held-out fold, with a log2 text size bucket as metadata."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out(_CLASSIFIER_FOLDS))
    size_bucket = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
    return quality.QualityClassifier.fit(
        table(spark, data_dir, "documents"), labels, [size_bucket]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and report the removals per document."""
    return find_repeated_passages(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by which dictionary compresses it best, and flag low-margin predictions."""
    train_docs = table(spark, data_dir, "documents").filter(
        ~_is_held_out(_CLASSIFIER_FOLDS)
    )
    return (
        LanguageIdentifier.fit(train_docs)
        .identify(_documents(spark, data_dir))
        .select(
            "doc_id",
            _is_held_out(_CLASSIFIER_FOLDS).alias("held_out"),
            F.col("closest").alias("lang_pred"),
            "score",
            "margin",
            (F.col("lang") == UNDETERMINED).alias("rejected"),
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings that share a label and are linked by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each document chunk."""
    return pack_documents(
        _documents(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the 0.7 threshold."""
    scored = fit_quality_classifier(spark, data_dir).score(_documents(spark, data_dir))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(_CLASSIFIER_FOLDS).alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and an add-one unigram baseline."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    baseline = UnigramModel.fit(docs.filter(~held_out))
    model = ContextMixingModel.fit(docs.filter(~held_out))
    return (
        model.score(docs)
        .join(baseline.score(docs).drop("doc_id").hint("merge"), "doc")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(baseline.n_tokens).cast("bigint").alias("train_tokens"),
            F.col("log10_probability").alias("base_score"),
            (F.col("n_bits") * -math.log10(2)).alias("score"),
            "bits_per_byte",
        )
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a SimHash Hamming distance of at most 4, using four-word shingles."""
    return find_near_duplicate_groups(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing edits to at most 20% of an item's words."""
    return find_contamination(
        _documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, then read back each document's location, length and checksum."""
    docs = table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        tokenizer_path(STORAGE_TOKENIZER),
        presorted=is_sorted_by_id(docs),
    )
    return read_token_files(spark, output_dir, with_ids=False)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; return line counts and a hash of each remaining text."""
    return find_repeated_lines(_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, ranked by association score."""
    return mine_collocations(_documents(spark, data_dir))
