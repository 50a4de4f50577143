"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
table directory described in :mod:`termtally.llm.queries`. Every stage except the last preserves the columns of
``docs``, including any extra ones. Empty input produces empty output, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.decontamination import drop_contaminated
from termtally.llm.packing import pack_documents
from termtally.llm.queries import PACKING_TOKENIZER, fit_quality_classifier, table
from termtally.llm.repeated_passages import cut_repeated_passages
from termtally.llm.simhash import drop_near_duplicates
from termtally.llm.tokenization import tokenizer_path
from termtally.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.7. Null text is scored as empty, and duplicate rows get the same score."""
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null texts and texts without words form a cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and recompute ``n_chars``.

    Documents that consist entirely of duplicate passages are dropped. Null and empty texts are left unchanged.
    """
    deduplicated_df = cut_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences, splitting long texts into chunks. Null text yields only the EOS token.

    Each chunk includes its token ``ids``. Concatenate them by ``sequence_id`` in ``offset`` order to build a sequence.
    """
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), with_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory.

    If ``output`` names a new directory, the packed sequences are written there instead, and the intermediate results
    can be deleted.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output if output and stage is pack else f"{scratch_dir}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
