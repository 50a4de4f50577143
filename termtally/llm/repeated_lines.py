"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices, in pure Spark SQL.

Lines are shuffled as a hash and a position, never as text. Document text is shuffled once, to join it with the
positions to drop. A line can occur in every document, so to avoid skew its document count is partially aggregated
within each task, and the join back to its occurrences is salted, with the aggregated row replicated for each salt.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.numeric import evaluate_once
from termtally.functions.text import trim_ascii
from termtally.llm.rows import keyed_rows, keyed_texts
from termtally.sources.scratch import materialize

MIN_CHARS = 20
MIN_DOCS = 3

_HASH_COLUMNS = ["hash_high", "hash_low"]
_N_SALTS = 4096


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Use ``lower`` for pure ASCII text, where it is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc, position`` and a 128-bit hash for each normalized line of at least ``min_chars`` characters."""
    lines = keyed_texts(docs).select(
        "doc", F.posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", evaluate_once(trim_ascii("line"))).filter(
        F.length("line") >= min_chars
    )
    normalized = trimmed.withColumn("key", _ascii_lower(F.col("line")))
    return normalized.select(
        "doc",
        "position",
        *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    )


def _find_positions_to_drop(
    docs: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return ``doc, dropped`` for documents with at least one line to remove."""
    lines = materialize(_hash_lines(docs, min_chars)).withColumn(
        "salt", F.pmod("doc.digest", F.lit(_N_SALTS))
    )
    distinct_doc_lines = lines.drop("position").distinct()
    repeated = (
        distinct_doc_lines.groupBy(_HASH_COLUMNS)
        .agg(
            F.count("*").alias("n_docs"),
            F.max("doc.doc_id").alias("keeper"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.col("n_docs") >= min_docs)
        .select(*_HASH_COLUMNS, "keeper", F.explode("salts").alias("salt"))
    )
    duplicates = lines.join(repeated.hint("merge"), [*_HASH_COLUMNS, "salt"]).filter(
        ~F.col("doc.doc_id").eqNullSafe(F.col("keeper"))
    )
    return (
        duplicates.groupBy("doc")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .hint("merge")
    )


def _reassemble_lines(lines: Column, dropped_positions: Column) -> Column:
    """Concatenate the remaining lines in order. The set difference takes linear time however many lines are dropped."""
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )


def _with_kept_text(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``kept`` column: ``text`` without its ``dropped`` lines. Skip the split if there is nothing to drop."""
    has_drops = F.col("dropped").isNotNull()
    with_lines = df.withColumn(
        "lines", evaluate_once(F.when(has_drops, _split_lines(text)))
    )
    return with_lines.withColumn(
        "kept",
        F.when(
            has_drops, _reassemble_lines(F.col("lines"), F.col("dropped"))
        ).otherwise(text),
    )


def find_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return ``doc_id, n_lines, dropped, text`` per row, with the zero-based dropped positions and the remaining text.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized
    line of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents is removed from all but
    the one with the largest id. Repeats within a document count once and are dropped or kept together.

    Null or empty text counts as one empty line, and dropping every line leaves an empty string. Text is never
    truncated. Duplicate rows count as one document and get the same result. Different texts with the same id count
    separately, and all keep the lines retained for that id. Null ids sort first. Other columns are ignored, and empty
    input returns no rows.
    """
    annotated = keyed_texts(docs).join(
        _find_positions_to_drop(docs, min_chars, min_docs), "doc", "left"
    )
    n_line_feeds = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return _with_kept_text(annotated, F.col("text")).select(
        "doc.doc_id",
        (n_line_feeds + 1).alias("n_lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
        F.col("kept").alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Clean ``text`` as in :func:`find_repeated_lines`, preserving all rows and columns. Null text stays null."""
    annotated = keyed_rows(docs).join(
        _find_positions_to_drop(docs, min_chars, min_docs), "doc", "left"
    )
    updated_row = F.col("row").withField("text", F.col("kept"))
    return (
        _with_kept_text(annotated, F.col("row.text"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
