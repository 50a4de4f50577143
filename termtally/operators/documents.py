"""Tokenize texts and lines into terms and bag-of-words representations.

A *document table* has a ``tokens`` array. Its other columns identify the document and are passed through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.numeric import evaluate_once
from termtally.functions.text import split_line_terms, split_terms
from termtally.operators.counting import add_counts, class_term_counts
from termtally.sources.corpus import Corpus, with_path_labels

# Limits how many bytes of a file are shuffled to a single task as unaggregated lines.
_PREFIX_BYTES = 16 << 10


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(F.col("label").isNotNull())


def key_columns(docs: DataFrame) -> list[str]:
    """Return the names of the columns that identify a document in a document table."""
    return [name for name in docs.columns if name != "tokens"]


def tokenize(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Split ``text`` on whitespace, returning a document table with ``keep_cols`` and ``tokens``."""
    return df.select(*keep_cols, split_terms("text").alias("tokens"))


def tokenize_lines(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Split ``text`` into one term per line, returning a document table with ``keep_cols`` and ``tokens``."""
    return df.select(*keep_cols, split_line_terms("text").alias("tokens"))


def whitespace_terms(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per whitespace-separated ``term``."""
    return df.withColumn("term", F.explode(split_terms("text"))).drop("text")


def line_terms(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, using the trimmed line as ``term``."""
    return df.withColumn("term", F.explode(split_line_terms("text"))).drop("text")


def count_line_terms(corpus: Corpus) -> DataFrame:
    """Return ``label, term, n`` counts for files of any size with one term per line. Each file is read once."""
    return add_counts(
        corpus.piecewise(lambda chunk: class_term_counts(line_terms(chunk.passages())))
    )


def occurrences(docs: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``position, term`` per occurrence. Empty documents produce one null row."""
    return docs.select(
        "*", F.posexplode_outer("tokens").alias("position", "term")
    ).drop("tokens")


def term_frequencies(docs: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``position, term, tf`` per distinct term. Empty documents produce one null row.

    Run-length encodes the sorted tokens within each row, since a groupBy would shuffle every term in the corpus.
    """
    run_ends = F.transform(
        "tokens",
        lambda term, i: F.when(term == F.get("tokens", i + 1), -1).otherwise(i),
    )
    runs = (
        docs.withColumn("tokens", F.sort_array("tokens"))
        .withColumn("run_ends", F.array_remove(run_ends, -1))
        .select("*", F.posexplode_outer("run_ends").alias("position", "run_end"))
    )
    previous_end = F.coalesce(F.get("run_ends", F.col("position") - 1), F.lit(-1))
    return runs.withColumns(
        {
            "term": F.get("tokens", "run_end"),
            "tf": (F.col("run_end") - previous_end).cast("bigint"),
        }
    ).drop("tokens", "run_ends", "run_end")


def explode_terms_and_bigrams(docs: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``position, term`` for each unigram and bigram, plus one null row per document.

    Bigrams use a space as the separator, since unigrams cannot contain one.
    """
    unigrams = docs.select(
        "*",
        F.posexplode(F.array_append("tokens", F.lit(None).cast("string"))).alias(
            "i", "single"
        ),
    )
    bigram = F.concat("single", F.lit(" "), F.get("tokens", F.col("i") + 1))
    ngrams = unigrams.select(
        "*", F.posexplode(F.array("single", bigram)).alias("j", "term")
    )
    valid_ngrams = ngrams.filter((F.col("j") == 0) | F.col("term").isNotNull())
    return valid_ngrams.withColumn("position", 2 * F.col("i") + F.col("j")).drop(
        "tokens", "single", "i", "j"
    )


def explode_terms_and_flagged_bigrams(docs: DataFrame) -> DataFrame:
    """Explode unigrams and bigrams, setting ``is_lone_pair`` for bigrams that occur only once in their document.

    Produces the same terms as :func:`explode_terms_and_bigrams`. The bigrams follow the unigrams in sorted order, so
    duplicates are adjacent and can be detected within the row.
    """
    bigrams = F.transform(
        "tokens", lambda term, i: F.concat(term, F.lit(" "), F.get("tokens", i + 1))
    )
    with_bigrams = docs.withColumn("pairs", F.sort_array(F.array_compact(bigrams)))
    ngrams = F.concat(F.array_append("tokens", F.lit(None).cast("string")), "pairs")
    terms = with_bigrams.select("*", F.posexplode(ngrams).alias("position", "term"))
    term = F.col("term")
    bigram_index = F.col("position") - F.size("tokens") - 1
    is_repeated = term.eqNullSafe(F.get("pairs", bigram_index - 1)) | term.eqNullSafe(
        F.get("pairs", bigram_index + 1)
    )
    return terms.withColumn("is_lone_pair", (bigram_index >= 0) & ~is_repeated).drop(
        "tokens", "pairs"
    )


def is_first_term_row() -> Column:
    """Return a predicate that is true for exactly one of the term rows exploded from each document row."""
    return F.coalesce("position", F.lit(0)) == 0


def prepare_documents(texts: DataFrame) -> DataFrame:
    """Return ``path, label, doc_name, n_terms, terms`` per non-empty file, with terms sorted and space-separated."""
    non_empty = texts.withColumn("text", evaluate_once(F.col("text"))).filter(
        F.col("text") != ""
    )
    docs = tokenize(non_empty, "path", "label", "doc_name")
    return docs.select(
        "path",
        "label",
        "doc_name",
        F.size("tokens").cast("bigint").alias("n_terms"),
        F.array_join(F.sort_array("tokens"), " ").alias("terms"),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return distinct ``path, byte_offset, line`` rows, removing duplicate deliveries of the same line."""
    return lines.select("path", "byte_offset", "line").distinct()


def _line_occurrences(lines: DataFrame) -> DataFrame:
    return occurrences(
        tokenize(deduplicate_lines(lines).withColumnRenamed("line", "text"), "path")
    )


def assemble_documents(lines: DataFrame) -> DataFrame:
    """Aggregate ``(path, byte_offset, line)`` rows into ``path, label, doc_name, n_lines, n_terms, terms``.

    Each file's prefix (all of a short file) is shuffled once, by path. The remainder of a long file is pre-aggregated
    across all tasks, so the final aggregation receives one row per distinct term regardless of the line count.
    """
    in_prefix = F.coalesce(
        F.col("byte_offset").between(0, _PREFIX_BYTES - F.octet_length("line")),
        F.lit(False),
    )
    prefix_counts = _line_occurrences(
        lines.filter(in_prefix).repartition("path")
    ).select(
        "path",
        "term",
        F.isnotnull("term").cast("bigint").alias("n"),
        is_first_term_row().cast("bigint").alias("n_lines"),
    )
    remainder_counts = (
        _line_occurrences(lines.filter(~in_prefix))
        .groupBy("path", "term")
        .agg(
            F.count("term").alias("n"), F.count_if(is_first_term_row()).alias("n_lines")
        )
    )
    counts = prefix_counts.unionByName(remainder_counts.repartition("path"))
    files = counts.groupBy("path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n_terms"),
        F.sort_array(
            F.collect_list(F.when(F.col("n") > 0, F.struct("term", "n")))
        ).alias("bag"),
    )
    repeats = F.transform(
        "bag",
        lambda entry: F.repeat(
            F.concat(entry["term"], F.lit(" ")), entry["n"].cast("int")
        ),
    )
    terms = F.rtrim(F.array_join(repeats, ""))
    return with_path_labels(files).select(
        "path", "label", "doc_name", "n_lines", "n_terms", terms.alias("terms")
    )
