"""Data quality checks for corpus and stored model issues that would silently distort results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import has_whitespace, split_lines
from termtally.joins import broadcast_if_few_rows
from termtally.sources.corpus import Corpus
from termtally.sources.scratch import materialize


def _unpivot_issues(df: DataFrame, id_col: str, issues: dict[str, Column]) -> DataFrame:
    """Return ``<id_col>, issue, n`` for each issue with a positive count or a true flag."""
    counts = df.select(
        id_col, *(n.cast("bigint").alias(issue) for issue, n in issues.items())
    )
    return counts.unpivot(id_col, list(issues), "issue", "n").filter(F.col("n") > 0)


def _profile_file_lines(corpus: Corpus) -> DataFrame:
    def count_matching_lines(pattern: str) -> Column:
        return F.count_if(F.col("suspect").rlike(pattern))

    lines = corpus.passages().withColumn("line", F.explode_outer(split_lines("text")))
    return (
        lines.withColumn(
            "suspect",
            F.when((F.col("line") == "") | has_whitespace("line"), F.col("line")),
        )
        .groupBy("path", "label", "doc_name")
        .agg(
            F.count("line").alias("n_lines"),
            count_matching_lines(r"\A\s*\z").alias("blank_line"),
            count_matching_lines(r"\A\s+\S|\S\s+\z").alias("padded_line"),
            count_matching_lines(r"\S\s+\S").alias("multiword_line"),
        )
    )


def audit_corpus(train: Corpus, test: Corpus) -> DataFrame:
    """Return ``path, issue, n`` for each data quality issue in the training and test files.

    ``blank_line``, ``padded_line`` and ``multiword_line`` are line counts. The rest are flags with ``n = 1``:
    ``hidden``, ``empty``, ``space_in_name``, ``name_clash`` (duplicate class and name within one corpus) and
    ``untrained_class`` (no training file for the class contains a term).
    """
    training_files = train.piecewise(_profile_file_lines).withColumn(
        "is_train", F.lit(True)
    )
    files = materialize(
        training_files.union(
            test.piecewise(_profile_file_lines).withColumn("is_train", F.lit(False))
        )
    )
    has_term = F.col("n_lines") > F.col("blank_line")
    trained_labels = (
        files.filter(F.col("is_train") & has_term)
        .select("label", F.lit(True).alias("trained"))
        .distinct()
    )
    file_issues = _unpivot_issues(
        files.join(broadcast_if_few_rows(trained_labels), "label", "left"),
        "path",
        {
            **{
                issue: F.col(issue)
                for issue in ("blank_line", "padded_line", "multiword_line")
            },
            "empty": F.col("n_lines") == 0,
            "space_in_name": has_whitespace("label") | has_whitespace("doc_name"),
            "untrained_class": F.col("trained").isNull(),
        },
    )
    key_cols = ["is_train", "label", "doc_name"]
    duplicate_keys = files.groupBy(key_cols).count().filter(F.col("count") > 1)
    name_clashes = _unpivot_issues(
        files.join(duplicate_keys, key_cols, "left_semi"),
        "path",
        {"name_clash": F.lit(1)},
    )
    hidden_files = _unpivot_issues(
        train.hidden_paths.union(test.hidden_paths), "path", {"hidden": F.lit(1)}
    )
    return file_issues.union(name_clashes).union(hidden_files)


def audit_model_lines(doc_lines: DataFrame, term_lines: DataFrame) -> DataFrame:
    """Return ``label, issue, n`` for each issue in a stored model's parsed document and term lines.

    ``bad_*_line`` counts invalid lines, and ``repeated_*_key`` counts valid lines after the first for each key.
    ``multiword_term`` counts terms that no document can match. ``no_terms`` and ``no_documents`` flag a class that
    appears in only one of the two inputs.
    """
    is_doc = F.col("is_doc")
    valid = F.col("valid")
    n_lines = F.col("n_lines")
    lines = doc_lines.select("label", "valid", F.lit(True).alias("is_doc")).unionByName(
        term_lines.select(
            "label",
            "valid",
            F.lit(False).alias("is_doc"),
            F.when(valid, F.col("term")).alias("term"),
        ),
        allowMissingColumns=True,
    )
    key_counts = lines.groupBy("label", "is_doc", "valid", "term").agg(
        F.count("*").alias("n_lines")
    )
    has_documents = F.bool_or(valid & is_doc)
    has_terms = F.bool_or(valid & ~is_doc)
    issues = {
        "bad_doc_line": F.sum(F.when(~valid & is_doc, n_lines)),
        "bad_term_line": F.sum(F.when(~valid & ~is_doc, n_lines)),
        "repeated_doc_key": F.sum(F.when(valid & is_doc, n_lines - 1)),
        "repeated_term_key": F.sum(F.when(valid & ~is_doc, n_lines - 1)),
        "multiword_term": F.count_if(has_whitespace("term")),
        "no_terms": has_documents & ~has_terms,
        "no_documents": has_terms & ~has_documents,
    }
    class_issues = key_counts.groupBy("label").agg(
        *(n.alias(issue) for issue, n in issues.items())
    )
    return _unpivot_issues(
        class_issues, "label", {issue: F.col(issue) for issue in issues}
    )
