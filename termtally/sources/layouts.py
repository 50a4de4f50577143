"""The four headerless, unquoted, tab-separated text layouts exchanged between pipeline stages.

================  ==========================================================
document counts   class, count
term counts       class, term, count
documents         class, name, terms separated by spaces
predictions       true class, name, predicted class, log score (optional)
================  ==========================================================

A fifth layout, for predictions on tables, has the document id, label, predicted class and log score. It can represent
any row, because both class fields are escaped and nullable.

Parsers accept any DataFrame with a ``line`` column. They keep every row and add the layout's fields and a ``valid``
flag, so that the caller decides whether to skip, quarantine or fail on malformed lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.numeric import evaluate_once
from termtally.functions.paths import percent_decode
from termtally.functions.text import trim_ascii

# A count is a positive integer that fits in 64 bits. A score is a decimal number, NaN, Infinity or -Infinity.
_COUNT_PATTERN = r"\A(?!0+\z)[0-9]{1,18}\z"
_SCORE_PATTERN = (
    r"\A\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\s*\z"
)


def _all_non_empty(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the columns is null or empty."""
    return F.expr(
        " AND ".join(f"coalesce(string({name}), '') != ''" for name in columns)
    )


@dataclass(frozen=True)
class Layout:
    """The line format of one ``kind`` of output. ``names`` lists the ``fields`` that must be non-empty and delimiter-free."""

    kind: str
    fields: tuple[str, ...]
    names: tuple[str, ...]

    def line(self) -> Column:
        return F.concat_ws("\t", *self.fields)

    def sort_key(self) -> Column:
        """Return all fields except the last, joined by tabs."""
        return F.concat_ws("\t", *self.fields[:-1])

    def can_hold(self) -> Column:
        """Return a predicate that is true when a row round-trips through this layout."""
        return _all_non_empty(self.names) & ~F.concat_ws("", *self.names).rlike(
            r"[\t\r\n]"
        )


_PREDICTION_COLUMNS = ("label", "doc_name", "predicted")

DOC_COUNTS = Layout("doc_count_lines", ("label", "n_docs"), names=("label",))
TERM_COUNTS = Layout("term_count_lines", ("label", "term", "n"), names=("label",))
DOCUMENTS = Layout(
    "document_lines", ("label", "doc_name", "terms"), names=("label", "doc_name")
)
PREDICTIONS = Layout(
    "prediction_lines", (*_PREDICTION_COLUMNS, "log_score"), names=_PREDICTION_COLUMNS
)
UNSCORED_PREDICTIONS = Layout(
    PREDICTIONS.kind, _PREDICTION_COLUMNS, names=_PREDICTION_COLUMNS
)
KEYED_PREDICTIONS = Layout(
    "keyed_prediction_lines",
    ("doc_id", "label", "predicted", "log_score"),
    names=("doc_id",),
)


def escape_field(col_name: str) -> Column:
    """Escape a string column as one field: percent-encode ``%``, tab, CR and LF, and encode null as a single ``%``."""
    field = F.col(col_name)
    for character in "%\t\r\n":
        field = F.replace(field, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(field, F.lit("%"))


def _parse_positive_count(field: Column) -> Column:
    return evaluate_once(F.when(field.rlike(_COUNT_PATTERN), field).cast("bigint"))


def _with_fields(lines: DataFrame, *names: str, n_required: int) -> DataFrame:
    """Split ``line`` into ``names``, the last taking the remainder. ``valid`` needs the first ``n_required`` non-empty."""
    split_df = lines.withColumn(
        "fields", evaluate_once(F.split("line", "\t", len(names)))
    )
    parsed = split_df.selectExpr(
        *lines.columns, *(f"get(fields, {i}) AS {name}" for i, name in enumerate(names))
    )
    return parsed.withColumn("valid", _all_non_empty(names[:n_required]))


def parse_doc_counts(lines: DataFrame) -> DataFrame:
    """Add ``label`` and ``n_docs``, a positive count of at most 18 digits."""
    parsed = _with_fields(lines, "label", "n_docs", n_required=1).withColumn(
        "n_docs", _parse_positive_count(F.col("n_docs"))
    )
    return parsed.withColumn("valid", F.col("valid") & F.col("n_docs").isNotNull())


def parse_term_counts(lines: DataFrame) -> DataFrame:
    """Add ``label``, ``term`` and ``n``. The term spans from the first tab to the last, so it may contain tabs."""
    count = F.substring_index("rest", "\t", -1)
    parsed = (
        _with_fields(lines, "label", "rest", n_required=2)
        .withColumn("n", _parse_positive_count(count))
        .withColumn(
            "term",
            evaluate_once(
                trim_ascii(F.left("rest", F.length("rest") - F.length(count)))
            ),
        )
    )
    return parsed.withColumn(
        "valid", F.col("valid") & F.col("n").isNotNull() & (F.col("term") != "")
    ).drop("rest")


def parse_documents(lines: DataFrame) -> DataFrame:
    """Add ``label``, ``doc_name`` and ``text``, which contains the terms and is null if that field is missing."""
    return _with_fields(lines, "label", "doc_name", "text", n_required=2)


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Add ``label``, ``doc_name``, ``predicted`` and ``log_score``, which is null unless it parses as a number."""
    parsed = _with_fields(
        lines, "label", "doc_name", "predicted", "log_score", "rest", n_required=3
    )
    score = F.when(F.col("log_score").rlike(_SCORE_PATTERN), F.col("log_score")).cast(
        "double"
    )
    return parsed.withColumn("log_score", score).drop("rest")


def parse_keyed_predictions(lines: DataFrame) -> DataFrame:
    """Add ``doc_id``, the unescaped ``label`` and ``predicted``, and ``log_score``."""
    parsed = _with_fields(lines, *KEYED_PREDICTIONS.fields, n_required=1)
    label_cols = {
        name: percent_decode(F.nullif(name, F.lit("%")))
        for name in ("label", "predicted")
    }
    numeric_cols = {
        "doc_id": F.col("doc_id").try_cast("bigint"),
        "log_score": F.col("log_score").try_cast("double"),
    }
    return parsed.withColumns(
        {**label_cols, **numeric_cols, "valid": numeric_cols["doc_id"].isNotNull()}
    )
